"""Test PII redaction and secret scanning. All names, numbers and credentials in this module are fictitious."""

import random
import re

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_dirty_documents,
    collect_by_id,
    make_edge_case_texts,
    table,
)
from watchtide.llm.corpus import select_document_texts
from watchtide.llm.privacy.labelers import BASE_KINDS
from watchtide.llm.privacy.personal_data import find_personal_data, redact_personal_data
from watchtide.llm.privacy.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
)
from watchtide.llm.privacy.trigram_index import build_index, search_index
from watchtide.llm.privacy.trigram_queries import MATCH_ALL, Clause, build_trigram_query
from watchtide.llm.privacy.weak_supervision import estimate_accuracies

PII_CASES = {
    "Please ask Mary Smith about it.": "Please ask [NAME] about it.",
    "Dear Zorblat Quux, welcome.": "Dear [NAME], welcome.",
    "You can call (212) 555-0187 today.": "You can call [LOCAL_PHONE] today.",
    "My SSN is 219-09-9999.": "My SSN is [NATIONAL_ID].",
    "She was born on 1984-03-12.": "She was born on [BIRTH_DATE].",
    "It goes to 12 Elm Street tomorrow.": "It goes to [ADDRESS] tomorrow.",
    "The card 4111 1111 1111 1112 was mistyped.": "The card [ACCOUNT] was mistyped.",
    "\U0001f6d2 ann@example.org, 10.0.0.7": "\U0001f6d2 [EMAIL], [IP]",
    "+1 (212) 555-0187 or 4111-1111-1111-1111": "[PHONE] or [CARD]",
    "both at once: root@10.0.0.7!": "both at once: [EMAIL]!",
}
NON_PII_TEXTS = [
    "This is under the General Public License, and the Apache License too.",
    "They studied at John Smith University near Lake Placid.",
    "Your order 4000 1234 5678 9011 ships on 2024-05-06.",
    "Use 0000 0000 0000 as a placeholder for 123456789 items.",
]


def generate_random_texts(fragments: list[str], count: int) -> dict[int, str]:
    rng = random.Random(2)
    return {
        n: "".join(rng.choices(fragments, k=rng.randint(1, 25))) for n in range(count)
    }


def test_base_pii_spans_match_reference_regexes(spark):
    fragments = [
        *"0159.. -+@_(a\n",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "x@y.z",
        "4111111111111111",
        "+4930123456",
        "é🛒",
    ]
    texts = generate_random_texts(fragments, 1500) | make_edge_case_texts()
    spans_by_id = collect_by_id(
        find_personal_data(make_dirty_documents(table(spark, texts))), "spans"
    )
    base_spans = {
        key: [span for span in spans if span[0] in BASE_KINDS]
        for key, spans in spans_by_id.items()
    }
    assert base_spans == {
        key: brute_force.find_rule_spans(text, brute_force.PII_RULES)
        for key, text in texts.items()
    }
    assert {span[0] for spans in base_spans.values() for span in spans} == set(
        BASE_KINDS
    )


def test_classifier_redacts_pii_without_false_positives(spark):
    texts = dict(enumerate([*PII_CASES, *NON_PII_TEXTS])) | make_edge_case_texts()
    docs = make_dirty_documents(table(spark, texts))
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert collect_by_id(redacted, "text", *CONFLICTING_COLUMNS) == {
        n: (PII_CASES.get(text, text), *CONFLICTING_COLUMNS)
        for n, text in texts.items()
    }


def test_long_repetitive_inputs_do_not_overflow_stack_or_hang(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "a@b.c " * 20_000,
    ]
    spans_by_id = collect_by_id(
        find_personal_data(table(spark, dict(enumerate(texts)))), "spans"
    )
    assert [len(spans_by_id[n]) for n in range(len(texts))] == [0, 0, 0, 1, 20_000]


def test_expectation_maximization_recovers_accuracies_without_labels():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_accuracies(patterns, counts) == pytest.approx(accuracies, abs=0.02)


def matches_query(text: str, query: Clause | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return {"all": all, "any": any}[query.needs](
        matches_query(text, part) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", Clause("all", ("aki", "kia"))),
        ("ab[cd]", Clause("any", ("abc", "abd"))),
        ("abc.*x(yz)+", "abc"),
        ("abc|x", MATCH_ALL),
        ("(abc)?", MATCH_ALL),
        ("[0-9a-f]{24,}", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
        ("[a[b]]cde", MATCH_ALL),
    ],
)
def test_trigram_query_contains_only_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(4)

    def generate_regex(depth: int) -> str:
        if not depth:
            return rng.choice(
                ["a", "b", "C", "ab", "bCa", "[ab]", "[^a]", ".", r"\b", "(?!ab)"]
            )
        template = rng.choice(
            ["{}{}"] * 5
            + ["(?:{}|{})", "({})?{}", "({})+{}", "({}){{2}}{}", "(?i:{}{})"]
        )
        return template.format(
            generate_regex(depth - 1), generate_regex(rng.randrange(depth))
        )

    texts = list(generate_random_texts([*"abCAc", "ab", "bCa"], 150).values())
    n_excluded = 0
    for regex in (generate_regex(3) for _ in range(400)):
        query = build_trigram_query(regex)
        excluded = [text for text in texts if not matches_query(text, query)]
        assert not any(re.search(regex, text) for text in excluded), regex
        n_excluded += len(excluded)
    assert n_excluded > 5000


def test_index_search_returns_exactly_the_matching_documents(spark):
    texts = {
        n - 70: text for n, text in generate_random_texts([*"abCd\n"], 200).items()
    } | {2**63 - 1: "abcd"}
    queries = {
        pattern: build_trigram_query(pattern) for pattern in ("abcd", "a[bc]d|ddd")
    }
    actual = collect_by_id(
        search_index(build_index(table(spark, texts)), queries), "names"
    )
    expected = {
        key: [name for name in queries if matches_query(text, queries[name])]
        for key, text in texts.items()
    }
    assert actual == {key: names for key, names in expected.items() if names}


def test_base_secret_spans_match_reference_regexes(spark):
    fragments = [
        *"=: '\"\n",
        "token",
        "PassWd",
        "api_key",
        "ApiKey=",
        "AKIA",
        "ABCD12345",
        "deadbeef0",
        "İ🛒",
        "K",
    ]
    texts = (
        generate_random_texts(fragments, 1500)
        | make_edge_case_texts()
        | {-1: "token: token: abcdefg", -2: "a" * 300_000}
    )
    spans_by_id = collect_by_id(
        find_secrets(make_dirty_documents(table(spark, texts)), BASE_RULES), "spans"
    )
    assert spans_by_id == {
        key: brute_force.find_rule_spans(text, brute_force.SECRET_RULES)
        for key, text in texts.items()
    }
    assert {
        span[0] for spans in spans_by_id.values() for span in spans
    } == brute_force.SECRET_RULES.keys()


def test_prebuilt_index_supports_additional_rules(spark):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 16,
        "google_key": "AIza" + "x" * 35,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Authorization: Bearer " + "x" * 16,
        "url_login": "://ann:xxxxx@",
        "badge": "BADGE-1234",
    }
    docs = table(
        spark, {n: f"see {sample}, once" for n, sample in enumerate(samples.values())}
    )
    secrets_df = find_secrets(
        docs,
        [*RULES, SecretRule("badge", r"BADGE-\d+")],
        build_index(select_document_texts(docs)),
    )
    assert collect_by_id(secrets_df, "spans") == {
        n: [(kind, 4, 4 + len(text))] for n, (kind, text) in enumerate(samples.items())
    }
