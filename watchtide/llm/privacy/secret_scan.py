"""Credential scanning. Each rule runs only on documents that contain its required trigrams."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm.corpus import select_document_texts
from watchtide.llm.privacy import spans
from watchtide.llm.privacy.trigram_index import build_index, search_index
from watchtide.llm.privacy.trigram_queries import (
    MATCH_ALL,
    build_trigram_query,
    trigrams_in,
)
from watchtide.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A Java regex ``pattern`` that detects one kind of secret.

    A match is dropped, not retried, if its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\\s]*"
    ),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer [\w.~+/=-]{16,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def _match_rules(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the spans matched by the rules listed in each row's ``names`` column."""
    text = F.col("text")
    matches_by_kind = {
        rule.kind: F.when(
            F.array_contains("names", rule.kind), spans.matches(text, rule.pattern)
        )
        for rule in rules
    }
    length_checks = []
    for rule in rules:
        secret = (
            F.regexp_extract("value", rule.pattern, rule.group)
            if rule.group
            else F.col("value")
        )
        length_checks.append(
            F.when(F.col("kind") == rule.kind, F.length(secret) >= rule.min_length)
        )
    return spans.locate_matches(texts, matches_by_kind).where(
        F.coalesce(*length_checks)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans`` (``kind``, ``start``, ``end``), sorted by start and rule.

    Spans are the full, leftmost, non-overlapping matches of each rule. Rules with no required
    trigram scan every document. ``index`` is the stored output of ``build_index`` for the same
    documents; if omitted, an index is built for just the trigrams that the rules need. Null or empty
    text has no spans. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be rules, each of a kind of its own")
    selective_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    texts, match_dfs = select_document_texts(docs), []
    if selective_queries:
        if index is None:
            index = build_index(
                texts, set().union(*map(trigrams_in, selective_queries.values()))
            )
        candidates_df = texts.join(
            materialize(search_index(index, selective_queries)), "doc_id"
        )
        match_dfs.append(
            _match_rules(
                candidates_df,
                [rule for rule in rules if rule.kind in selective_queries],
            )
        )
    if full_scan_rules := [
        rule for rule in rules if rule.kind not in selective_queries
    ]:
        match_dfs.append(
            _match_rules(
                texts.withColumn(
                    "names", F.lit([rule.kind for rule in full_scan_rules])
                ),
                full_scan_rules,
            )
        )
    spans_df = materialize(
        reduce(DataFrame.union, match_dfs).select("doc_id", "kind", "start", "end")
    )
    return spans.attach_spans(
        texts.select("doc_id"), spans.collect_spans(spans_df, list(queries))
    )
