import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_documents,
    collect_by_id,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    table,
)
from watchtide.llm import quality
from watchtide.llm.quality import QualityRules, assess_quality
from watchtide.sources.scratch import Workspace


def test_statistics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "b ", "a\n", "\r\n", "#\t", "é<|> ", "a b a b a b a b "]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(50))) for n in range(400)
    } | make_edge_case_texts()
    assessed = assess_quality(make_dirty_documents(table(spark, texts, source={})))
    expected = {
        key: brute_force.compute_text_statistics(text) for key, text in texts.items()
    }
    assert collect_by_id(assessed, *assessed.columns[1:7]) == expected


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    footer, rare_line = prose(100, 60), prose(101, 5)
    texts = {n: f"{prose(n, 40)}\n\n{footer} page {n}" for n in range(4)}
    texts[4] = f" {footer.upper()}  PAGE 1234\r\n{prose(4, 19)}"
    texts[5] = f"{footer} page 5\n{prose(5, 20)}\n{footer} page 6"
    texts |= {n: f"{rare_line}\n{prose(n, 40)}" for n in range(6, 11)}
    texts |= dict.fromkeys(range(11, 31), prose(11, 40))
    texts[31] = f"{prose(31, 40)}\n{footer} page 31"
    docs = table(spark, texts, source={31: "another host"})
    assessed = assess_quality(docs, rules=QualityRules(max_repeat_percent=100))
    expected = {key: (True, 0, text) for key, text in texts.items()}
    expected |= {n: (True, 1, prose(n, 40) + "\n") for n in range(4)}
    expected |= {4: (False, 1, prose(4, 19)), 5: (False, 2, prose(5, 20))}
    assert (
        collect_by_id(
            assessed.select("*", "document.text"), "kept", "n_removed_lines", "text"
        )
        == expected
    )
    assert (
        assess_quality(docs, rules=QualityRules(max_line_share=0.5))
        .where("n_removed_lines > 0")
        .isEmpty()
    )


def test_removes_boilerplate_and_keeps_near_duplicates_on_hot_host(spark):
    footer = prose(10_000, 8)
    shared_lines = [prose(10_001 + n, 12) for n in range(9)]
    clean_texts = {n: prose(n, 25) for n in range(3000)}
    clean_texts |= {
        3000 + n: apply_random_edits(prose(20_000, 200, per_line=20), n, 1 + n % 3)
        for n in range(600)
    }
    clean_texts |= {
        4000 + n: apply_random_edits(prose(20_001, 200, per_line=40), n, 1)
        for n in range(25)
    }
    texts_with_footer = {
        key: f"{clean_texts[key]}\n{footer}" for key in [*range(11), *range(4000, 4010)]
    }
    boilerplate_texts = {
        5000 + n: "\n".join(random.Random(n).sample(shared_lines, 3)) for n in range(60)
    }
    assessed = assess_quality(
        table(spark, clean_texts | texts_with_footer | boilerplate_texts, source={})
    )
    expected = {key: (True, text) for key, text in clean_texts.items()} | dict.fromkeys(
        boilerplate_texts, (False, "")
    )
    assert (
        collect_by_id(assessed.select("*", "document.text"), "kept", "text") == expected
    )


def test_near_duplicates_do_not_require_per_shingle_join(spark, join_sizes):
    n_copies, n_words = 200, 400
    texts = {
        n: f"{prose(1000, n_words, per_line=20)}\n{prose(n, 3)}"
        for n in range(n_copies)
    }
    docs = table(spark, texts, source={})
    assert collect_by_id(
        assess_quality(docs), "kept", "n_removed_lines"
    ) == dict.fromkeys(texts, (True, 0))
    assert max(join_sizes) < n_copies * n_words / 4


def test_shingle_frequencies_counted_by_passage_match_brute_force(spark):
    texts = {n: apply_random_edits(prose(n % 3, 120), n, n % 5) for n in range(60)}
    texts |= {
        60: "",
        61: "one",
        62: prose(62, 50),
        63: f"{prose(0, 70)} {prose(1, 30)} {prose(0, 120)}",
    }
    docs = table(spark, texts, key="text_hash", host={n: "ab"[n % 2] for n in texts})
    shingles_by_id = collect_by_id(
        docs.withColumn("shingles", quality._hash_shingles(F.col("text"))),
        "host",
        "shingles",
    )
    doc_frequencies = Counter(
        (host, shingle)
        for host, shingles in shingles_by_id.values()
        for shingle in shingles
    )
    expected = {
        key: sorted((doc_frequencies[host, shingle], shingle) for shingle in shingles)
        for key, (host, shingles) in shingles_by_id.items()
    }
    with Workspace() as workspace:
        assert (
            collect_by_id(
                quality._count_shingle_frequencies(docs, workspace).drop("host"),
                "counts",
            )
            == expected
        )
