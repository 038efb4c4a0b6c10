"""Test repeated-byte, repeated-passage and near-duplicate detection against brute-force references."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_documents,
    collect_by_id,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    table,
)
from watchtide.llm import arrays
from watchtide.llm.dedup import jaccard, repeats
from watchtide.llm.dedup.de_bruijn import compact_paths, remove_repeated_passages
from watchtide.llm.dedup.deep_shallow import sort_suffixes
from watchtide.llm.dedup.jaccard import similarity_classes
from watchtide.llm.dedup.suffix_array import _build_segments, remove_repeated_bytes
from watchtide.llm.text import Texts, Words
from watchtide.session import setting
from watchtide.sources.scratch import Workspace

quick = settings(deadline=None, database=None, derandomize=True)


def make_overlapping_texts() -> dict[int, str | None]:
    """Build exact and near duplicates, texts sharing a passage, periodic texts, and boundary-length excerpts."""
    rng = random.Random(1)
    base = prose(1, 200)
    passage = prose(2, 60)
    texts = (
        [base] * 3
        + [apply_random_edits(base, n, n % 5) for n in range(25)]
        + [base.replace(" ", "\t\n")]
    )
    texts += [
        f"{prose(n, n % 9)} {passage} {prose(n + 500, n % 7)}" for n in range(10, 70)
    ]
    texts += ["ab " * count for count in (16, 17, 49, 50, 51, 700)] + [
        f"{prose(3, 55)} " * 3
    ]
    texts += [base[rng.randrange(200) :][:length] for length in range(40, 60)]
    texts += [" ".join(base.split()[3:][:length]) for length in (49, 50, 51)]
    texts += ["".join(rng.choices("a ", k=300)) for _ in range(10)]
    return (
        dict(zip(rng.sample(range(10**6), len(texts)), texts)) | make_edge_case_texts()
    )


@quick
@given(
    st.lists(
        st.text("a\x00é", min_size=20, max_size=70) | st.just("a" * 60), min_size=1
    ),
    st.integers(1, 20),
)
def test_deep_shallow_sort_orders_each_bucket_and_marks_equal_runs(contents, depth):
    texts = Texts.of(pa.array(contents))
    sizes = texts.lengths - depth + 1
    data = texts.data.tobytes()
    suffixes = arrays.concat_ranges(texts.starts, sizes)

    def get_sort_keys(order: np.ndarray) -> list[tuple]:
        return [
            (row, data[offset : offset + depth])
            for row, offset in zip(texts.rows_at(order), order)
        ]

    for shallow_depth in (0, 8, 64):
        order, run_starts = sort_suffixes(texts, suffixes, sizes, depth, shallow_depth)
        assert get_sort_keys(order) == sorted(get_sort_keys(suffixes)) and sorted(
            order
        ) == list(suffixes)
        assert list(np.diff(run_starts, append=len(order))) == [
            len(list(run)) for _, run in groupby(get_sort_keys(order))
        ]


@quick
@given(st.lists(st.text("ab\x00 \n\x1f", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(contents):
    words = Words.of(Texts.of(pa.array(contents)))
    expected_words = list(map(brute_force.WORD_PATTERN.findall, contents))
    assert list(words.lengths) == list(map(len, expected_words))
    pairs = set(zip(sum(expected_words, []), words.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))


@quick
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 5))
def test_aligned_batches_preserve_rows_and_never_split_a_key(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    aligned = [
        batch["key"].to_pylist()
        for batch in arrays.align_batches_by_key(batches, "key")
    ]
    assert sum(aligned, []) == sorted(keys) and sum(
        len(set(batch_keys)) for batch_keys in aligned
    ) == len(set(keys))


@pytest.mark.parametrize(("min_bytes", "bucket_size"), [(50, 2048), (50, 3), (13, 20)])
def test_repeated_bytes_match_brute_force_with_and_without_salting(
    spark, min_bytes, bucket_size
):
    texts = make_overlapping_texts()
    cleaned = remove_repeated_bytes(
        make_dirty_documents(table(spark, texts)), min_bytes, bucket_size
    )
    assert collect_by_id(
        cleaned, "n_bytes", "spans", "kept"
    ) == brute_force.find_repeated_bytes(texts, min_bytes)


def test_long_periodic_text_does_not_create_oversized_bucket(spark):
    docs = table(spark, {1: "ab" * 25, 2: "ab" * 1_000_000 + "end", 3: "-" * 1_000_000})
    expected = {
        1: ([], b"ab" * 25),
        2: ([(0, 2_000_000)], b"end"),
        3: ([], b"-" * 1_000_000),
    }
    assert collect_by_id(remove_repeated_bytes(docs), "spans", "kept") == expected


def test_repeated_bytes_shuffles_text_once_and_preaggregates_keys(
    spark, monkeypatch, capsys, tmp_path
):
    table(spark, make_overlapping_texts()).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    get_writer = type(docs).write.fget
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: df.explain("formatted") or get_writer(df)),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        remove_repeated_bytes(docs).write.save(format="noop", mode="overwrite")

    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    assert sum("text" in columns for columns in shuffled_columns) == 1
    assert all(
        "count" in columns for columns in shuffled_columns if columns & {"key", "keys"}
    )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_keys_are_counted_across_blocks_excluding_duplicate_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 120)
    common, rare, unique = (
        prose(seed, 30).encode("ascii", "ignore").decode()[:50] for seed in range(3)
    )
    docs = table(
        spark, dict(enumerate([common] * 40 + [rare, rare, unique, unique, "", None]))
    )
    with Workspace() as workspace:
        repeated_df = repeats.find_repeated_segments(
            docs,
            docs.where("doc_id = 43"),
            lambda texts: _build_segments(texts, 50),
            workspace,
        )
        assert collect_by_id(repeated_df, "repeated") == {
            n: [(0, 40 if n < 40 else 2)] for n in range(42)
        }


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: ""}, {1: prose(1, 40), 2: prose(2, 40)}]
)
def test_corpus_without_repeats_keeps_all_bytes(spark, texts):
    cleaned = remove_repeated_bytes(make_dirty_documents(table(spark, texts)))
    assert collect_by_id(cleaned, "spans", "kept") == {
        key: ([], (text or "").encode()) for key, text in texts.items()
    }


@pytest.mark.parametrize("min_words", [50, 4])
def test_repeated_passages_match_brute_force(spark, min_words):
    texts = make_overlapping_texts()
    cleaned = collect_by_id(
        remove_repeated_passages(make_dirty_documents(table(spark, texts)), min_words),
        "n_words",
        "spans",
        "text",
    )
    actual = {
        key: (n_words, spans, brute_force.WORD_PATTERN.findall(text))
        for key, (n_words, spans, text) in cleaned.items()
    }
    assert actual == brute_force.find_repeated_passages(texts, min_words)
    assert all(
        text == (texts[key] or "")
        for key, (_, spans, text) in cleaned.items()
        if not spans
    )


def test_compacted_paths_split_at_branches_merges_and_walk_endpoints(spark):
    walks = {1: [1, 2, 3, 4, 5, 6], 2: [1, 2, 3, 4, 9], 3: [8, 3, 4, 5, 6]}
    rows = [
        (doc_id, pos, edge, edges[pos - 1] if pos else ~edge)
        for doc_id, edges in walks.items()
        for pos, edge in enumerate(edges)
    ]
    steps = spark.createDataFrame(
        rows, "doc_id long, position long, edge long, previous long"
    )
    with Workspace() as workspace:
        paths = sorted(map(tuple, compact_paths(steps, 1, workspace).collect()))
    assert paths == [
        (1, 0, 2),
        (1, 2, 4),
        (1, 4, 6),
        (2, 0, 2),
        (2, 2, 4),
        (3, 1, 3),
        (3, 3, 5),
    ]


@pytest.mark.parametrize(
    ("words", "percent", "group_tokens"),
    [(5, 80, 1 << 17), (5, 80, 700), (2, 45, 2000)],
)
def test_similarity_classes_match_brute_force_for_any_group_size(
    spark, words, percent, group_tokens
):
    chain_words = prose(7, 400).split()
    texts = make_overlapping_texts() | {
        -n: " ".join(chain_words[7 * n :][:100]) for n in range(1, 40)
    }
    # These have 8, 10, 8 and 11 five-word shingles: one pair is exactly at the threshold, the other just below it.
    texts |= {
        -50: prose(8, 12),
        -51: prose(8, 14),
        -52: prose(9, 12),
        -53: prose(9, 15),
    }
    texts |= {
        -60: "Two WORDS",
        -61: "two\nwords",
        -62: "words two",
        -63: "Äh",
        -64: "äh",
    }
    clusters = similarity_classes(
        make_dirty_documents(table(spark, texts)), words, percent, group_tokens
    )
    expected = brute_force.cluster_near_duplicates(texts, words, percent)
    assert collect_by_id(clusters, "n_shingles", "component_id", "n_links") == expected


def make_near_duplicate_clusters() -> dict[int, str]:
    """Build four clusters: a dense one, one overlapping it, a sparse one with its original text, and one without."""
    first = prose(20, 150)
    third = prose(21, 150)
    fourth = prose(22, 200)
    second = f"{first} {prose(23, 25)}"
    texts = {n: apply_random_edits(first, n, n % 5) for n in range(120)}
    texts |= {200 + n: apply_random_edits(second, n, n % 3) for n in range(80)}
    texts |= {400 + n: apply_random_edits(third, n, 3) for n in range(100)} | {
        500: third
    }
    return texts | {
        600 + n: apply_random_edits(fourth, n, 2 + n % 4) for n in range(100)
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_spanning_many_groups_keep_all_links(spark, count_links):
    texts = make_near_duplicate_clusters()
    clusters = similarity_classes(
        table(spark, texts), group_tokens=4000, count_links=count_links
    )
    expected = {
        key: row[: 2 + count_links]
        for key, row in brute_force.cluster_near_duplicates(texts).items()
    }
    assert collect_by_id(clusters, *clusters.columns[1:]) == expected


def test_dense_cluster_needs_no_cross_group_comparisons(spark, monkeypatch):
    original_visits = jaccard._visits
    visit_counts = []

    def spy_visits(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    docs = table(spark, {n: f"{prose(24, 150)} number{n}" for n in range(400)})
    clusters = similarity_classes(docs, group_tokens=4000)
    assert set(collect_by_id(clusters, "component_id", "n_links").values()) == {
        (0, 399)
    } and visit_counts == [0]
