from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    make_dirty_documents,
    collect_by_id,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    table,
)
from watchtide.llm.decontamination.search import find_contamination
from watchtide.llm.decontamination.simhash import (
    HammingIndex,
    fingerprint,
    sliding_fingerprints,
)


def test_sliding_fingerprints_match_per_window_fingerprints():
    features = np.random.default_rng(6).integers(0, 2**64, 200, np.uint64)
    features[100:] = features[100]
    fingerprints_by_width = dict(
        sliding_fingerprints(features, [*range(1, 70), 200, 201])
    )
    assert fingerprints_by_width.keys() == {*range(1, 70), 200}
    for width, fingerprints in fingerprints_by_width.items():
        assert list(fingerprints) == [
            fingerprint(features[start : start + width]) for start in range(201 - width)
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_passages", [10_000, 4])
def test_detects_contamination_with_single_or_multiple_blocks(spark, block_passages):
    items = {
        1: prose(1, 14),
        2: prose(2, 59),
        3: prose(3, 150),
        4: "too short",
        5: None,
        6: prose(1, 14),
    }
    words = {item_id: items[item_id].split() for item_id in (1, 2, 3)}
    cases = {
        0: (items[1], [1, 6], 1),
        1: (f"{prose(10, 40_000)} “{',\n'.join(words[1]).upper()}”", [1, 6], 1),
        2: (
            " ".join(["before", *words[2][:30], "changed", *words[2][31:], "after"]),
            [2],
            50 / 60,
        ),
        3: (" ".join(words[3][20:120]), [3], 1),
        4: (" ".join([*words[1][:7], "changed", *words[1][8:]]), [], 0),
        5: (" ".join(words[2][30:] + words[2][:30]), [2], 51 / 59),
        6: (" ".join(reversed(words[2])), [], 0),
        7: ("too short", [], 0),
        8: (" ".join(words[1][:7]), [], 0),
        9: (" ".join(words[1][7:]), [], 0),
    }
    cases |= {doc_id: (text, [], 0) for doc_id, text in make_edge_case_texts().items()}
    docs = make_dirty_documents(
        table(spark, {doc_id: case[0] for doc_id, case in cases.items()})
    )
    benchmark_df = make_dirty_documents(table(spark, items, "item_id"), "item_id")
    result_df = find_contamination(docs, benchmark_df, block_passages=block_passages)
    expected = {
        doc_id: (bool(item_ids), item_ids, pytest.approx(similarity))
        for doc_id, (_, item_ids, similarity) in cases.items()
    }
    assert (
        collect_by_id(result_df, "contaminated", "item_ids", "similarity") == expected
    )


def test_shared_template_alone_does_not_match(spark):
    template = prose(20, 50)
    items = {n: f"{template} {prose(100 + n, 5)}" for n in range(30)}
    docs = table(spark, {1: f"{template} {prose(99, 5)}", 2: items[7]})
    assert collect_by_id(
        find_contamination(docs, table(spark, items, "item_id")), "item_ids"
    ) == {1: [], 2: [7]}


def max_window_similarity(text: str, item: str) -> float:
    """Return the maximum Jaccard similarity between any text window and item passage, or 0 if below 0.8."""
    window_size = min(len(item.split()), 64)

    def build_shingle_sets(words: list[str]) -> list[set]:
        shingles = [
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        ]
        return [
            set(shingles[start : start + window_size - 4])
            for start in range(len(words) - window_size + 1)
        ]

    max_similarity = max(
        len(a & b) / len(a | b)
        for a, b in product(
            build_shingle_sets(text.split()), build_shingle_sets(item.split())
        )
    )
    return max_similarity if max_similarity >= 0.8 else 0


def assert_contamination_matches_brute_force(
    spark, items: dict, quotes: list[tuple[int, str]]
) -> None:
    texts = {
        n: f"{prose(1000 + n, 12)} {quote} {prose(9000 + n, n % 7)}"
        for n, (_, quote) in enumerate(quotes)
    }
    result_df = find_contamination(table(spark, texts), table(spark, items, "item_id"))
    best_matches = {
        n: (item_id, max_window_similarity(texts[n], items[item_id]))
        for n, (item_id, _) in enumerate(quotes)
    }
    expected = {
        n: ([item_id] if similarity else [], pytest.approx(similarity))
        for n, (item_id, similarity) in best_matches.items()
    }
    assert collect_by_id(result_df, "item_ids", "similarity") == expected


def test_truncated_and_edited_quotes_match_brute_force(spark):
    items = {size: prose(size, size) for size in range(15, 65)}
    quotes = [
        (item_id, " ".join(item.split()[start:]))
        for item_id, item in items.items()
        for start in range(9)
    ]
    quotes += [
        (item_id, apply_random_edits(item, seed, 1))
        for item_id, item in items.items()
        for seed in range(10)
    ]
    assert_contamination_matches_brute_force(spark, items, quotes)


def test_detects_excerpt_of_long_item_at_any_offset(spark):
    words = prose(1, 150).split()
    quotes = [
        (1, " ".join(words[start : start + size]))
        for size in (57, 58, 64)
        for start in range(151 - size)
    ]
    assert_contamination_matches_brute_force(spark, {1: " ".join(words)}, quotes)
