import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import make_dirty_documents, make_edge_case_texts, prose, table
from tests.llm.query_checks import check_sequence_packing
from watchtide.llm.packing import tokens
from watchtide.llm.packing.harmonic import (
    PackingConfig,
    assign_sequences,
    chunk_documents,
)


@pytest.mark.parametrize("normalizer", [None, normalizers.Replace("e w", "_")])
def test_per_word_encoding_matches_full_text_encoding(normalizer, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100_000)
    rng = random.Random(7)
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    tokenizer.normalizer = normalizer
    fragments = [
        *"   \n\t'1.,é \u0085 \x1c\x00ю語🛒",
        "'s",
        "the",
        "word",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(tokenizer.to_str())
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(300)
        ]
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_remainder_is_split_only_if_it_would_need_excessive_padding():
    expected = {
        2048: [2048],
        5110: [2048, 2048, 1014],
        1500: [1024, 409, 67],
        100: [100],
        1: [1],
    }
    assert {
        n_tokens: PackingConfig().piece_lengths(n_tokens) for n_tokens in expected
    } == expected


def test_sequences_are_packed_by_size_class_regardless_of_partitioning(spark):
    texts = {n: prose(n, n % 97) for n in range(500)} | make_edge_case_texts()
    config = PackingConfig(capacity=256, classes=6, lane_sequences=100)

    def pack_and_collect(docs) -> list[dict]:
        chunks = assign_sequences(chunk_documents(docs, packing=config), config)
        return (
            chunks.withColumn("ids_crc32", F.crc32("ids"))
            .orderBy("doc_id", "start")
            .toArrow()
            .to_pylist()
        )

    rows = pack_and_collect(make_dirty_documents(table(spark, texts)))
    assert check_sequence_packing(rows, texts, 256) < 0.02
    assert rows == pack_and_collect(table(spark, texts).repartition(7))

    classes_by_sequence = defaultdict(list)
    for row in rows:
        classes_by_sequence[row["sequence_id"]].append(256 // row["length"])
    harmonic_sequences = [
        classes
        for classes in classes_by_sequence.values()
        if set(classes) == {len(classes)}
    ]
    assert {len(classes) for classes in harmonic_sequences} >= {
        1,
        2,
        3,
        4,
        5,
        6,
    } and len(harmonic_sequences) > 0.8 * len(classes_by_sequence)
