"""Test the corpus pipeline on documents crafted to trigger each stage. The email address is fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    make_dirty_documents,
    collect_by_id,
    apply_random_edits,
    prose,
    table,
)
from tests.llm.query_checks import check_sequence_packing
from watchtide.llm.packing.tokens import read_tokenizer

BENCHMARK_ITEM = prose(50, 30)
CLEAN_TEXTS = {n: prose(n, 200, per_line=40) for n in range(1, 11)}
INPUT_TEXTS = {
    key: f"{text}\nAll rights reserved." for key, text in CLEAN_TEXTS.items()
} | {
    20: None,
    21: "too short",
    22: "again and " * 100,
    30: CLEAN_TEXTS[1],
    31: apply_random_edits(CLEAN_TEXTS[2], 1, 1),
    40: f"{prose(40, 50)} {BENCHMARK_ITEM} {prose(41, 50)}",
    60: f"{prose(60, 900)} ann@example.org",
}
EXPECTED_TEXTS = CLEAN_TEXTS | {60: f"{prose(60, 900)} [EMAIL]"}


def documents(spark, texts: dict):
    return table(spark, texts, source={}).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(spark, {1: BENCHMARK_ITEM}, "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_token_ids_decode_to_clean_text(spark, folder):
    make_dirty_documents(documents(spark, INPUT_TEXTS)).write.parquet(
        f"{folder}/documents.parquet"
    )
    chunks = corpus_pipeline.run(spark, folder).orderBy("start").toArrow().to_pylist()
    check_sequence_packing(chunks, EXPECTED_TEXTS)
    ids = np.frombuffer(
        b"".join(chunk["ids"] for chunk in chunks if chunk["doc_id"] == 60), "<u4"
    )
    assert (
        Tokenizer.from_str(read_tokenizer()).decode(ids[:-1].tolist())
        == EXPECTED_TEXTS[60]
    )


@pytest.mark.parametrize(
    ("number", "dropped"), [(0, {20, 21, 22}), (1, {30, 31}), (2, {40}), (3, set())]
)
def test_each_stage_drops_only_expected_documents_and_preserves_schema(
    spark, folder, number, dropped
):
    docs = make_dirty_documents(documents(spark, INPUT_TEXTS))
    result = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    rows_by_id = collect_by_id(result, "text", "n_chars")
    assert (
        result.dtypes == docs.dtypes
        and rows_by_id.keys() == INPUT_TEXTS.keys() - dropped
    )
    assert all(n_chars == (text and len(text)) for text, n_chars in rows_by_id.values())


def test_quality_stage_preserves_near_duplicates_without_per_word_join(
    spark, folder, join_sizes
):
    n_copies, n_words = 150, 600
    texts = {
        n: apply_random_edits(prose(70, n_words, per_line=30), n, 1)
        for n in range(n_copies)
    }
    assert (
        collect_by_id(
            corpus_pipeline.apply_quality_rules(spark, documents(spark, texts), folder),
            "text",
        )
        == texts
    )
    assert max(join_sizes) < n_copies * n_words / 4


def test_empty_input_produces_empty_output(spark, folder):
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
