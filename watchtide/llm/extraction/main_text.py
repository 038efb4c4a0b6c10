"""Train the block classifier on a sample of pages and apply it to the full dataset.

Training is weakly supervised, so no manual labels are needed. Where semantic markup such as
``article``, ``nav`` or a ``sidebar`` class identifies a page's sections, article blocks become
positive examples and all other blocks negative examples.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.llm import arrays, corpus
from watchtide.llm.extraction import network
from watchtide.llm.extraction.blocks import CONTENT_SECTIONS, Block, BlockParser
from watchtide.llm.extraction.features import compute_block_features
from watchtide.llm.extraction.layouts import LayoutGenerator
from watchtide.llm.extraction.network import Example, Weights
from watchtide.sources.scratch import materialize

_EXAMPLE_SCHEMA = "page_id long, vectors binary, labels binary, prose string"
_PROSE_CHARS = 1000


def _clean_pages(pages_df: DataFrame) -> DataFrame:
    return corpus.deduplicate_by_id(pages_df, "page_id", "html").select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.make_valid_utf8(corpus.coalesce_to_empty("html")).alias("html"),
    )


def _label_blocks(blocks: list[Block]) -> np.ndarray:
    return np.array(
        [block.place.part in CONTENT_SECTIONS for block in blocks], np.float32
    )


def _sample_training_examples(
    pages_df: DataFrame, sample_pages: int, sample_blocks: int
) -> tuple[list[Example], list[str]]:
    """Return labelled examples from a sample of pages, along with words from their article text."""

    def label_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        parser = BlockParser()
        for page in (
            page
            for batch in arrays.split_batches_by_size(batches, "html")
            for page in batch.to_pylist()
        ):
            blocks = parser.blocks(page["html"])
            del blocks[sample_blocks // 2 : max(0, len(blocks) - sample_blocks // 2)]
            if (labels := _label_blocks(blocks)).any():
                article_text = " ".join(
                    block.text for block in compress(blocks, labels)
                )[:_PROSE_CHARS]
                columns = [
                    [page["page_id"]],
                    [compute_block_features([blocks]).tobytes()],
                    [labels.tobytes()],
                    [article_text],
                ]
                yield pa.record_batch(
                    columns, names=["page_id", "vectors", "labels", "prose"]
                )

    sampled_ids_df = (
        pages_df.select("page_id")
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(sample_pages)
    )
    sample_df = pages_df.join(materialize(sampled_ids_df), "page_id")
    examples, words = [], []
    for row in sorted(sample_df.mapInArrow(label_partition, _EXAMPLE_SCHEMA).collect()):
        labels = np.frombuffer(row.labels, np.float32)
        examples.append(
            Example(
                np.frombuffer(row.vectors, np.float32).reshape(len(labels), -1), labels
            )
        )
        words += row.prose.split()
    return examples, words


def train_block_classifier(
    pages_df: DataFrame,
    sample_pages: int = 256,
    sample_blocks: int = 96,
    num_layouts: int = 1024,
    seed: int = 0,
) -> Weights:
    """Train the classifier on up to ``sample_pages`` pages plus ``num_layouts`` synthetic pages built from their text.

    Each sampled page contributes at most ``sample_blocks`` blocks, taken from its start and end, which
    bounds the data collected to the driver. The weights do not depend on how ``pages_df`` is partitioned.
    """
    examples, words = _sample_training_examples(
        _clean_pages(pages_df), sample_pages, sample_blocks
    )
    generator = LayoutGenerator(words, seed)
    parser = BlockParser()
    for _ in range(num_layouts):
        reference_blocks, input_blocks = map(parser.blocks, generator.draw())
        if input_blocks:
            examples.append(
                Example(
                    compute_block_features([input_blocks]),
                    _label_blocks(reference_blocks),
                )
            )
    return network.train(examples, seed=seed)


def predict_main_texts(weights: Weights, pages: list[list[Block]]) -> list[str]:
    """Return the main text of each page: the blocks classified as content, joined by spaces."""
    non_empty_pages = [blocks for blocks in pages if blocks]
    if not non_empty_pages:
        return [""] * len(pages)
    is_content = (
        network.scores(
            weights,
            compute_block_features(non_empty_pages),
            np.array(list(map(len, non_empty_pages))),
        )
        > 0
    ).tolist()
    offsets = arrays.counts_to_offsets(list(map(len, pages))).tolist()
    return [
        " ".join(block.text for block in compress(blocks, is_content[start:end]))
        for blocks, start, end in zip(pages, offsets, offsets[1:])
    ]


def extract_main_text(pages_df: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, the main ``text`` and its length ``n_chars``.

    Every block of the full HTML is classified in a single pass without a shuffle. If ``weights`` is
    omitted, a classifier is first trained on ``pages_df``. Null or empty HTML and pages without an
    article produce empty text, and a null url stays null. Rows with a null id are dropped, and rows
    with the same id count as one page.
    """
    weights = weights or train_block_classifier(pages_df)

    def extract_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        parser = BlockParser()
        for batch in arrays.split_batches_by_size(batches, "html", size=1 << 21):
            texts = predict_main_texts(
                weights, [parser.blocks(html) for html in batch["html"].to_pylist()]
            )
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    extracted_df = _clean_pages(pages_df).mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
