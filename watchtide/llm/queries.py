"""Queries that run each corpus operator on a full extract table and report counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.llm import corpus
from watchtide.llm.archive.bundles import Archive
from watchtide.llm.corpus import read_table
from watchtide.llm.decontamination.search import find_contamination
from watchtide.llm.dedup.de_bruijn import remove_repeated_passages
from watchtide.llm.dedup.jaccard import similarity_classes
from watchtide.llm.dedup.suffix_array import remove_repeated_bytes
from watchtide.llm.extraction.main_text import extract_main_text
from watchtide.llm.packing.harmonic import assign_sequences, chunk_documents
from watchtide.llm.privacy import spans
from watchtide.llm.privacy.labelers import BASE_KINDS
from watchtide.llm.privacy.personal_data import find_personal_data
from watchtide.llm.privacy.secret_scan import BASE_RULES, find_secrets
from watchtide.llm.quality import assess_quality
from watchtide.sources.scratch import create_scratch_dir


def _count_removed_chars() -> Column:
    return corpus.total(
        F.transform("spans", lambda span: span["end"] - span["start"])
    ).alias("n_removed")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _count_removed_chars(),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-word passages seen in earlier documents."""
    normalised_text = F.array_join(corpus.words(F.col("text")), " ")
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        _count_removed_chars(),
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the location and kind of each PII span in each document."""
    return _build_span_report(
        find_personal_data(read_table(spark, folder, "documents")), BASE_KINDS
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the location and kind of each credential in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, folder, "documents")),
        [rule.kind for rule in BASE_RULES],
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new WARC archive and return the records read back from it."""
    archive = Archive(spark, create_scratch_dir(spark))
    archive.write(read_table(spark, folder, "pages"))
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return similarity_classes(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, and which items it matches."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    chunks = chunk_documents(read_table(spark, folder, "documents"))
    return assign_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics, its boilerplate and whether it passes the quality rules."""
    return assess_quality(read_table(spark, folder, "documents")).drop("document")
