"""From raw documents to packed token sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns
and keep ``n_chars`` in sync with the text. The first stage drops null and empty texts; later stages
keep them. Rows with a null id are dropped, and the remaining rows are deduplicated by id.

    python corpus_pipeline.py FOLDER OUTPUT

reads ``documents.parquet`` and ``benchmark.parquet`` from FOLDER and writes the packed chunks to OUTPUT.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.llm.corpus import deduplicate_by_id, read_table
from watchtide.llm.decontamination.search import find_contamination
from watchtide.llm.dedup.jaccard import similarity_classes
from watchtide.llm.packing.harmonic import assign_sequences, chunk_documents
from watchtide.llm.privacy.personal_data import redact_personal_data
from watchtide.llm.quality import assess_quality
from watchtide.session import build_session
from watchtide.sources.scratch import Workspace, materialize


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    return deduplicated_df.join(
        materialize(rejected_df.select("doc_id")), "doc_id", "anti"
    ).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or mostly boilerplate."""
    return _refresh_char_count(assess_quality(docs).where("kept").select("document.*"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _exclude_documents(
        docs,
        similarity_classes(docs, count_links=False).where("component_id != doc_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark in ``sf_dir``."""
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders."""
    return _refresh_char_count(redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids``, each with a checksum, sequence id and offset."""
    return assign_sequences(
        chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each result is materialized as Parquet and released once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace()
    for _, stage in STAGES:
        docs = workspace.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.folder).write.parquet(
        arguments.output
    )
