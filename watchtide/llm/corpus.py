"""Input normalization and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row with the lexicographically greatest text.

    Duplicates are detected from the id column alone, and only those rows are shuffled in full.
    """
    df = df.where(F.col(id_column).isNotNull())
    id_counts = df.groupBy(id_column).agg(F.count("*").alias("rows"))
    duplicate_ids = materialize(id_counts.where("rows > 1").select(id_column))
    if duplicate_ids.isEmpty():
        return df
    packed = df.select(id_column, text_column, F.struct("*").alias("row"))
    max_text_row = F.max_by("row", F.struct(text_column, F.to_json("row"))).alias("row")
    deduplicated = (
        packed.join(duplicate_ids, id_column, "semi")
        .groupBy(id_column)
        .agg(max_text_row)
    )
    return (
        packed.join(duplicate_ids, id_column, "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def left_shuffle_join(
    wide_df: DataFrame, narrow_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join full-text rows with ``narrow_df`` (at most one row per key) using a shuffle hash join.

    ``narrow_df`` grows with the corpus, so it is never broadcast. Each task builds a hash table from
    its partition of it and streams the text rows through without sorting or spilling them.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), list(join_keys), "left")


def coalesce_to_empty(column_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
