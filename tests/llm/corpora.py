"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row rows count digest spans kind start host words numbers kept document lane cuts a.b".split()


def prose(seed: int, word_count: int, per_line: int = 10**9) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdgklmnprstaeiouäé", k=rng.randint(2, 11)))
        for _ in range(word_count)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, word_count, per_line)
    )


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["other"], [words[index], prose(rng.random(), 1)]]
        )
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return duplicated null, empty, blank and short texts, plus texts with the minimum and maximum int64 ids."""
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "\x00 \U0001f6d2  x\n"] * 2
    return dict(enumerate(texts, -100)) | {
        -(2**63): prose(999, 70),
        2**63 - 1: "Z " + prose(999, 70),
    }


def table(
    spark: SparkSession,
    texts: dict,
    key: str = "doc_id",
    text_col: str = "text",
    **extra_columns: dict
) -> DataFrame:
    """Build a three-partition DataFrame of texts. ``extra_columns`` adds string columns, with values keyed by id."""
    columns = {
        key: pa.array(list(texts), pa.int64()),
        text_col: pa.array(list(texts.values()), pa.string()),
    }
    columns |= {
        name: pa.array(list(map(values.get, texts)), pa.string())
        for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_dirty_documents(
    df: DataFrame, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add exact duplicates, null-text duplicates, null ids and conflicting column names to the documents."""
    subset_df = df.where(F.pmod(key, 3) == 0)
    dirty_dfs = [
        subset_df,
        subset_df.withColumn(text_col, F.lit(None).cast("string")),
        subset_df.withColumn(key, F.lit(None)),
    ]
    for dirty_df in dirty_dfs:
        df = df.union(dirty_df)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(4)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique. Structs become tuples."""

    def structs_to_tuples(value):
        if isinstance(value, dict):
            return tuple(value.values())
        return list(map(structs_to_tuples, value)) if isinstance(value, list) else value

    rows = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: tuple(structs_to_tuples(row[name]) for name in columns)
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return (
        {key: value[0] for key, value in values_by_id.items()}
        if len(columns) == 1
        else values_by_id
    )
