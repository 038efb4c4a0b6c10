"""Utilities for persisting intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from watchtide.session import fallback_settings
from watchtide.sources.files import TemporaryDirectory

# Upstream shuffle files are no longer needed once the table is written.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# By default a task sorts its rows by bucket, even if it only writes to one or a few buckets.
_BUCKETED_WRITE_CONF = _WRITE_CONF | {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchtide-"))
    return sc.getCheckpointDir()


def _create_temp_dir(spark: SparkSession) -> TemporaryDirectory:
    return TemporaryDirectory(
        spark, f"{_get_scratch_root(spark)}/watchtide-{uuid.uuid4().hex}"
    )


def _write_and_read_back(rows: DataFrame, folder: TemporaryDirectory) -> DataFrame:
    spark = rows.sparkSession
    with fallback_settings(spark, _WRITE_CONF):
        rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _write_and_read_back_bucketed(
    rows: DataFrame, folder: TemporaryDirectory, bucket_column: str
) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"watchtide_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with fallback_settings(spark, _BUCKETED_WRITE_CONF):
        rows.write.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=f"{folder}/rows"
        )
    # Bucketing metadata requires a catalog table. The DataFrame and its files remain valid after the drop.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return str(_create_temp_dir(spark))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table for the lifetime of the application.

    The result survives executor loss and has size statistics, so a later join broadcasts it only
    if it is smaller than ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _write_and_read_back(rows, _create_temp_dir(rows.sparkSession))


def materialize_bucketed(rows: DataFrame, bucket_column: str) -> DataFrame:
    """Like ``materialize``, but joins and aggregations on ``bucket_column`` need no shuffle.

    There is one bucket per shuffle partition, and each task writes one file per bucket it has rows
    for. ``rows`` should therefore be partitioned by ``bucket_column`` already, or have few distinct
    keys per task.
    """
    return _write_and_read_back_bucketed(
        rows, _create_temp_dir(rows.sparkSession), bucket_column
    )


class Workspace:
    """Context manager that holds a computation's scratch tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: list[TemporaryDirectory] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._free(len(self._folders))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but scoped to this workspace."""
        self._folders.append(_create_temp_dir(rows.sparkSession))
        return _write_and_read_back(rows, self._folders[-1])

    def keep_bucketed(self, rows: DataFrame, bucket_column: str) -> DataFrame:
        """Like ``materialize_bucketed``, but scoped to this workspace."""
        self._folders.append(_create_temp_dir(rows.sparkSession))
        return _write_and_read_back_bucketed(rows, self._folders[-1], bucket_column)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete all earlier scratch tables."""
        materialized_df = self.keep(rows)
        self._free(len(self._folders) - 1)
        return materialized_df

    def _free(self, count: int) -> None:
        for _ in range(count):
            self._folders.pop(0).remove()
