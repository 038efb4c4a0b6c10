"""Table abstraction with the read and write operations used by jobs."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchtide.functions.time import date_literal, instant, utc_date
from watchtide.operators.primitives.joins import join_null_safe
from watchtide.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, build_schema
from watchtide.sources.files import Location, TemporaryDirectory
from watchtide.sources.scratch import Workspace, cached

# The two supported partition columns.
DATE_PARTITION_COLUMN = "event_date"
BATCH_PARTITION_COLUMN = "batch_id"

# Sentinel for rows that a batch job appends to a batch-partitioned table. No stream uses this ID.
_NO_BATCH_ID = -1

# Spark's batch and streaming readers ignore directories whose names start with an underscore.
_CORRECTIONS = "_corrections_by_"
_PENDING = "_pending"


class RowKey(NamedTuple):
    """The key ``columns`` that identify a table row, and its event ``time`` column."""

    name: str
    columns: StructType
    time: str


EVENT_ROW_KEY = RowKey("event", build_schema(event_id=STRING), "event_time")
WINDOW_ROW_KEY = RowKey(
    "window",
    build_schema(window_start=TIMESTAMP, feature=STRING, region=STRING),
    "window_start",
)


class TableLayoutError(ValueError):
    """Raised when a write would lose or hide data at the target location."""


def date_partition_filter(dates: Iterable[date]) -> Column:
    """Return a predicate for :meth:`Table.read_dated` that prunes partitions outside ``dates``."""
    return F.col(DATE_PARTITION_COLUMN).isin([date_literal(day) for day in dates])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


@dataclass(frozen=True)
class Table:
    """A table at ``path``, in a Spark file format or, if the connector is available, ``delta``.

    Reads take an explicit schema. This avoids scanning file footers for schema inference, and
    columns missing from older rows are read as null. ``stream_options`` are passed to the stream
    reader; for example, ``maxBytesPerTrigger`` splits a backlog into micro-batches.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    stream_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _is_delta(self) -> bool:
        return self.format == "delta"

    def folder_column(self) -> str | None:
        """Return the table's partition column, or None if it has none."""
        location = self.location
        return next(
            (
                c
                for c in (DATE_PARTITION_COLUMN, BATCH_PARTITION_COLUMN)
                if location.count(f"{c}=*")
            ),
            None,
        )

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink, whose rows other jobs may only :meth:`correct`."""
        return (
            self.location.count(f"{{_spark_metadata,{BATCH_PARTITION_COLUMN}=*}}") > 0
        )

    def folders(self, partition_column: str) -> list[str]:
        """Return the existing values of ``partition_column`` as sorted strings."""
        return [
            name.partition("=")[2]
            for name in self.location.names(f"{partition_column}=*")
        ]

    def read(self, schema: StructType, missing_ok: bool = False) -> DataFrame:
        """Read the ``schema`` columns with corrections applied. With ``missing_ok``, a missing table is empty."""
        if missing_ok and not self.location.exists():
            return create_empty_df(self.spark, schema)
        correction_dirs = self.location.names(f"{_CORRECTIONS}*")
        for row_key in (EVENT_ROW_KEY, WINDOW_ROW_KEY):
            if _CORRECTIONS + row_key.name in correction_dirs:
                return self._read_corrected(schema, row_key)
        return self._load(self.spark.read, self.path, schema)

    def read_dated(
        self, schema: StructType, time_column: str, missing_ok: bool = False
    ) -> DataFrame:
        """Like :meth:`read`, but add ``event_date`` so that filters on it can prune date partitions."""
        if self.folder_column() == DATE_PARTITION_COLUMN:
            return self.read(build_schema(schema, event_date=DATE))
        return self.read(schema, missing_ok).withColumn(
            DATE_PARTITION_COLUMN, utc_date(time_column)
        )

    def read_dates(
        self,
        schema: StructType,
        time_column: str,
        start_date: date,
        end_date: date,
        missing_ok: bool = False,
    ) -> DataFrame:
        """Like :meth:`read_dated` for an inclusive date range, pruning other partitions and row groups."""
        start_time = datetime.combine(start_date, time.min)
        end_time = datetime.combine(end_date, time.max)
        return (
            self.read_dated(schema, time_column, missing_ok)
            .where(
                F.col(DATE_PARTITION_COLUMN).between(
                    date_literal(start_date), date_literal(end_date)
                )
            )
            .where(F.col(time_column).between(instant(start_time), instant(end_time)))
        )

    def read_stream(self, schema: StructType) -> DataFrame:
        """Read existing and newly appended rows as a stream. Corrections are not applied."""
        reader = self.spark.readStream.options(**self.stream_options)
        path = self.path
        if self.location.is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        # The first partition may appear only after the stream's schema has been resolved.
        partitioned_schema = build_schema(schema, event_date=DATE, batch_id=LONG)
        return self._load(reader, path, partitioned_schema).select(schema.names)

    def append(self, df: DataFrame, time_column: str) -> None:
        """Append rows using the table's existing partitioning. Empty input writes no files.

        Each append writes to its own staging directory and then moves the files into place, so
        appends can run concurrently and a failure during computation leaves no partial output.
        """
        partition_column = self.folder_column()
        self._require_layout(partition_column)
        with cached(df):
            if not df.count():
                return
            if partition_column == DATE_PARTITION_COLUMN:
                writer = _date_partitioned_writer(df, time_column)
            elif partition_column == BATCH_PARTITION_COLUMN:
                writer = _batch_partitioned_writer(df, _NO_BATCH_ID)
            else:
                writer = df.hint("rebalance").write
            if self._is_delta:
                writer.option("mergeSchema", True).save(
                    self.path, self.format, "append"
                )
                return
            staging_dir = TemporaryDirectory(
                self.spark, f"{self.path}/{_PENDING}-{uuid.uuid4().hex}"
            )
            try:
                writer.save(str(staging_dir), self.format, "append")
                # Create partition directories first so only files move and concurrent appends cannot collide.
                for partition_name in staging_dir.names("*=*"):
                    (self.location / partition_name).make_folder()
                staging_dir.merge_into(self.location)
            finally:
                staging_dir.remove()

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as its own partition, atomically and idempotently.

        Downstream streams therefore see each batch exactly once and in full. Only the first batch
        validates the table layout, so the cost of later batches does not grow with the table.
        """
        if batch_id == 0:
            self._require_layout(BATCH_PARTITION_COLUMN)
            if self.location.count(f"{BATCH_PARTITION_COLUMN}=[1-9]*"):
                raise TableLayoutError(
                    f"{self.path} holds the batches of another checkpoint"
                )
        if self._is_delta:
            self._overwrite(_batch_partitioned_writer(df, batch_id), "dynamic")
            return
        location = self.location
        if (location / f"{BATCH_PARTITION_COLUMN}={batch_id}").exists():
            # Streaming state only advances if the batch is evaluated.
            df.write.save(format="noop", mode="overwrite")
        else:
            _batch_partitioned_writer(df, batch_id).save(
                str(location / _PENDING), self.format, "overwrite"
            )
        (location / _PENDING).merge_into(location)

    def correct(
        self,
        row_key: RowKey,
        corrected_df: DataFrame,
        outdated_df: DataFrame | None = None,
    ) -> int:
        """Replace the stored rows ``outdated_df`` with ``corrected_df`` and return the number of changed keys.

        Only the changes are written, to a corrections log next to the data files, and :meth:`read`
        applies them (merge-on-read). Streams that read or write the table are unaffected, and a row
        appended later for a corrected key is not double-counted.
        """
        key_columns = row_key.columns.names
        row_hash = F.xxhash64(
            F.to_json(F.struct(*corrected_df.columns)), row_key.time
        ).alias("content")
        signed_df = corrected_df.select(*key_columns, row_hash, F.lit(1).alias("sign"))
        if outdated_df is not None:
            signed_df = signed_df.union(
                outdated_df.select(*key_columns, row_hash, F.lit(-1))
            )
        diff_df = (
            signed_df.groupBy(*key_columns, "content")
            .agg(F.sum("sign").alias("net"))
            .where("net != 0")
        )
        with Workspace() as workspace:
            changed_keys_df = workspace.keep(diff_df.select(key_columns).distinct())
            if changed_count := changed_keys_df.count():
                changes_df = join_null_safe(
                    corrected_df, changed_keys_df, key_columns, "semi"
                ).withColumn("is_row", F.lit(True))
                changes_df = changes_df.unionByName(
                    changed_keys_df, allowMissingColumns=True
                )
                corrections_table = self._corrections(row_key)
                dated_df = changes_df.withColumn(
                    DATE_PARTITION_COLUMN, utc_date(row_key.time)
                ).hint("rebalance")
                corrections_table.append_batch(
                    dated_df, len(corrections_table.folders(BATCH_PARTITION_COLUMN))
                )
        return changed_count

    def replace(self, df: DataFrame, dated_by: str | None = None) -> None:
        """Overwrite the table's data and schema, partitioning by the date of column ``dated_by`` if given."""
        self._require_replaceable(df)
        writer = _date_partitioned_writer(df, dated_by) if dated_by else df.write
        self._overwrite(writer.option("overwriteSchema", True), "static")

    def replace_dates(
        self, df: DataFrame, time_column: str, dates: Iterable = ()
    ) -> None:
        """Overwrite the date partitions present in ``df``, and truncate any others listed in ``dates``.

        ``df`` may be derived from this table: old files are replaced only after all tasks succeed.
        """
        self._replace_folders(
            _date_partitioned_writer(df, time_column),
            DATE_PARTITION_COLUMN,
            dates,
            df.schema,
        )

    def replace_batches(self, df: DataFrame, batch_ids: Iterable[int]) -> None:
        """Like :meth:`replace_dates`, for rows that include the ``batch_id`` partition column."""
        writer = df.write.partitionBy(BATCH_PARTITION_COLUMN)
        self._replace_folders(writer, BATCH_PARTITION_COLUMN, batch_ids, df.schema)

    def _corrections(self, row_key: RowKey) -> "Table":
        """Return the corrections log: a tombstone per correction and key, plus the replacement row if any."""
        return Table(self.spark, f"{self.path}/{_CORRECTIONS}{row_key.name}/rows")

    def _read_corrected(self, schema: StructType, row_key: RowKey) -> DataFrame:
        key_columns = row_key.columns.names
        keyed_schema = StructType(
            [
                *schema,
                *(
                    column
                    for column in row_key.columns
                    if column.name not in schema.names
                ),
            ]
        )
        changes_df = self._corrections(row_key).read(
            build_schema(keyed_schema, is_row=BOOLEAN, batch_id=LONG)
        )
        newest_first = Window.partitionBy(key_columns).orderBy(
            F.desc(BATCH_PARTITION_COLUMN), F.desc("is_row")
        )
        latest_df = changes_df.withColumn(
            "recency", F.row_number().over(newest_first)
        ).where("recency = 1 AND is_row")
        unchanged_df = join_null_safe(
            self._load(self.spark.read, self.path, keyed_schema),
            changes_df.select(key_columns),
            key_columns,
            "anti",
        )
        return unchanged_df.select(schema.names).union(latest_df.select(schema.names))

    def _load(self, reader, path: str, schema: StructType) -> DataFrame:
        if self._is_delta:
            return reader.format(self.format).load(path).to(schema)
        return reader.format(self.format).schema(schema).load(path).select(schema.names)

    def _overwrite(self, writer: DataFrameWriter, mode: str) -> None:
        writer.option("partitionOverwriteMode", mode).save(
            self.path, self.format, "overwrite"
        )

    def _replace_folders(
        self,
        writer: DataFrameWriter,
        partition_column: str,
        partition_values: Iterable,
        schema: StructType,
    ) -> None:
        self._require_layout(partition_column)
        location = self.location
        existing_values = set(self.folders(partition_column)) & {
            str(value) for value in partition_values
        }
        files_by_partition = {
            value: (location / f"{partition_column}={value}").names()
            for value in existing_values
        }
        self._overwrite(writer, "dynamic")

        # Dynamic overwrite only replaces partitions that receive rows, so truncate the other requested ones.
        empty_df = create_empty_df(self.spark, schema).drop(partition_column)
        for value, previous_files in files_by_partition.items():
            partition_dir = location / f"{partition_column}={value}"
            if partition_dir.names() != previous_files:
                continue
            if self._is_delta:
                empty_writer = (
                    self.spark.read.load(self.path, self.format).limit(0).write
                )
                self._overwrite(
                    empty_writer.option(
                        "replaceWhere", f"{partition_column} = '{value}'"
                    ),
                    "static",
                )
            else:
                empty_df.write.save(str(partition_dir), self.format, "overwrite")

    def _require_layout(self, partition_column: str | None) -> None:
        """Validate the partition layout, since readers silently skip rows when layouts are mixed."""
        if self._is_delta:
            return
        location = self.location
        self._require_no_stream(location)
        matching_count = location.count(
            f"{partition_column}=*" if partition_column else f"[!_.]*.{self.format}"
        )
        if location.is_file() or location.count("[!_.]*") > matching_count:
            expected_layout = (
                f"folders by {partition_column}"
                if partition_column
                else f"a folder of {self.format} files"
            )
            raise TableLayoutError(
                f"{self.path} must hold nothing but {expected_layout}"
            )

    def _require_replaceable(self, df: DataFrame) -> None:
        """Guard against a mistyped path, whose contents an overwrite would destroy."""
        location = self.location
        if self._is_delta or not location.exists():
            return
        self._require_no_stream(location)
        matching_count = location.count("[!_.]*=*") + location.count(
            f"part-*.{self.format}"
        )
        if location.is_file() or location.count("[!_.]*") > matching_count:
            raise TableLayoutError(f"{self.path} holds something other than one table")
        if location.is_read_by(df):
            raise TableLayoutError(
                f"{self.path} cannot be replaced by rows that are read from it"
            )

    def _require_no_stream(self, location: Location) -> None:
        if location.count("_spark_metadata"):
            raise TableLayoutError(
                f"{self.path} belongs to a stream, whose file log would hide batch writes; "
                "correct it, or work on a compacted copy"
            )


def _date_partitioned_writer(df: DataFrame, time_column: str) -> DataFrameWriter:
    """Return a writer that produces few, time-sorted files per date. Rebalancing splits skewed dates."""
    return (
        df.withColumn(DATE_PARTITION_COLUMN, utc_date(time_column))
        .hint("rebalance", DATE_PARTITION_COLUMN)
        .sortWithinPartitions(DATE_PARTITION_COLUMN, time_column)
        .write.partitionBy(DATE_PARTITION_COLUMN)
    )


def _batch_partitioned_writer(df: DataFrame, batch_id: int) -> DataFrameWriter:
    return df.withColumn(
        BATCH_PARTITION_COLUMN, F.lit(batch_id).cast("long")
    ).write.partitionBy(BATCH_PARTITION_COLUMN)
