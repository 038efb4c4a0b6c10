"""Replay stored rows through a streaming query as numbered input batches (deliveries).

A stream's output depends on its micro-batch boundaries and on when it was restarted. A replay
reproduces both from a stored table, for example to find events dropped as late after an outage.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from watchtide.functions.time import instant
from watchtide.schemas import INT, build_schema
from watchtide.sources.scratch import create_scratch_dir
from watchtide.sources.tables import Table, create_empty_df
from watchtide.streaming.runtime import catch_up


def delivery_number(arrival_time: Column, cutoffs: Sequence[datetime]) -> Column:
    """Return 1 before the first cutoff, 2 before the second, and so on. Null arrival times come last."""
    cutoffs_passed = sum(
        ((arrival_time >= instant(cutoff)).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    return F.coalesce(cutoffs_passed, F.lit(len(cutoffs))) + 1


def _build_nested_projection(field_paths: Sequence[str]) -> list[Column]:
    """Return columns that select ``field_paths``, keeping each nested field in its parent struct."""
    columns = []
    for name in dict.fromkeys(path.partition(".")[0] for path in field_paths):
        nested_paths = [path for path in field_paths if path.startswith(f"{name}.")]
        columns.append(
            F.struct(*nested_paths).alias(name) if nested_paths else F.col(name)
        )
    return columns


class StreamReplayer:
    """Replays ``df`` unchanged into a stream's source table, ``inbox``, in ``delivery`` number order.

    If the stream reads only some ``fields``, such as ``geo.region``, list them to avoid copying the rest.
    """

    # Trigger interval for replaying into a running stream: poll again as soon as it is idle.
    POLLING = timedelta(0)

    def __init__(self, df: DataFrame, delivery: Column, fields: Sequence[str] = ("*",)):
        spark = df.sparkSession
        scratch_dir = create_scratch_dir(spark)
        self._waiting = Table(spark, f"{scratch_dir}/waiting")
        numbered_df = df.select(
            *_build_nested_projection(fields), delivery.alias("delivery")
        )
        numbered_df.write.parquet(self._waiting.path, partitionBy="delivery")
        self.deliveries = sorted(
            int(delivery_id) for delivery_id in self._waiting.folders("delivery")
        )
        # Recursive lookup disables partition discovery, so directory names do not become a column.
        self.inbox = Table(
            spark,
            f"{scratch_dir}/inbox",
            stream_options={"recursiveFileLookup": "true"},
        )
        self.inbox.location.make_folder()

    def deliver(self, delivery_id: int) -> None:
        """Move one delivery into ``inbox``, if it has any rows."""
        if delivery_id in self.deliveries:
            partition_name = f"delivery={delivery_id}"
            (self._waiting.location / partition_name).move_to(
                self.inbox.location / partition_name
            )

    def deliver_to_running(self, query: StreamingQuery, *delivery_ids: int) -> None:
        """Feed deliveries to a running ``query``, wait for it to process each one, then stop it."""
        try:
            for delivery_id in delivery_ids:
                self.deliver(delivery_id)
                catch_up(query)
        finally:
            query.stop()

    def run_with_restarts(
        self,
        start: Callable[[Table], StreamingQuery],
        after_each: Callable[[int], None] | None = None,
    ) -> None:
        """For each delivery, start the query on ``inbox`` and run it to completion."""
        for delivery_id in self.deliveries:
            self.deliver(delivery_id)
            start(self.inbox).awaitTermination()
            if after_each:
                after_each(delivery_id)


class StreamRunLog:
    """Tracks which run of a stream appended each file of a Parquet table."""

    def __init__(self, table: Table, schema: StructType):
        self._table = table
        self._schema = schema
        self._runs: dict[str, int] = {}

    def note(self, run_id: int) -> None:
        """Attribute files added since the last call to ``run_id``. Files are listed, not read."""
        for path in self._table.read(self._schema, missing_ok=True).inputFiles():
            self._runs.setdefault(path.rpartition("/")[2], run_id)

    def rows(self, run_column: str) -> DataFrame:
        """Return the table's rows, with ``run_column`` identifying the run that appended each one."""
        if not self._runs:
            return create_empty_df(
                self._table.spark, build_schema(self._schema, **{run_column: INT})
            )
        file_runs = pa.table(
            {
                "file": list(self._runs),
                run_column: pa.array(self._runs.values(), pa.int32()),
            }
        )
        return (
            self._with_files()
            .join(self._table.spark.createDataFrame(file_runs), "file")
            .drop("file")
        )

    def _with_files(self) -> DataFrame:
        return self._table.read(self._schema).withColumn(
            "file", F.col("_metadata.file_name")
        )
