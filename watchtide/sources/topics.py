"""Raw message topics, backed by Kafka or by files in a directory.

Both implementations return rows in ``RECORD_SCHEMA``, so jobs are independent of the backend.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.schemas import RECORD_SCHEMA
from watchtide.sources.tables import Table

EARLIEST = "earliest"
LATEST = "latest"

# About half a gigabyte at typical message sizes.
_MESSAGES_PER_TASK = 1_000_000

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    # Whether ``read_stream`` natively supports starting from the latest offset.
    seeks_latest: bool

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def read_stream(self, start: str) -> DataFrame:
        """Read messages as a stream, beginning at ``start`` unless resuming from a checkpoint."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages from the ``record_key`` and ``record_value`` columns."""


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``RECORD_SCHEMA``."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka ``connector`` or a compatible one.

    ``options`` are passed to the connector unchanged. Reads use ``maxRecordsPerPartition`` to split
    a large topic partition across tasks. ``maxOffsetsPerTrigger`` splits a backlog into micro-batches.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    seeks_latest = True

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read)

    def read_stream(self, start: str) -> DataFrame:
        return self._subscribe(self.spark.readStream.option("startingOffsets", start))

    def publish(self, messages_df: DataFrame) -> None:
        key_value_df = messages_df.selectExpr(
            "record_key AS key", "record_value AS value"
        )
        self._connect(key_value_df.write).save(mode="append", topic=self.name)

    def _subscribe(self, reader) -> DataFrame:
        reader = reader.option("maxRecordsPerPartition", _MESSAGES_PER_TASK)
        return from_kafka_columns(self._connect(reader).load(subscribe=self.name))

    def _connect(self, reader_or_writer):
        kafka_options = {"kafka.bootstrap.servers": self.servers, **self.options}
        return reader_or_writer.format(self.connector).options(**kafka_options)


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a table, such as a topic archive. New files are read as new messages."""

    table: Table
    seeks_latest = False

    def read(self) -> DataFrame:
        return self.table.read(RECORD_SCHEMA)

    def read_stream(self, start: str) -> DataFrame:
        return self.table.read_stream(RECORD_SCHEMA)

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, using a new topic partition per task.

        This makes (partition, offset) pairs unique without a shuffle. Any extra columns are stored
        alongside the key and value.
        """
        max_partition_id = (
            self.table.read(RECORD_SCHEMA, missing_ok=True)
            .agg(F.max("partition_id"))
            .first()[0]
        )
        next_partition_id = 0 if max_partition_id is None else max_partition_id + 1
        records_df = messages_df.withColumns(
            {
                "partition_id": F.spark_partition_id().cast("long") + next_partition_id,
                "record_offset": F.monotonically_increasing_id() % _ROWS_PER_TASK,
                "broker_time": F.current_timestamp(),
            }
        )
        records_df.write.save(self.table.path, self.table.format, "append")
