"""The standard layout of tables and streaming checkpoints under a root directory."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from watchtide.sources.scratch import create_scratch_dir
from watchtide.sources.tables import Table


class Lakehouse:
    """Provides the table for each layer under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_format: str = "parquet",
        stream_options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._root = root
        self._format = table_format
        self._stream_options = stream_options or {}
        self.bronze = self.table("bronze")
        self.quarantine = self.table("quarantine")
        self.silver = self.table("silver")
        self.gold = self.table("gold")
        self.hourly = self.table("hourly")
        self.anomalies = self.table("anomalies")
        self.alerts = self.table("alerts")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch space that is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def table(self, name: str) -> Table:
        return Table(
            self._spark, f"{self._root}/{name}", self._format, self._stream_options
        )

    def checkpoint(self, stream_name: str) -> str:
        return f"{self._root}/checkpoints/{stream_name}"
