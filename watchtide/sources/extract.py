"""Access to an extract, a read-only directory that stores each table as ``<name>.parquet``.

A lakehouse root can also be used as an extract, so any query can read the tables maintained by the jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from watchtide import schemas
from watchtide.sources.tables import Table
from watchtide.sources.topics import FileTopic

EXTRACT_SCHEMAS = {
    "topic_records": schemas.RECORD_SCHEMA,
    "bronze_events": schemas.EVENT_SCHEMA,
    "silver_events": schemas.EVENT_SCHEMA,
    "gold_metrics": schemas.GOLD,
    "hourly_store": schemas.HOURLY,
    "alert_log": schemas.ALERT_LOG_SCHEMA,
    "incident_labels": schemas.INCIDENT_LABEL_SCHEMA,
    "backfill_requests": schemas.BACKFILL_REQUEST_SCHEMA,
}

# Maps extract table names to lakehouse table names.
_EXTRACT_TO_LAKEHOUSE_TABLE = {
    "topic_records": "topic",
    "bronze_events": "bronze",
    "silver_events": "silver",
    "gold_metrics": "gold",
    "hourly_store": "hourly",
    "alert_log": "alerts",
}


class Extract:
    """Reader for the tables in ``folder``. Each table is a Parquet file or a directory of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> Table:
        extract_table = Table(self._spark, f"{self._folder}/{name}.parquet")
        if extract_table.location.exists():
            return extract_table
        lakehouse_table = Table(
            self._spark, f"{self._folder}/{_EXTRACT_TO_LAKEHOUSE_TABLE.get(name, name)}"
        )
        return lakehouse_table if lakehouse_table.location.exists() else extract_table

    def read(self, name: str) -> DataFrame:
        return self.table(name).read(EXTRACT_SCHEMAS[name])

    def topic(self) -> FileTopic:
        return FileTopic(self.table("topic_records"))
