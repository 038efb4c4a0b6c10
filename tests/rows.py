"""Builders for small test datasets. All IDs, users and messages are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchtide.schemas import EVENT_SCHEMA, PAYLOAD_SCHEMA
from watchtide.sources.tables import Table

BASE_TIME = datetime(2025, 1, 20, tzinfo=timezone.utc)


def at(minutes: float = 0, **timedelta_kwargs) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def event(event_id: str | None, time: datetime | None, **fields) -> dict:
    """Build a valid event. ``fields`` overrides leaf fields, such as ``region``, or entire structs."""
    iso_time = time and time.isoformat()
    values = {
        "event_id": event_id,
        "event_type": "page_view",
        "user_id": "ann",
        "session_id": "s1",
        "event_ts": iso_time,
        "ingest_ts": iso_time,
        "feature": "search",
        "action": "open",
        "os": "web",
        "app_version": "1.0.0",
        "country": "FI",
        "region": "north",
        "latency_ms": 100,
        "value": 1.5,
        "event_time": time,
        **fields,
    }
    return {
        f.name: (
            values[f.name]
            if f.name in values
            else {leaf: values[leaf] for leaf in f.dataType.names}
        )
        for f in EVENT_SCHEMA
    }


def encode_message(event_row: dict) -> bytes:
    return json.dumps({name: event_row[name] for name in PAYLOAD_SCHEMA.names}).encode()


def record(offset: int, value: bytes | dict | None, **fields) -> dict:
    return {
        "partition_id": 0,
        "record_offset": offset,
        "broker_time": at(seconds=offset),
        "record_key": None,
        "record_value": encode_message(value) if isinstance(value, dict) else value,
        **fields,
    }


def window(
    offset: int, length: int = 1, feature="search", region="north", **fields
) -> dict:
    bounds = {"window_start": at(offset), "window_end": at(offset + length)}
    return {**bounds, "feature": feature, "region": region, **fields}


def minute(
    offset: int, count: int = 10, p95: int = 100, mean: float = 50.0, **series
) -> dict:
    return window(
        offset, events_count=count, avg_latency_ms=mean, p95_latency_ms=p95, **series
    )


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def append_data_file(table: Table, rows: list[dict], schema: StructType) -> Table:
    """Append one Parquet file to a table, simulating an external producer."""
    Path(table.path).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema), f"{table.path}/part-{uuid.uuid4().hex}.parquet"
    )
    return table


def list_data_files(folder: str) -> set[Path]:
    return {
        path
        for path in Path(folder).rglob("*.parquet")
        if "checkpoints" not in path.parts
    }


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
