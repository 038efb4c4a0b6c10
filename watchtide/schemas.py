"""Schemas for the event payload and all stored tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# A series is the unit of monitoring: one feature in one region.
SERIES_KEY = ("feature", "region")
WINDOW_KEY = ("window_start", *SERIES_KEY)

# A message's unique key, and the sort key for its arrival order in the topic.
RECORD_ID_COLUMNS = ("partition_id", "record_offset")
ARRIVAL_ORDER_COLUMNS = ("broker_time", *RECORD_ID_COLUMNS)

# The JSON payload sent by clients.
PAYLOAD_SCHEMA = build_schema(
    event_id=STRING,
    event_type=STRING,
    user_id=STRING,
    session_id=STRING,
    event_ts=STRING,
    ingest_ts=STRING,
    product=build_schema(feature=STRING, action=STRING),
    device=build_schema(os=STRING, app_version=STRING),
    geo=build_schema(country=STRING, region=STRING),
    metrics=build_schema(latency_ms=INT, value=DOUBLE),
)
EVENT_SCHEMA = build_schema(PAYLOAD_SCHEMA, event_time=TIMESTAMP)

RECORD_POSITION_SCHEMA = build_schema(
    partition_id=LONG, record_offset=LONG, broker_time=TIMESTAMP
)
RECORD_SCHEMA = build_schema(
    RECORD_POSITION_SCHEMA, record_key=BINARY, record_value=BINARY
)
BRONZE = build_schema(EVENT_SCHEMA, RECORD_POSITION_SCHEMA)
QUARANTINE_SCHEMA = build_schema(RECORD_SCHEMA, reason=STRING, event_id=STRING)

WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, feature=STRING, region=STRING
)
GOLD = build_schema(
    WINDOW_SCHEMA, events_count=LONG, avg_latency_ms=DOUBLE, p95_latency_ms=INT
)
HOURLY = build_schema(WINDOW_SCHEMA, event_count=LONG, avg_latency_ms=DOUBLE)
ANOMALY_SCHEMA = build_schema(
    GOLD,
    mean_events=DOUBLE,
    std_events=DOUBLE,
    mean_latency=DOUBLE,
    std_latency=DOUBLE,
    event_count_zscore=DOUBLE,
    latency_zscore=DOUBLE,
    is_anomaly=BOOLEAN,
)

ALERT_TIMESTAMPS_SCHEMA = build_schema(escalated_at=TIMESTAMP, replayed_at=TIMESTAMP)
ALERT_LOG_SCHEMA = build_schema(WINDOW_SCHEMA, ALERT_TIMESTAMPS_SCHEMA)
ALERT_SCHEMA = build_schema(ANOMALY_SCHEMA, ALERT_TIMESTAMPS_SCHEMA)
# A row whose only alert timestamp is ``retracted_at`` retracts earlier escalations for its window.
REVISED_ALERT_SCHEMA = build_schema(ALERT_SCHEMA, retracted_at=TIMESTAMP)

INCIDENT_LABEL_SCHEMA = build_schema(
    incident_id=LONG,
    feature=STRING,
    region=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    kind=STRING,
)
BACKFILL_REQUEST_SCHEMA = build_schema(request_id=LONG, start_ts=STRING, end_ts=STRING)


def get_leaf_field_types(schema: StructType) -> dict[str, DataType]:
    """Map each leaf field's dotted path, such as ``geo.region``, to its data type."""
    leaf_types = {}
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            nested_types = get_leaf_field_types(field.dataType)
            leaf_types.update(
                {
                    f"{field.name}.{path}": data_type
                    for path, data_type in nested_types.items()
                }
            )
        else:
            leaf_types[field.name] = field.dataType
    return leaf_types
