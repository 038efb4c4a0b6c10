"""Fixed dates used by the built-in queries. Jobs and operators take them as arguments."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column

from watchtide.functions.time import DAY, parse_iso_timestamp, bucket_index
from watchtide.streaming.replay import delivery_number

_utc_datetime = partial(datetime, tzinfo=timezone.utc)

# Simulated run times for the scheduled jobs, just after the week that the extracts cover.
CHECK_TIME = _utc_datetime(2025, 1, 22, 0, 5)
RUN_TIME = _utc_datetime(2025, 1, 22, 0, 10)

FIRST_CHECK_TIME = _utc_datetime(2025, 1, 15, 0, 5)
LAST_CHECK_TIME = _utc_datetime(2025, 1, 22)

BACKFILL_RANGE = ("2025-01-20T00:00:00", "2025-01-20T23:59:59")

# Baselines and models are fitted on rows before these cutoffs.
CUSUM_BASELINE_END = _utc_datetime(2025, 1, 18)
TRAINING_END = _utc_datetime(2025, 1, 20)

# Ingestion start, stop and restart times.
INGESTION_EVENT_TIMES = (
    _utc_datetime(2025, 1, 16),
    _utc_datetime(2025, 1, 19),
    _utc_datetime(2025, 1, 20),
)

DELIVERY_CUTOFFS = (_utc_datetime(2025, 1, 18), _utc_datetime(2025, 1, 20))


def event_delivery_number() -> Column:
    """Assign each event to one of three replay batches based on its ``ingest_ts``."""
    return delivery_number(parse_iso_timestamp("ingest_ts"), DELIVERY_CUTOFFS)


def daily_delivery_number() -> Column:
    """Assign gold rows to one replay batch per UTC day."""
    return bucket_index("window_start", DAY)
