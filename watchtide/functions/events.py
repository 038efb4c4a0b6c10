"""Column expressions over event fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchtide.defaults import SLOW_LATENCY_MS
from watchtide.schemas import EVENT_SCHEMA, get_leaf_field_types

# Selecting these paths flattens an event: each column is named after its leaf field.
FLAT_EVENT_COLUMNS = tuple(get_leaf_field_types(EVENT_SCHEMA))


def is_event_type(event_type: str) -> Column:
    """Return whether the event has exactly this type; false if its type is null."""
    return F.col("event_type").eqNullSafe(event_type)


def is_slow(threshold_ms: int = SLOW_LATENCY_MS) -> Column:
    """Return whether a flattened event's latency is at least ``threshold_ms``."""
    return F.col("latency_ms") >= threshold_ms


def explode_dimensions(dimensions: Sequence[str]) -> Column:
    """Unpivot the given string columns into one ``dimension``, ``dimension_value`` row each."""
    entries = [
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("dimension_value"))
        for name in dimensions
    ]
    return F.inline(F.array(*entries))
