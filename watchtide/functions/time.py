"""UTC time arithmetic.

All calculations use microseconds since the epoch, so results do not depend on the session or
system time zone.
"""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchtide.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ISO_DATETIME_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for watermarks and time windows."""
    return f"{duration // MILLISECOND} milliseconds"


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. A naive ``moment`` is interpreted as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, which reset clocks report."""
    return F.date_from_unix_date(F.lit((day - EPOCH.date()).days))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(interval))))


def bucket_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and ``timestamp``."""
    return F.call_function(
        "div",
        F.unix_micros(floor_timestamp(timestamp, interval)),
        F.lit(to_micros(interval)),
    )


def bucket_index_in_period(
    timestamp: ColumnOrName, interval: timedelta, period: timedelta
) -> Column:
    """Return the bucket index within ``period``, such as the hour of the day."""
    return F.pmod(bucket_index(timestamp, interval), F.lit(period // interval)).cast(
        "int"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(bucket_index(timestamp, DAY).cast("int"))


def format_utc_minute(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as a human-readable UTC minute, such as ``2025-01-20 13:05``."""
    hour_and_minute = bucket_index_in_period(
        timestamp, HOUR, DAY
    ), bucket_index_in_period(timestamp, MINUTE, HOUR)
    return F.format_string(
        "%s %02d:%02d", utc_date(timestamp).cast("string"), *hour_and_minute
    )


def elapsed_time(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return ``end`` minus ``start`` as a fractional number of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def steps(start: ColumnOrName, end: ColumnOrName, interval: timedelta) -> Column:
    """Return an array of timestamps from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    micros_sequence = F.sequence(
        F.unix_micros(start), F.unix_micros(end), F.lit(to_micros(interval))
    )
    return F.transform(micros_sequence, lambda micros: F.timestamp_micros(micros))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp string, assuming UTC if it has no offset. Invalid input yields null.

    A plain cast would be too lenient: it accepts a bare year, time zone names and padding.
    """
    text = as_column(text)
    with_offset = F.when(
        text.rlike(rf"\A{_ISO_DATETIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{_ISO_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def read_iso(text: str | None) -> datetime:
    """Parse a job argument using the rules of :func:`parse_iso_timestamp`; raise ``ValueError`` if invalid."""
    if text is None or not re.fullmatch(
        f"{_ISO_DATETIME_PATTERN}{_ISO_OFFSET_PATTERN}?", text, re.ASCII
    ):
        raise ValueError(f"{text!r} is not an ISO time such as 2025-01-20T00:00:00")
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a possible time: {error}") from error
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(timezone.utc)
