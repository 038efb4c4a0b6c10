"""Synthetic test extracts: an empty one and one that covers edge cases.

The edge-case extract is skewed: a third of all events share a user, session and series. Timestamps
fall on a coarse grid or one microsecond off it, so ties and exact boundary values are common.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import to_arrow_table, at, event, encode_message, minute, record, window
from watchtide.schemas import ALERT_TIMESTAMPS_SCHEMA
from watchtide.functions.time import EPOCH
from watchtide.sources.extract import EXTRACT_SCHEMAS

_MINUTES_PER_DAY = 1440
_DAY_OFFSETS = range(-5, 2)
_FEATURES = ["search", "Search", "cart", "", "café", "検索", "\U0001f6d2", "～", None]
_REGIONS = ["north", "south", "north ", None]
_EVENT_TYPES = [
    "page_view",
    "page_view",
    "checkout",
    "payment",
    "api_call",
    "error",
    "Payment",
    None,
]
_SERIES = [
    (f, r)
    for f in ("search", "cart", "\U0001f6d2", "～", None)
    for r in ("north", "south")
]

# Messages that are deliberately malformed or exhibit schema drift.
_EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"{}",
    b"[]",
    b"7",
    b"\xff\xfe",
    b'{"event_id": "cut", "metrics": {',
    b'{"event_id": "tail"} and more',
    b'{"event_id": "escape", "note": "\\x"}',
    b'{"event_id": 7, "event_ts": "2025-01-20 00:00:00", "metrics": {"latency_ms": 5}}',
    b'{"event_id": "twice", "extra": 1, "extra": "again", "geo": {"cell": [], "cell": true}}',
    b'{"geo.region": "flat", "product": "{}", "device": [{"os": "web"}], "user_id": false}',
    b'{"a\\": 12": "b\\": \\"c", "tags": ["x", ": y"], "metrics": {"latency_ms": 2147483648}}',
    b'{"event_id": null, "n42": null, "metrics": {"latency_ms": -2147483648, "value": "7"}}',
    b'{"metrics": {"latency_ms": 1e2, "value": -0.05e-3}, "": {}}',
    b'{"metrics": {"latency_ms": 007}}',
]


def _generate_event(rng: random.Random, event_id: str) -> dict:
    offset = rng.choice(_DAY_OFFSETS) * _MINUTES_PER_DAY + rng.randrange(600) / 2
    event_time = at(offset, microseconds=rng.choice([0, 0, 0, 1, -1]))
    delay = rng.choice(
        [0, 1, 60, 600, 600.000001, -5, -60, -200, 4000, 100_000, rng.random() * 9]
    )
    ingest_ts = (event_time + timedelta(seconds=delay)).isoformat()
    fields = {
        "event_type": rng.choice(_EVENT_TYPES),
        "user_id": rng.choice([None, "", *(f"user{n}" for n in range(40))]),
        "session_id": rng.choice(
            [None, "", *(f"s{offset // 90}-{n}" for n in range(8))]
        ),
        "ingest_ts": rng.choice(
            [ingest_ts] * 15 + [None, "soon", "2025-02-30T00:00:00Z"]
        ),
        "feature": rng.choice(_FEATURES),
        "region": rng.choice(_REGIONS),
        "os": rng.choice(["web", "ios", "  ", None]),
        "app_version": rng.choice(
            ["4.9.0", "4.10.0", "4.09.0", "4.9", "4.9.0\n", None]
        ),
        "latency_ms": rng.choice([0, 100, 100, 200, 2000, *rng.sample(range(400), 9)]),
        "value": rng.choice(
            [None, 0.0, -0.0, -3.0, 2.5, 40.0, float("nan"), float("inf")]
        ),
    }
    if rng.random() < 1 / 3:
        fields.update(
            user_id="guest", session_id="shared", feature="search", region="north"
        )
    if rng.random() < 0.05:
        fields[rng.choice(["product", "device", "geo"])] = None
    return event(event_id, event_time, **fields)


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    bot_burst = [
        event(
            f"burst{n}",
            at(70, seconds=n),
            user_id="bot",
            os="ios",
            latency_ms=9000 + n % 3,
        )
        for n in range(-150, 150)
    ]
    unpaid_checkouts = [
        event(f"unpaid{n}", at(75), event_type="checkout", session_id=f"unpaid{n}")
        for n in range(90)
    ]
    clock_reset_events = [
        event(f"reset{n}", EPOCH + timedelta(minutes=n)) for n in (-120, -100, -1, 0)
    ]
    return (
        [_generate_event(rng, f"e{n}") for n in range(3000)]
        + bot_burst
        + unpaid_checkouts
        + clock_reset_events
    )


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = [
        _generate_event(rng, rng.choice(["", "hot", *(f"e{rng.randrange(900)}",) * 4]))
        for _ in range(1200)
    ]
    for row in rng.sample(rows, 150):
        invalid_fields = [
            ("event_id", None),
            ("event_time", None),
            ("event_ts", "?"),
            ("metrics", None),
        ]
        row.update(
            [
                rng.choice(
                    [*invalid_fields, ("metrics", {"latency_ms": -1, "value": None})]
                )
            ]
        )
    conflicting_duplicates = [
        event("twin", at(), product=None, value=0.0),
        event("twin", at(), feature=None, action=None, value=-0.0),
    ]
    resent_events = [
        event("resent", at(), ingest_ts=ingest_ts) for ingest_ts in (None, "later")
    ]
    return rows + rows[:50] + conflicting_duplicates + resent_events


def _generate_topic_records(rng: random.Random) -> list[dict]:
    values = [encode_message(row) for row in _generate_bronze_rows(rng)]
    values = [
        value for value in values if b"NaN" not in value and b"Infinity" not in value
    ]
    for n, latency in enumerate(
        ["12", "012", "1.5", "-1", "", 7.9, -0.5, 1e9, "12", "1234567890"]
    ):
        values += [
            encode_message(event(event_id, at(n), latency_ms=latency))
            for event_id in (f"m{n % 8}", "hot")
        ]
    values += _EDGE_CASE_MESSAGES * 2
    rng.shuffle(values)
    offsets = sorted(rng.sample(range(99_000, 101_000), len(values)))
    return [
        record(
            offset,
            value,
            partition_id=rng.choice([0, 0, 1, 5]),
            broker_time=at(
                rng.choice(_DAY_OFFSETS) * _MINUTES_PER_DAY + rng.randrange(3)
            ),
            record_key=rng.choice([None, b"", b"a", b"\xff"]),
        )
        for offset, value in zip(offsets, values)
    ]


def _generate_gold_rows(rng: random.Random) -> list[dict]:
    offsets = [
        day * _MINUTES_PER_DAY + n for day in _DAY_OFFSETS for n in range(-25, 35)
    ]
    outages = [rng.sample(offsets, 3) for _ in range(len(_SERIES) + 1)]
    rows = [minute(offset, feature="flat") for offset in offsets] + [
        minute(3, feature="once")
    ]
    rows += [minute(offset, rng.randint(1, 4), region=None) for offset in offsets[::16]]
    rows += [
        minute(offset, rng.randint(1, 4), feature="new") for offset in offsets[-40:]
    ]
    for series_index, (feature, region) in enumerate(_SERIES):
        outage_offsets = outages[series_index] + (
            outages[series_index + 1] if series_index != 4 else []
        )
        for offset in offsets:
            if offset in outage_offsets or rng.random() < 0.85:
                count = (
                    rng.randint(20, 30)
                    * rng.choice([1] * 200 + [5])
                    // rng.choice([1] * 200 + [20])
                )
                p95 = (
                    rng.randint(90, 110)
                    + 900 * (offset in outage_offsets)
                    + 90 * (offset > 0)
                )
                mean = rng.random() * 90
                rows.append(
                    minute(offset, count, p95, mean, feature=feature, region=region)
                )
    return rows


def _generate_alert_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        offset = rng.choice([-_MINUTES_PER_DAY, 0]) + rng.randrange(-200, 200)
        timestamps = {
            name: rng.choice([None, at(offset + 99 * rng.random())])
            for name in ALERT_TIMESTAMPS_SCHEMA.names
        }
        feature, region = rng.choice(_SERIES[:4])
        rows += [
            window(offset, feature=feature, region=region, **timestamps)
        ] * rng.choice([1, 1, 3])
    return rows


def _generate_incident_labels(rng: random.Random) -> list[dict]:
    rows = []
    for incident_id in range(80):
        start = rng.choice(_DAY_OFFSETS) * _MINUTES_PER_DAY + rng.randrange(-60, 60) / 2
        feature, region = rng.choice(_SERIES)
        end = rng.choice(
            [None, *(at(start + duration) for duration in (0, -3, 0.5, 9, 60))]
        )
        rows.append(
            (
                incident_id,
                feature,
                region,
                at(start),
                end,
                rng.choice([None, "traffic_spike"]),
            )
        )
    rows.append((99, "cart", "south", at(5), at(days=2_000_000), "latency_regression"))
    return [dict(zip(EXTRACT_SCHEMAS["incident_labels"].names, row)) for row in rows]


def _generate_backfill_requests() -> list[dict]:
    ranges = [
        ("2025-01-18T00:10:00", "2025-01-18T00:10:00"),
        ("2025-01-18 04:59:59.5+05:30", "2025-01-18T00:00:00Z"),
        ("2025-01-20T00:00:00", "9999-01-01T00:00:00"),
        ("2025-01-20T00:00:00", "2025-01-20T23:59:59"),
        ("2025-01-17T00:00:01", "2025-01-17T00:00:00"),
        ("2025-01-17", "2025-01-18"),
        ("0001-01-01T00:00:00", "2024-12-31T23:59:59"),
        ("2025-01-16T12:00:00", "2025-01-16T12:30:00"),
        ("2025-01-16T00:00:00", None),
    ]
    return [
        {"request_id": n, "start_ts": start, "end_ts": end}
        for n, (start, end) in enumerate(ranges)
    ]


def _generate_hourly_rows() -> list[dict]:
    return [
        window(
            day * _MINUTES_PER_DAY + hour * 60,
            60,
            feature,
            "north",
            event_count=350,
            avg_latency_ms=50.0,
        )
        for day in range(-6, 4)
        for hour in (0, 12)
        for feature in ("flat", "gone", "search", None)
    ]


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write an extract as Parquet. Tables that are not provided are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_extract(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_extract(
        folder,
        topic_records=_generate_topic_records(rng),
        bronze_events=_generate_bronze_rows(rng),
        silver_events=_generate_silver_rows(rng),
        gold_metrics=_generate_gold_rows(rng),
        hourly_store=_generate_hourly_rows(),
        alert_log=_generate_alert_rows(rng),
        incident_labels=_generate_incident_labels(rng),
        backfill_requests=_generate_backfill_requests(),
    )
