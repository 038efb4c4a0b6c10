"""Tests for event encoding and decoding. All messages are synthetic, and many are deliberately malformed."""

from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import at, event, frame, record
from watchtide.operators.codec import decode_records, encode_events, coerce_latency
from watchtide.operators.quality import rejection_reason, filter_valid_events
from watchtide.schemas import (
    BINARY,
    EVENT_SCHEMA,
    INT,
    LONG,
    RECORD_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from watchtide.sources.extract import Extract
from watchtide.sources.topics import from_kafka_columns

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b'"text"',
    b'[{"event_id": "a"}]',
    b'{"event_id": "a"',
    b'{"event_id": "a",}',
    b'{"event_id": "a"} trailing',
    b'{"event_id": "a"}}',
    b'{"event_id": "a"}, {"event_id": "b"}',
    b'{"event_id": "a"}, "geo": {}',
    b'{"event_id": "a"}],"x":[1',
    b'{"event_id": "a"}],"complete":true}',
    b'{"event_id": "a"}, {"event_ts": "guess"}],"end":""}',
    b'1],"payloads":[{"event_id": "a"}',
    b"{'event_id': 'a'}",
    b'{"event_id": "a", "user_id": "\xff"}',
    b'{"event_id": "a", "user_id": "\\x}',
    b'{"event_id": "a", "product": {"feature": tru}}',
    b'{"event_id": "a", "metrics": {"latency_ms": 01}}',
    b'{"event_id": "a", "metrics": {"latency_ms": 1.0, "value": NaN}}',
]


def decode_payloads(spark, payloads):
    return decode_records(
        frame(spark, [record(*entry) for entry in enumerate(payloads)], RECORD_SCHEMA)
    )


def test_malformed_payloads_decode_to_all_null_fields(spark):
    events_df = decode_payloads(spark, MALFORMED_PAYLOADS)
    expected = [
        (payload, False, *[None] * len(EVENT_SCHEMA)) for payload in MALFORMED_PAYLOADS
    ]
    assert_rows(events_df, expected, "record_value", "well_formed", *EVENT_SCHEMA.names)


def test_type_mismatch_does_not_affect_other_fields(spark):
    metrics_cases = {
        '{"latency_ms": "5", "value": 2}': (None, 2.0),
        '{"latency_ms": 5.0, "value": 2.5}': (None, 2.5),
        '{"latency_ms": 2147483648, "value": 1e2}': (None, 100.0),
        '{"latency_ms": 2147483647, "value": "NaN"}': (2147483647, None),
        '{"latency_ms": [1], "value": {"a": 1}}': (None, None),
        '{"Latency_MS": 5, "unknown": 1}': (None, None),
        '"redacted"': (None, None),
        '[{"latency_ms": 5}]': (None, None),
    }
    payloads = [
        f'{{"event_id": 7, "metrics": {text}, "user_id": [true]}}'.encode()
        for text in metrics_cases
    ]
    expected = [
        (n, "7", "[true]", *fields) for n, fields in enumerate(metrics_cases.values())
    ]
    assert_rows(
        decode_payloads(spark, payloads),
        expected,
        "record_offset",
        "event_id",
        "user_id",
        "metrics.*",
    )


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = [
        "4.10",
        "4.1",
        "1e3",
        "-0",
        "2E+400",
        "0.12345678901234567890123",
        "12345678901234567890",
    ]
    template = (
        '{"event_id": %s, "device": {"app_version" : %s}, "user_id": "\\"os\\": 1.50", '
        '"product": {"action": {"os": 7}}, "geo": 1.5, "metrics": {"latency_ms": 5, "value": 2.50}}'
    )
    events_df = decode_payloads(
        spark, [(template % (number, number)).encode() for number in numbers]
    )
    expected = [
        (number, number, '"os": 1.50', '{"os":7}', None, 5, 2.5) for number in numbers
    ]
    columns = (
        "event_id",
        "device.app_version",
        "user_id",
        "product.action",
        "geo",
        "metrics.*",
    )
    assert_rows(events_df, expected, *columns)


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (b"{", "malformed_json"),
        (b"{}", "missing_event_id"),
        (event("a", None, latency_ms=-1), "bad_event_time"),
        (event("a", at(), latency_ms=-1), "bad_latency"),
        (event("a", at(), metrics=None), "bad_latency"),
        (event("", at(), latency_ms=0, geo="redacted"), None),
    ]
    events_df = decode_payloads(spark, [payload for payload, _ in cases])
    expected = enumerate(reason for _, reason in cases)
    assert_rows(events_df.select("record_offset", rejection_reason()), expected)
    assert_rows(filter_valid_events(events_df), [("",)], "event_id")


def test_encode_decode_round_trip(spark):
    rows = [
        event("quotes", at(), action='"\\\n\t\x00 \U0001f6d2' * 5000, value=1 / 3),
        event(
            "", at(), user_id=None, product=None, os=None, app_version=None, value=None
        ),
    ]
    events_df = frame(spark, rows, EVENT_SCHEMA)
    round_trip_df = decode_records(encode_events(events_df).select("record_value"))
    assert collect_sorted_rows(
        round_trip_df, *EVENT_SCHEMA.names
    ) == collect_sorted_rows(events_df)


def test_coerce_latency_accepts_only_digit_strings_and_numbers_in_range(spark):
    cases = {
        "012": 12,
        7.9: 7,
        999999999.5: 999999999,
        "1.5": None,
        "-1": None,
        -0.5: None,
    }
    cases |= {
        "": None,
        "12\n": None,
        "١٢": None,
        "1234567890": None,
        1e9: None,
        True: None,
    }
    rows = [
        record(n, event("a", at(), latency_ms=raw_latency))
        for n, raw_latency in enumerate(cases)
    ]
    latency = coerce_latency(F.col("record_value"))
    coerced_df = frame(spark, rows, RECORD_SCHEMA).select("record_offset", latency)
    assert_rows(coerced_df, enumerate(cases.values()))


def test_filters_do_not_reparse_json(spark, extract_dir, capsys):
    filter_valid_events(
        decode_records(Extract(spark, extract_dir).read("topic_records"))
    ).explain()
    assert capsys.readouterr().out.count("from_json(StructField(payloads") == 1


def test_kafka_columns_map_to_record_schema(spark):
    kafka_schema = build_schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    row = dict(zip(kafka_schema.names, (b"k", b"v", "events", 3, 9, at())))
    records_df = from_kafka_columns(frame(spark, [row], kafka_schema))
    assert records_df.schema == RECORD_SCHEMA
    assert_rows(records_df, [(3, 9, at(), b"k", b"v")])
