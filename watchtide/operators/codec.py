"""Serialisation and deserialisation between raw topic messages and typed events."""

import secrets
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from watchtide.functions import prevent_inlining, bind_once
from watchtide.functions.time import parse_iso_timestamp
from watchtide.schemas import (
    DOUBLE,
    PAYLOAD_SCHEMA,
    STRING,
    build_schema,
    get_leaf_field_types,
)

# Spark accepts single quotes and non-numeric numbers by default, though neither is valid JSON.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}

# Unknown to producers, so a message cannot spoof the envelope that it is parsed in.
_SENTINEL = secrets.token_hex(8)
_PAYLOADS_COLUMN = f"payloads_{_SENTINEL}"

# Matches a number, outside the ``value`` field, that Spark would reformat when read as a string.
_NON_ROUNDTRIP_NUMBER_PATTERN = r'"(?<!"value")\s*+:\s*+(?:-?\d++[.eE]|-0)'
# Captures everything up to the next number outside a string, and then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap a message in an envelope array; the sentinel is second only if the message is one value."""
    return F.concat(
        F.lit(f'{{"{_PAYLOADS_COLUMN}":['),
        text,
        F.lit(f',{{"event_ts":"{_SENTINEL}"}}],"end":""}}'),
    )


def _preserve_number_literals(
    payload: Column, text: Column, schema: StructType
) -> Column:
    """Restore the original number literals in ``payload``'s string fields: ``4.10``, not ``4.1``."""
    quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')

    def merge_literals(literals: Column) -> Column:
        result = payload
        for path in (
            path
            for path, data_type in get_leaf_field_types(schema).items()
            if data_type == STRING
        ):
            parsed, original = (
                reduce(getitem, path.split("."), source)
                for source in (payload, literals)
            )
            is_nested = F.left(parsed, F.lit(1)).isin("{", "[")
            result = result.withField(
                path, F.when(is_nested, parsed).otherwise(original)
            )
        return result

    restored = bind_once(
        F.from_json(quoted, schema, _STRICT_JSON_OPTIONS), merge_literals
    )
    return F.when(text.rlike(_NON_ROUNDTRIP_NUMBER_PATTERN), restored).otherwise(
        payload
    )


def decode_records(
    records: DataFrame, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Parse ``record_value`` and add the event columns and a ``well_formed`` flag.

    Bad messages are never dropped and never raise. A message that is not exactly one UTF-8 JSON
    object is null in every field; a type mismatch nulls only that field. A narrower ``schema``
    decodes faster, but must include ``event_ts``.

    On its own ``from_json`` ignores trailing text and keeps the fields that precede a syntax error.
    The sentinel envelope detects trailing text. Valid messages are parsed once. Those flagged as
    corrupt are reparsed for syntax only, to distinguish a syntax error from a type mismatch.
    """
    text = F.col("record_value").cast("string")
    envelope = _wrap_with_sentinel(F.try_validate_utf8(text))
    envelope_schema = build_schema(
        **{_PAYLOADS_COLUMN: ArrayType(schema)}, complaint=STRING
    )
    # Parse inside a generator so that predicate pushdown cannot duplicate the from_json call.
    parsed = records.select(
        "*",
        F.inline(F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS))),
    )

    has_sentinel = (F.array_size(_PAYLOADS_COLUMN) == 2) & (
        F.get(_PAYLOADS_COLUMN, 1)["event_ts"] == _SENTINEL
    )
    has_valid_syntax = F.from_json(
        envelope, build_schema(end=STRING), _STRICT_JSON_OPTIONS
    )["end"].isNotNull()
    is_object = has_sentinel & (F.col("complaint").isNull() | has_valid_syntax)
    payload = F.when(
        is_object, _preserve_number_literals(F.get(_PAYLOADS_COLUMN, 0), text, schema)
    )
    return (
        parsed.select(*records.columns, prevent_inlining(payload).alias("payload"))
        .select(
            *records.columns,
            "payload.*",
            F.col("payload").isNotNull().alias("well_formed"),
        )
        .withColumn("event_time", prevent_inlining(parse_iso_timestamp("event_ts")))
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialise events as JSON messages, keyed by user to preserve per-user ordering in a topic."""
    return events.select(
        "event_id",
        F.col("user_id").cast("binary").alias("record_key"),
        F.to_json(F.struct(*PAYLOAD_SCHEMA.names)).cast("binary").alias("record_value"),
    )


def coerce_latency(value: Column) -> Column:
    """Extract an integer latency from a message that sent it as a digit string or a decimal.

    Decimals are truncated. Any other value, or a value of one billion or more, returns null.
    """

    def parse_as(data_type: DataType) -> Column:
        schema = build_schema(metrics=build_schema(latency_ms=data_type))
        return F.from_json(value.cast("string"), schema, _STRICT_JSON_OPTIONS)[
            "metrics"
        ]["latency_ms"]

    number = parse_as(DOUBLE)
    digits = F.regexp_extract(parse_as(STRING), r"\A[0-9]{1,9}\z", 0)
    truncated = F.when((number >= 0) & (number < 1e9), F.floor(number).cast("int"))
    return F.coalesce(truncated, digits.try_cast("int"))
