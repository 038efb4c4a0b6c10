"""Detection of schema drift between producer payloads and the declared event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from watchtide.functions import bind_once
from watchtide.operators.codec import decode_records
from watchtide.schemas import DOUBLE, INT, PAYLOAD_SCHEMA, STRING, get_leaf_field_types

_STRUCT_FIELDS = [
    field.name for field in PAYLOAD_SCHEMA if isinstance(field.dataType, StructType)
]
_JSON_TYPES = {STRING: "string", INT: "integer", DOUBLE: "number"}
_EXPECTED_TYPES = {
    **dict.fromkeys(_STRUCT_FIELDS, "object"),
    **{
        path: _JSON_TYPES[data_type]
        for path, data_type in get_leaf_field_types(PAYLOAD_SCHEMA).items()
    },
}

# Common JSON literal forms for each type. Messages with other forms just take the slow path.
_VALUE_PATTERNS = {STRING: r'"[^"]*+(?<!\\)"', INT: r"-?\d{1,9}", DOUBLE: r"[-\d.]++"}

# Matches only valid string contents, so that masking cannot make a malformed message valid.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
# Captures any string and, if it is the key of a string field, the quotes around the value.
_KEY_VALUE_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}")(?:(\s*+:\s*+"){_STRING_BODY_PATTERN}("))?'
)
# Captures everything up to the next digits that affect neither JSON validity nor 32-bit overflow.
_PLAIN_DIGITS_PATTERN = (
    rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d]++|(?<!\.)(?:0\d*+|\d{{10,}}+))*+)\d++'
)


def _build_schema_pattern(data_type: DataType) -> str:
    """Build a regex for JSON of this type. A match either has no drift or is not valid JSON."""
    if not isinstance(data_type, StructType):
        return _VALUE_PATTERNS[data_type]
    field_patterns = "|".join(
        rf'{f.name}": ?+(?:{_build_schema_pattern(f.dataType)}|null)' for f in data_type
    )
    return rf'\{{(?:"(?:{field_patterns}),?+ ?+)*+\}}'


def _mask_values(value: Column) -> Column:
    """Mask a message by emptying its string values and replacing ordinary digit runs with 1."""
    text = F.try_validate_utf8(value.cast("string"))
    masked = F.regexp_replace(text, _KEY_VALUE_PATTERN, "$1$2$3")
    return F.regexp_replace(masked, _PLAIN_DIGITS_PATTERN, r"$1\1")


def _fields(text: Column) -> Column:
    """Parse a JSON object into ``key`` and ``value`` strings, keeping the last of duplicate keys."""
    entries = F.map_entries(F.from_json(text, MapType(STRING, STRING)))

    def deduplicate_by_key(fields: Column) -> Column:
        return F.filter(
            fields, lambda f, i: F.array_position(fields["key"], f["key"]) == i + 1
        )

    return bind_once(F.reverse(entries), deduplicate_by_key)


def _infer_json_type(value: Column) -> Column:
    """Infer a field's JSON type from its text. String values must already be masked."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report unknown fields and type mismatches, with record counts and first and last seen times.

    A regex prefilter skips the vast majority of messages, which clearly match the schema. The rest
    are masked and grouped into a few distinct shapes, and only those are parsed. Masking empties
    every string value, which also distinguishes ``"7"`` from ``7`` once Spark reads both as strings.
    """
    candidates = records.where(
        ~F.col("record_value")
        .cast("string")
        .rlike(rf"\A{_build_schema_pattern(PAYLOAD_SCHEMA)}")
    )
    shapes = candidates.groupBy(
        _mask_values(F.col("record_value")).alias("record_value")
    ).agg(
        F.count("*").alias("records"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    stat_cols = ["records", "first_seen", "last_seen"]
    top_level_fields = (
        decode_records(shapes)
        .where("well_formed")
        .select(*stat_cols, F.explode(_fields(F.col("record_value"))).alias("top"))
    )
    name, value = F.col("top.key"), F.col("top.value")
    nested_fields = F.when(
        name.isin(_STRUCT_FIELDS) & value.startswith("{"), _fields(value)
    )
    fields = top_level_fields.select(
        "*",
        F.posexplode(
            F.array_prepend(F.coalesce(nested_fields, F.array()), F.col("top"))
        ),
    ).select(*stat_cols, F.when(F.col("pos") > 0, name).alias("section"), "col.*")

    path = F.concat_ws(".", "section", "key")
    type_lookup = F.create_map(
        *[F.lit(text) for entry in _EXPECTED_TYPES.items() for text in entry]
    )
    expected_type = F.when(
        ~F.col("key").contains("."), F.try_element_at(type_lookup, path)
    )
    actual_type = _infer_json_type(F.col("value"))
    is_integer = (
        F.col("value").rlike(r"\A-?\d+\z") & F.col("value").try_cast("int").isNotNull()
    )
    type_matches = (
        (actual_type == "null")
        | (actual_type == expected_type)
        | ((expected_type == "integer") & is_integer)
    )
    finding = F.when(expected_type.isNull(), "unknown_field").when(
        ~type_matches, "wrong_type"
    )
    return (
        fields.where(finding.isNotNull())
        .groupBy(
            path.alias("path"), finding.alias("finding"), actual_type.alias("json_type")
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
