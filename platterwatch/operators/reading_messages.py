"""Wire formats of readings.

A raw message is a JSON array of a record's text fields. A cleaned message is a JSON object of the six
typed fields, with ``timestamp`` in epoch milliseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    nullif,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from platterwatch.functions import fields, json_shapes, records
from platterwatch.functions.days import millis_to_timestamp, utc_day
from platterwatch.operators.cleaning import judge_typed
from platterwatch.operators.common import with_columns_no_pushdown
from platterwatch.schemas import TEMPERATURE

# The fields of a cleaned message, in the order in which the cleaning service writes them.
_CLEANED_FIELDS = {
    "timestamp": "bigint",
    "serial_number": "string",
    "model": "string",
    "failure": "boolean",
    "vault_id": "int",
    TEMPERATURE: "int",
}

# Per-type regexes for JSON values that need no unescaping and contain no commas.
_FAST_PATH_PATTERNS = {
    "bigint": f"({json_shapes.INTEGER})",
    "int": f"({json_shapes.INTEGER})",
    "string": r'"([\w .-]*+)"',
    "boolean": "(true|false)",
}


def lines_to_raw(lines: DataFrame) -> DataFrame:
    """Convert each CSV ``line_text`` to a raw ``payload`` of all its fields and a ``day``, validating only the date."""
    parsed = with_columns_no_pushdown(
        lines, {"fields": records.parse_csv_fields(col("line_text"))}
    )
    with_day = with_columns_no_pushdown(
        parsed, {"day": utc_day(fields.parse_time(get("fields", 0)))}
    )
    reason = when(isnull("day"), "bad_date")
    return with_day.select(
        to_json("fields").alias("payload"), "day", reason.alias("reason")
    )


def cleaned_fields() -> list[Column]:
    """Return the six columns of a validated record or message that make up a cleaned message."""
    return list(map(col, _CLEANED_FIELDS))


def encode_cleaned(readings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Serialize each reading as a cleaned ``payload``, selected alongside any ``extra_cols``."""
    return readings.select(
        to_json(struct(*cleaned_fields())).alias("payload"), *extra_cols
    )


def judge_cleaned(messages: DataFrame) -> DataFrame:
    """Validate the schema of cleaned-topic messages: all six fields must be present with the correct JSON type.

    The values themselves were validated by the producer and are not checked again.
    """
    payload = col("payload")
    parsed = messages.withColumn("plain", _parse_fast_path(payload))
    parsed = parsed.withColumn(
        "objects", _parse_json_with_sentinel(when(col("plain").isNull(), payload))
    )
    is_single_object = (size("objects") == 2) & (
        get("objects", 1).timestamp == xxhash64(payload)
    )
    message = when(is_single_object, get("objects", 0))

    def extract_field(position: int, name: str, dtype: str) -> Column:
        json_value = _json_string(message[name]) if dtype == "string" else message[name]
        return coalesce(get("plain", position).try_cast(dtype), json_value)

    values = {
        name: extract_field(position, name, dtype)
        for position, (name, dtype) in enumerate(_CLEANED_FIELDS.items())
    }
    typed = with_columns_no_pushdown(parsed, values).withColumn(
        "event_time", millis_to_timestamp("timestamp")
    )
    return judge_typed(typed.drop("plain", "objects"))


def _parse_fast_path(payload: Column) -> Column:
    """Extract the six values by regex, or return null for a non-standard layout. Twice as fast as JSON parsing."""
    member_patterns = (
        f'"{name}": ?{_FAST_PATH_PATTERNS[dtype]}'
        for name, dtype in _CLEANED_FIELDS.items()
    )
    csv_values = regexp_replace(
        payload, r"\A\{" + ", ?".join(member_patterns) + r"\}\z", "$1,$2,$3,$4,$5,$6"
    )
    return split(nullif(csv_values, payload), ",")


def _parse_json_with_sentinel(payload: Column) -> Column:
    """Parse the payload as the first element of an array, followed by a sentinel object containing its hash.

    The sentinel is the second element only if nothing but whitespace follows the payload's object.

    String fields are read as variants, since a string column would also accept numbers and objects.
    """
    schema = ", ".join(
        f"{name} {dtype.replace('string', 'variant')}"
        for name, dtype in _CLEANED_FIELDS.items()
    )
    wrapped = concat(
        lit("["),
        payload,
        lit(',{"timestamp":'),
        xxhash64(payload).cast("string"),
        lit("}]"),
    )
    return from_json(
        wrapped, f"array<struct<{schema}>>", {"allowSingleQuotes": "false"}
    )


def _json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
