"""Decoding and validation of incoming records.

A validated row has the six typed fields of a reading and a ``reason``: the first rule that the record
fails, or null if it is valid. Validation never raises on bad input and preserves all other columns, so
the same step feeds cleaning, quarantine and data quality reports, in both batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    isnull,
    lit,
    size,
    unix_millis,
    when,
)

from platterwatch.functions import fields, records
from platterwatch.operators.common import with_columns_no_pushdown
from platterwatch.schemas import (
    FIELD_POSITIONS,
    READING_FIELDS,
    RECORD_WIDTH,
    TEMPERATURE,
)

# Rejection reasons for records that cannot be parsed into fields.
UNDECODABLE = ("not_array", "too_short")

INGEST_OBSERVATION = "intake"


def decode_raw(messages: DataFrame) -> DataFrame:
    """Parse the JSON ``payload``, adding ``fields``, the named text fields and a ``reason`` if decoding fails."""
    parsed = messages.withColumn("fields", records.parse_json_fields(col("payload")))
    is_well_formed = records.is_string_array(col("payload"), col("fields"))
    return _with_named_fields(
        parsed, when(~is_well_formed, "not_array").otherwise(_too_short_reason())
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV ``line_text``, adding ``fields``, the named text fields and a ``reason`` if decoding fails."""
    return _with_named_fields(
        lines.withColumn("fields", records.parse_csv_fields(col("line_text"))),
        _too_short_reason(),
    )


def extract_named_fields(messages: DataFrame) -> DataFrame:
    """Return the ``message_id`` and the unvalidated named text fields of each decodable raw message."""
    columns = {name: col(name) for name in (*FIELD_POSITIONS, "reason")}
    return valid(with_columns_no_pushdown(decode_raw(messages), columns)).select(
        "message_id", *FIELD_POSITIONS
    )


def _too_short_reason() -> Column:
    return when(size("fields") < RECORD_WIDTH, "too_short")


def _with_named_fields(df: DataFrame, reason: Column) -> DataFrame:
    named_fields = {
        name: get("fields", position) for name, position in FIELD_POSITIONS.items()
    }
    return df.withColumns({**named_fields, "reason": reason})


def judge(decoded: DataFrame) -> DataFrame:
    """Parse the text fields into typed columns and set ``reason``, without deduplication or range checks."""
    numeric_columns = [col(name) for name in ("failure", "vault_id", TEMPERATURE)]
    blank_checks = [coalesce(column, lit("")) == "" for column in numeric_columns]
    typed = with_columns_no_pushdown(
        decoded,
        {
            "event_time": fields.parse_time(col("date_text")),
            "serial_number": fields.parse_serial(col("serial_number")),
            "model": fields.parse_model(col("model")),
            "failure": fields.parse_flag(col("failure")),
            "vault_id": fields.parse_integer(col("vault_id")),
            TEMPERATURE: fields.parse_degrees(col(TEMPERATURE)),
            "has_blank": greatest(*blank_checks),
            "reason": (
                col("reason")
                if "reason" in decoded.columns
                else lit(None).cast("string")
            ),
        },
    )
    reason = (
        when(col("reason").isNotNull(), col("reason"))
        .when(col("event_time").isNull(), "bad_date")
        .when(col("serial_number").isNull(), "bad_serial")
        .when(col("model").isNull(), "bad_model")
        .when(col("has_blank"), "missing_field")
        .when(greatest(*(column.isNull() for column in numeric_columns)), "bad_number")
    )
    validated = typed.withColumns(
        {"reason": reason, "timestamp": unix_millis("event_time")}
    )
    return validated.drop("date_text", "has_blank")


def judge_raw(messages: DataFrame) -> DataFrame:
    """Decode and validate messages from the raw topic."""
    return judge(decode_raw(messages))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Decode and validate CSV lines, skipping each file's header."""
    return judge(decode_lines(lines.filter(col("line_no") != 1)))


def judge_typed(readings: DataFrame) -> DataFrame:
    """Validate already typed rows, checking only that all six reading fields are non-null."""
    is_incomplete = greatest(*(isnull(name) for name in READING_FIELDS))
    return readings.withColumn("reason", when(is_incomplete, "unusable"))


def valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(col("reason").isNotNull())


def ingest_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``received`` and ``rejected`` counts of validated rows."""
    return [count("*").alias("received"), count("reason").alias("rejected")]


def drop_and_count_invalid(
    validated: DataFrame, observation: Observation | str = INGEST_OBSERVATION
) -> DataFrame:
    """Drop invalid rows, reporting the counts to ``observation`` or to the streaming query's progress."""
    return valid(validated.observe(observation, *ingest_count_aggregates()))
