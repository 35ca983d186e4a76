"""Repair of rejected records with unambiguous formatting errors.

Only formatting is corrected. Missing values are never imputed, and valid fields are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    to_json,
    transform,
    translate,
    upper,
    when,
)

from platterwatch.functions import fields
from platterwatch.operators import cleaning
from platterwatch.operators.common import with_columns_no_pushdown
from platterwatch.schemas import FIELD_POSITIONS, TEMPERATURE

_LENIENT_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?)?"
_LENIENT_SERIAL_PATTERN = r"\A[ \t\r\n]*+([A-Za-z0-9_-]++)[ \t\r\n]*+\z"
_TIMESTAMP_TEMPLATE = "0000-00-00T00:00:00.000000"


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Return the ``message_id`` and corrected ``payload`` of each raw message that passes validation after repair."""
    repairs = {
        "date_text": _normalise_timestamp,
        "serial_number": _normalise_serial,
        "failure": _normalise_boolean,
        "vault_id": _normalise_integer,
        TEMPERATURE: _normalise_decimal_separator,
    }
    decodable = cleaning.valid(
        with_columns_no_pushdown(
            cleaning.decode_raw(rejected), {"reason": col("reason")}
        )
    )
    corrected = decodable.withColumns(
        {name: repair(col(name)) for name, repair in repairs.items()}
    )

    def replace_field(text: Column, position: Column) -> Column:
        return coalesce(
            *(when(position == FIELD_POSITIONS[name], col(name)) for name in repairs),
            text
        )

    candidates = corrected.withColumn(
        "payload", to_json(transform("fields", replace_field))
    )
    return cleaning.valid(cleaning.judge(candidates)).select("message_id", "payload")


def _normalise_timestamp(text: Column) -> Column:
    """Zero-pad a missing time or fractional seconds, replace a space separator with ``T`` and drop a trailing ``Z``."""
    normalised = translate(text, " Z", "T")
    padded = concat(
        normalised, substr(lit(_TIMESTAMP_TEMPLATE), length(normalised) + 1)
    )
    return when(fields.full_match(text, _LENIENT_TIMESTAMP_PATTERN), padded).otherwise(
        text
    )


def _normalise_serial(text: Column) -> Column:
    """Trim whitespace and convert to uppercase."""
    return coalesce(
        fields.parse_serial(text),
        upper(regexp_extract(text, _LENIENT_SERIAL_PATTERN, 1)),
    )


def _normalise_boolean(text: Column) -> Column:
    """Map case-insensitive ``true`` and ``false`` to ``1`` and ``0``, and normalise other values as integers."""
    lowercase = lower(text)
    return (
        when(lowercase == "true", "1")
        .when(lowercase == "false", "0")
        .otherwise(_normalise_integer(text))
    )


def _normalise_integer(text: Column) -> Column:
    """Strip an all-zero fractional part."""
    return regexp_replace(text, r"\.0+\z", "")


def _normalise_decimal_separator(text: Column) -> Column:
    """Replace a decimal comma with a point. A comma before three digits may be a thousands separator and is kept."""
    return regexp_replace(text, r",(\d\d?)\z", ".$1")
