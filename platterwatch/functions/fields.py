"""Strict parsers for a record's text fields. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

# Each pattern must match the entire field.
SERIAL_PATTERN = r"[A-Z0-9_-]+\n?"
MODEL_PATTERN = r"[A-Za-z0-9 _.-]+\n?"
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}"
INTEGER_PATTERN = r" *[+-]?\d+ *"
DEGREES_PATTERN = r" *[+-]?\d+(?:\.\d+)? *"
DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return when(
        full_match(text, TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_serial(text: Column) -> Column:
    """Return the serial number unchanged if it is valid."""
    return when(full_match(text, SERIAL_PATTERN), text)


def parse_model(text: Column) -> Column:
    """Return the model name unchanged if it is valid."""
    return when(full_match(text, MODEL_PATTERN), text)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding spaces."""
    return when(full_match(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Parse an integer as a boolean, treating any nonzero value as true."""
    return parse_integer(text) != 0


def parse_degrees(text: Column) -> Column:
    """Parse a temperature as a 32-bit integer, truncating toward zero (``-5.5`` becomes -5)."""
    return when(
        full_match(text, DEGREES_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number of any magnitude as a double."""
    return when(full_match(text, DECIMAL_PATTERN), text.try_cast("double"))
