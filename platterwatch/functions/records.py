"""Parsers that split a record, serialized as a CSV line or JSON array, into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from platterwatch.functions import json_shapes
from platterwatch.functions.fields import full_match

# Matches a field and its trailing comma. Possessive quantifiers prevent stack overflow on very long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_STRING_ARRAY_PATTERN = json_shapes.list_pattern(json_shapes.STRING)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields. Fields may be double-quoted, with inner quotes escaped by doubling."""
    tokens = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(tokens, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(token: Column) -> Column:
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.like('"%"'), unquoted).otherwise(token)


def parse_json_fields(payload: Column) -> Column:
    """Parse a JSON array, coercing non-string elements to strings. See ``is_string_array`` for strict validation."""
    return from_json(payload, "array<string>")


def is_string_array(payload: Column, fields: Column) -> Column:
    """Check whether ``payload``, parsed into ``fields``, is strictly a JSON array of strings.

    As a fast path, compare the payload to its fields re-serialized with and without spaces after commas.
    This covers nearly all payloads and is much cheaper than the full regex match.
    """
    matches_spaced, matches_compact = (
        payload == concat(lit('["'), array_join(fields, separator), lit('"]'))
        for separator in ('", "', '","')
    )
    return fields.isNotNull() & (
        matches_spaced | matches_compact | full_match(payload, _STRING_ARRAY_PATTERN)
    )
