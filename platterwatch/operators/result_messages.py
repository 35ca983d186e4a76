"""Wire formats and topics for result messages.

Statistics are serialized as ``[ts, vault_id, count, mean, stddev]``, with an unquoted ``NaN`` as the stddev
of a single reading. A ranking is serialized as ``[ts, [[vault_id, failures, [[model, serial], ...]], ...]]``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    forall,
    get,
    least,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from platterwatch.functions.fields import full_match
from platterwatch.functions.json_shapes import (
    INTEGER,
    NUMBER,
    STRING,
    list_pattern,
    tuple_pattern,
)
from platterwatch.operators.cleaning import rejected, valid
from platterwatch.operators.common import with_columns_no_pushdown
from platterwatch.operators.failures import collect_entries
from platterwatch.operators.windows import WINDOW_KEYS, Windows
from platterwatch.schemas import STATISTICS_FIELDS, RANKING_SIZE

# A result topic is named "<prefix>_<window name>", such as "query1_3days".
STATISTICS_PREFIX = "query1"
RANKING_PREFIX = "query2"
WINDOW_NAMES = {1: "day", 3: "3days", 23: "alldays"}

_STATISTICS_SHAPE = tuple_pattern(INTEGER, INTEGER, INTEGER, NUMBER, f"{NUMBER}|NaN")
_RANKING_SHAPE = tuple_pattern(
    INTEGER,
    list_pattern(
        tuple_pattern(INTEGER, INTEGER, list_pattern(tuple_pattern(STRING, STRING)))
    ),
)


def topic_name(prefix: str, window_days: int) -> str:
    """Return the result topic name for a window size."""
    return f"{prefix}_{WINDOW_NAMES.get(window_days, f'{window_days}days')}"


def with_topic(
    results: DataFrame, prefix: str, window_sizes: tuple[int, ...]
) -> DataFrame:
    """Replace ``window_days`` with each row's ``topic``."""
    topics = map_from_arrays(
        lit(list(window_sizes)),
        lit([topic_name(prefix, size) for size in window_sizes]),
    )
    return results.select(topics[col("window_days")].alias("topic"), "*").drop(
        "window_days"
    )


def build_statistics_messages(statistics: DataFrame, windows: Windows) -> DataFrame:
    """Build one ``(topic, payload)`` message of temperature statistics per window and vault."""
    return encode_statistics(with_topic(statistics, STATISTICS_PREFIX, windows.days))


def build_ranking_messages(ranking: DataFrame, windows: Windows) -> DataFrame:
    """Build one ``(topic, payload)`` message per window from a ranking with one row per rank."""
    return encode_rankings(
        with_topic(collect_entries(ranking, WINDOW_KEYS), RANKING_PREFIX, windows.days)
    )


def encode_statistics(statistics: DataFrame) -> DataFrame:
    """Serialize each statistics row as a ``(topic, payload)`` message, with window and vault as its ``key``."""
    key = concat_ws("/", "ts", "vault_id").alias("key")
    return statistics.select(
        "topic", _json_array(*STATISTICS_FIELDS).alias("payload"), key
    )


def encode_rankings(rankings: DataFrame) -> DataFrame:
    """Serialize each ``(topic, ts, entries)`` row as a ``(topic, payload)`` message, with ``ts`` as its ``key``."""

    def encode_entry(entry: Column) -> Column:
        disks = transform(
            entry.disks, lambda disk: F.array(disk.model, disk.serial_number)
        )
        return _json_array(entry.vault_id, entry.failures, to_json(disks))

    entries = _json_array(transform("entries", encode_entry))
    return rankings.select(
        "topic", _json_array("ts", entries).alias("payload"), expr("string(ts) AS key")
    )


def _json_array(*elements: Column | str) -> Column:
    """Build a JSON array from numbers and serialized JSON fragments, which ``to_json`` cannot mix in one array."""
    return concat(lit("["), concat_ws(",", *elements), lit("]"))


def route_by_topic() -> Column:
    """Classify a message by topic prefix as statistics, ranking or unknown."""
    topic = col("topic")
    return (
        when(topic.startswith(STATISTICS_PREFIX), "statistics")
        .when(topic.startswith(RANKING_PREFIX), "ranking")
        .otherwise("unknown")
    )


def validate_results(
    messages: DataFrame, kinds: Sequence[str] = ("statistics", "ranking")
) -> DataFrame:
    """Add each message's ``route``, a decoded payload column for each of ``kinds``, and a rejection ``reason``.

    The reason is null only for a valid message of one of those kinds.
    """
    payload = col("payload")
    formats = {kind: _MESSAGE_FORMATS[kind] for kind in kinds}
    parsed_cols = {
        kind: when(
            (col("route") == kind) & full_match(payload, fmt.shape), fmt.split(payload)
        )
        for kind, fmt in formats.items()
    }
    parsed = with_columns_no_pushdown(
        messages.withColumn("route", route_by_topic()), parsed_cols
    )
    decoded = with_columns_no_pushdown(
        parsed, {kind: fmt.typed(col(kind)) for kind, fmt in formats.items()}
    )
    is_valid = reduce(or_, (fmt.in_range(col(kind)) for kind, fmt in formats.items()))
    reason = when(col("route") == "unknown", "unknown_topic").when(
        ~is_valid, "unreadable_payload"
    )
    return decoded.withColumn("reason", reason)


def _split_numbers(payload: Column) -> Column:
    return F.split(translate(payload, "[] \t\n\r", ""), ",")


def _parse_statistics(numbers: Column) -> Column:
    field_types = STATISTICS_FIELDS.items()
    return struct(
        *(
            get(numbers, index).try_cast(dtype).alias(name)
            for index, (name, dtype) in enumerate(field_types)
        )
    )


def _parse_ranking(tree: Column) -> Column:
    def get_element(array: Column, index: int, dtype: str = "array<variant>") -> Column:
        return try_variant_get(array, f"$[{index}]", dtype)

    def parse_disk(pair: Column) -> Column:
        return struct(pair[0].alias("model"), pair[1].alias("serial_number"))

    def parse_entry(entry: Column) -> Column:
        return struct(
            get_element(entry, 0, "int").alias("vault_id"),
            get_element(entry, 1, "bigint").alias("failures"),
            transform(get_element(entry, 2, "array<array<string>>"), parse_disk).alias(
                "disks"
            ),
        )

    return struct(
        get_element(tree, 0, "bigint").alias("ts"),
        transform(get_element(tree, 1), parse_entry).alias("entries"),
    )


def _statistics_in_range(statistics: Column) -> Column:
    return least(*(statistics[name].isNotNull() for name in STATISTICS_FIELDS))


def _ranking_in_range(ranking: Column) -> Column:
    entries_valid = forall(
        ranking.entries,
        lambda entry: entry.vault_id.isNotNull() & entry.failures.isNotNull(),
    )
    return (
        ranking.ts.isNotNull()
        & F.size(ranking.entries).between(1, RANKING_SIZE)
        & entries_valid
    )


class _MessageFormat(NamedTuple):
    shape: str
    split: Callable[[Column], Column]
    typed: Callable[[Column], Column]
    in_range: Callable[[Column], Column]


_MESSAGE_FORMATS = {
    "statistics": _MessageFormat(
        _STATISTICS_SHAPE, _split_numbers, _parse_statistics, _statistics_in_range
    ),
    "ranking": _MessageFormat(
        _RANKING_SHAPE, try_parse_json, _parse_ranking, _ranking_in_range
    ),
}


def decode_statistics(messages: DataFrame) -> DataFrame:
    """Return the ``topic`` and the five decoded fields of each valid statistics message."""
    return _decode(messages, "statistics")


def decode_rankings(messages: DataFrame) -> DataFrame:
    """Return the ``topic``, ``ts`` and ``entries`` of each valid ranking message."""
    return _decode(messages, "ranking")


def _decode(messages: DataFrame, kind: str) -> DataFrame:
    return valid(
        validate_results(messages.filter(route_by_topic() == kind), [kind])
    ).select("topic", f"{kind}.*")


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with their original payload and rejection reason."""
    return rejected(validated).select(
        "message_id", "received_at", "topic", "reason", "payload"
    )
