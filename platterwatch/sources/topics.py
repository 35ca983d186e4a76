"""Read and write Kafka and file-based message topics.

A *bus* is ``kafka://host:9092`` or a folder, and a topic's *address* is ``<bus>/<topic>``. To read
several topics, list them (``kafka://host:9092/a,b``) or pass their parent folder. A file-based topic
consists of Parquet files with a ``payload`` column. In both cases, messages are read as ``message_id``,
``received_at``, ``topic`` and ``payload``, starting from the earliest message.

A Kafka address may end in client properties, as in ``kafka://host:9092/a?group.id=fleet&security.protocol=SSL``.
Kafka writes are at-least-once: a retried task or batch resends its messages. Readings are therefore sent with an
idempotency key that identifies their *origin*, and consumers deduplicate on it.
"""

import time
from collections.abc import Mapping, Sequence
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    lit,
    md5,
    sequence,
    shiftleft,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from platterwatch.schemas import MESSAGE_SCHEMA
from platterwatch.sources import parquet
from platterwatch.sources.files import Folder
from platterwatch.sources.scratch import create_scratch_folder

KAFKA = "kafka://"

# Column that holds the origin (deduplication key) of messages read from Kafka.
ORIGIN = "origin"

# Keys from other producers, such as serial numbers, lack this prefix and are never used for deduplication.
_ORIGIN_PREFIX = "origin:"

_OFFSET_BITS = 48
_GROUP_ID_PROPERTY = "group.id"


def read_messages(
    spark: SparkSession, address: str, as_delivered: bool = False
) -> DataFrame:
    """Read all current messages. For file-based topics, ``as_delivered`` sets ``received_at`` to the file's mtime."""
    if address.startswith(KAFKA):
        options = {**kafka_source_options(address), **_kafka_parallelism(spark)}
        return from_kafka_records(
            spark.read.load(format="kafka", **options)
        ).dropDuplicates([ORIGIN])
    return _from_file_records(
        parquet.read_files(spark, address, MESSAGE_SCHEMA), as_delivered
    )


def stream_messages(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> DataFrame:
    """Read messages as a stream. ``batch_limit`` caps the number of Kafka messages or files per micro-batch."""
    if address.startswith(KAFKA):
        options = {
            **kafka_source_options(address, batch_limit),
            **_kafka_parallelism(spark),
        }
        return from_kafka_records(spark.readStream.load(format="kafka", **options))
    return _from_file_records(
        parquet.stream_files(spark, address, MESSAGE_SCHEMA, batch_limit)
    )


def topic_writer(payloads: DataFrame, address: str) -> DataStreamWriter:
    """Build a stream writer that appends a message per ``payload``: exactly once to files, at least once to Kafka."""
    bus, topic = split_address(address)
    messages = payloads.withColumn("topic", lit(topic))
    if address.startswith(KAFKA):
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**kafka_options(bus))
        )
    return (
        _to_file_records(messages).writeStream.format("parquet").option("path", address)
    )


def publish_batch(messages: DataFrame, bus: str, batch_key: str) -> None:
    """Publish each ``payload`` in a micro-batch to its ``topic``. File writes are idempotent per ``batch_key``."""
    if bus.startswith(KAFKA):
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **kafka_options(bus)
        )
    else:
        parquet.append_once(
            _to_file_records(messages), bus, batch_key, subfolder=col("topic")
        )


def publish_by_day(payloads: DataFrame, address: str, batch_key: str) -> None:
    """Publish payloads so that consumers receive them in ``day`` order. Multiple tasks can write the same day.

    File writes are idempotent per ``batch_key`` and commit all days in one rename, with modification times in day
    order. Kafka writes publish one day at a time, which preserves day order within each partition.
    """
    spark, (bus, topic) = payloads.sparkSession, split_address(address)
    folder = Folder(
        spark,
        (
            create_scratch_folder(spark, "outbox")
            if address.startswith(KAFKA)
            else address
        ),
    )
    with folder.staging() as staging_dir:
        messages = _to_file_records(payloads.withColumn("topic", lit(topic)), "day")
        messages.hint("rebalance", "day").write.partitionBy("day").parquet(
            folder / staging_dir
        )
        day_dirs = [
            f"{staging_dir}/{name}"
            for name in sorted(
                folder.names(staging_dir), key=lambda name: int(name.partition("=")[2])
            )
        ]
        if address.startswith(KAFKA):
            for day_dir in day_dirs:
                publish_batch(
                    _with_idempotency_keys(
                        spark.read.parquet(folder / day_dir), batch_key
                    ),
                    bus,
                    batch_key,
                )
            return
        for mtime_ms, day_dir in enumerate(day_dirs, start=time.time_ns() // 10**6):
            folder.stamp_files(day_dir, mtime_ms)
        folder.move_if_absent(staging_dir, batch_key)


def origin_key(*parts: Column | str) -> Column:
    """Build an idempotency ``key`` column. Messages with the same ``parts`` are treated as duplicates."""
    return concat(lit(_ORIGIN_PREFIX), concat_ws("/", *parts)).alias("key")


def forwarding_key(messages: DataFrame) -> Column:
    """Build the idempotency ``key`` column for downstream records derived from ``messages``."""
    return (
        origin_key(ORIGIN)
        if ORIGIN in messages.columns
        else origin_key("topic", "message_id")
    )


def ensure_exists(spark: SparkSession, address: str) -> None:
    """Create the folder for a file-based topic or bus, so that it can be read before anything is published."""
    if not address.startswith(KAFKA):
        Folder(spark, address).make()


def qualified(spark: SparkSession, address: str) -> str:
    """Return the canonical form of an address."""
    return (
        without_properties(address).rstrip("/")
        if address.startswith(KAFKA)
        else Folder(spark, address).qualified
    )


def subscription_address(bus: str, names: Sequence[str]) -> str:
    """Build an address that subscribes to the given topics. On a file-based bus it includes all other topics too."""
    if not bus.startswith(KAFKA):
        return bus
    return with_properties(
        f"{without_properties(bus).rstrip('/')}/{','.join(names)}",
        _parse_properties(bus),
    )


def split_address(address: str) -> tuple[str, str]:
    """Split an address into its bus (including any client properties) and topic."""
    bus, _, topic = without_properties(address).rstrip("/").rpartition("/")
    if address.startswith(KAFKA) and not bus.startswith(KAFKA):
        raise ValueError(
            f"expected {KAFKA}<servers>/<topic>, got {without_properties(address)}"
        )
    return with_properties(bus or ".", _parse_properties(address)), topic


def with_properties(address: str, properties: Mapping[str, str]) -> str:
    """Add client properties to a Kafka address. File-based addresses are returned unchanged."""
    if not address.startswith(KAFKA) or not properties:
        return address
    return f"{without_properties(address)}?{urlencode({**_parse_properties(address), **properties})}"


def without_properties(address: str) -> str:
    """Strip any Kafka client properties from an address."""
    return address.partition("?")[0] if address.startswith(KAFKA) else address


def with_consumer_group_suffix(address: str, name: str) -> str:
    """Append ``name`` to the consumer group ID, if set. Jobs sharing a group would each read only part of the topic."""
    group_id = _parse_properties(address).get(_GROUP_ID_PROPERTY)
    return (
        with_properties(address, {_GROUP_ID_PROPERTY: f"{group_id}-{name}"})
        if group_id
        else address
    )


def kafka_options(bus: str) -> dict[str, str]:
    """Build Kafka connector options from the bootstrap servers and client properties in ``bus``."""
    servers = without_properties(bus).removeprefix(KAFKA).rstrip("/")
    return {
        f"kafka.{name}": value
        for name, value in {
            "bootstrap.servers": servers,
            **_parse_properties(bus),
        }.items()
    }


def kafka_source_options(
    address: str, batch_limit: int | None = None
) -> dict[str, str]:
    """Build Kafka source options that read topics from the earliest offset."""
    bus, topics = split_address(address)
    limit_options = (
        {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
    )
    return {
        **kafka_options(bus),
        "subscribe": topics,
        "startingOffsets": "earliest",
        **limit_options,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``message_id`` encodes partition and offset, so it is unique per topic."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    key = col("key").cast("string")
    origin_from_key = when(
        key.startswith(_ORIGIN_PREFIX), substr(key, lit(len(_ORIGIN_PREFIX) + 1))
    )
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("received_at"),
        "topic",
        col("value").cast("string").alias("payload"),
        coalesce(origin_from_key, concat_ws("/", "topic", message_id)).alias(ORIGIN),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keeping the ``key`` column if present."""
    return messages.select(
        "topic", *{"key"} & set(messages.columns), col("payload").alias("value")
    )


def _parse_properties(address: str) -> dict[str, str]:
    return (
        dict(parse_qsl(address.partition("?")[2], keep_blank_values=True))
        if address.startswith(KAFKA)
        else {}
    )


def _with_idempotency_keys(messages: DataFrame, batch_key: str) -> DataFrame:
    """Add keys that are stable across retries: batch key, payload hash and sequence number among duplicates."""
    numbered_df = (
        messages.groupBy("topic", "payload")
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    return numbered_df.select(
        "topic", "payload", origin_key(lit(batch_key), md5("payload"), "copy")
    )


def _kafka_parallelism(spark: SparkSession) -> dict[str, str]:
    """Return options that split offset ranges across all cores, so a single-partition topic is parsed in parallel."""
    return {"minPartitions": str(spark.sparkContext.defaultParallelism)}


def _from_file_records(records: DataFrame, as_delivered: bool = False) -> DataFrame:
    # Include the parent folder in the hash, because a task uses the same file name in every partition it writes.
    fallback_id = xxhash64(
        substring_index("_metadata.file_path", "/", -2), "_metadata.row_index"
    )
    received_at = col(
        "_metadata.file_modification_time" if as_delivered else "received_at"
    ).alias("received_at")
    return records.select(
        coalesce("message_id", fallback_id).alias("message_id"),
        received_at,
        "topic",
        "payload",
    )


def _to_file_records(messages: DataFrame, *extra_columns: str) -> DataFrame:
    return messages.select(
        current_timestamp().alias("received_at"), "topic", "payload", *extra_columns
    )
