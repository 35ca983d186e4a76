"""Recovery jobs that replay repaired messages and backfill published results."""

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, when

from platterwatch.feeds import get_feed
from platterwatch.functions.days import DAY_MS, event_date, event_ms, floor_to
from platterwatch.functions.moments import aggregate_moments
from platterwatch.jobs.intake import IngestTracker, IngestCounts
from platterwatch.operators.common import filter_not_null
from platterwatch.operators.failures import (
    DISK_KEYS,
    VAULT_DAY_KEYS,
    build_ranking_from_disks,
)
from platterwatch.operators.repair import repair_messages
from platterwatch.operators.result_messages import (
    build_ranking_messages,
    build_statistics_messages,
)
from platterwatch.operators.temperature import (
    MONITORED_VAULTS,
    VaultRange,
    filter_vaults,
    roll_up,
)
from platterwatch.operators.windows import ALL_WINDOWS, Windows
from platterwatch.schemas import TEMPERATURE
from platterwatch.sources import parquet, topics
from platterwatch.sources.files import Folder
from platterwatch.sources.scratch import materialize
from platterwatch.sources.versioned import VersionedTable


def replay_quarantine(spark: SparkSession, quarantine_path: str, target: str) -> None:
    """Repair quarantined messages where possible and publish each repaired message once to the raw topic ``target``.

    Each batch is written to an outbox under the quarantine path, published under its batch key, then marked as sent.
    Later runs therefore publish only new messages and resume any interrupted batch.
    """
    topic_id = hashlib.sha256(topics.qualified(spark, target).encode()).hexdigest()[:16]
    outbox = Folder(spark, f"{quarantine_path}/_replayed/{topic_id}")
    repaired_df = repair_messages(
        VersionedTable(spark, quarantine_path, "reason").read()
    )
    outbox.make()
    outbox_df = parquet.read_files(spark, outbox.path, repaired_df.schema)
    parquet.append_once(
        repaired_df.join(outbox_df, "message_id", "anti"),
        outbox.path,
        f"repair-{uuid.uuid4().hex}",
    )

    topics.ensure_exists(spark, target)
    bus, topic = topics.split_address(target)
    for batch_key in sorted(set(outbox.names()) - set(outbox.names("_sent"))):
        routing_cols = lit(topic).alias("topic"), topics.origin_key(
            lit(batch_key), "message_id"
        )
        messages_df = parquet.read_files(
            spark, outbox / batch_key, repaired_df.schema
        ).select("payload", *routing_cols)
        topics.publish_batch(messages_df, bus, batch_key)
        outbox.make(f"_sent/{batch_key}")


def backfill_results(
    spark: SparkSession,
    source: str,
    target: str,
    feed: str = "raw",
    windows: Windows = ALL_WINDOWS,
    vaults: VaultRange = MONITORED_VAULTS,
) -> IngestCounts:
    """Recompute temperature statistics and rankings over a whole feed, and publish every window to the bus ``target``.

    Batch processing has no watermark, so the results include late readings that the streaming jobs dropped.
    The feed is parsed once: both queries share one aggregate by vault and day, with separate rows for failed disks.
    """
    windows.require_whole_days()
    input_feed = get_feed(feed)
    tracker = IngestTracker(input_feed.judge(input_feed.read(spark, source)))
    failed_disk_cols = [
        when(col("failure"), col(name)).alias(name) for name in DISK_KEYS
    ]
    day_ts = floor_to(event_ms(tracker.valid), DAY_MS).alias("day_ts")
    summary_df = tracker.valid.groupBy(
        event_date(), day_ts, "vault_id", *failed_disk_cols
    ).agg(*aggregate_moments(TEMPERATURE))
    summary_df = materialize(summary_df, "vault-days")

    stats_df = roll_up(filter_vaults(summary_df, vaults), windows)
    failed_disks_df = filter_not_null(summary_df, *DISK_KEYS).select(
        *VAULT_DAY_KEYS, "day_ts", *DISK_KEYS, col("count").alias("failures")
    )
    ranking_messages_df = build_ranking_messages(
        build_ranking_from_disks(failed_disks_df, windows), windows
    )
    messages_df = build_statistics_messages(stats_df, windows).union(
        ranking_messages_df
    )
    topics.publish_batch(messages_df, target, f"backfill-{uuid.uuid4().hex}")
    return tracker.counts()
