"""Evaluation mode: measure the throughput and latency of the six result topics, with a separate job for each."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, regexp_extract, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from platterwatch.feeds import get_feed
from platterwatch.functions.days import DAY_MS
from platterwatch.operators import cleaning
from platterwatch.operators.arrival import arrival_slice
from platterwatch.operators.common import create_small_dataframe
from platterwatch.operators.latency import (
    compute_latency_percentiles,
    compute_result_latencies,
)
from platterwatch.operators.result_messages import (
    RANKING_PREFIX,
    STATISTICS_PREFIX,
    topic_name,
)
from platterwatch.operators.windows import ALL_WINDOWS, Windows
from platterwatch.sources import topics
from platterwatch.streaming.job import (
    StreamJob,
    StreamSettings,
    completed_batches,
    running,
)
from platterwatch.streaming.replay import Replay
from platterwatch.streaming.window_results import ranking_job, temperature_job

_QUERY_METRICS_SCHEMA = "topic string, batches int, messages_in bigint, busy_seconds double, peak_state_rows bigint"
_SAMPLE_COUNTS = ["latency_samples", "distinct_latencies"]

# Maps each result topic prefix to its job builder.
STREAMING_QUERIES = {STATISTICS_PREFIX: temperature_job, RANKING_PREFIX: ranking_job}


def create_jobs_per_topic(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    feed: str = "raw",
    windows: Windows = ALL_WINDOWS,
    job_builders: Mapping[str, Callable[..., StreamJob]] = STREAMING_QUERIES,
) -> list[StreamJob]:
    """Create one job per result topic, named after the topic so that Spark reports its metrics separately."""
    jobs = []
    for prefix, build_job in job_builders.items():
        for size in windows.days:
            topic = topic_name(prefix, size)
            job = build_job(
                spark,
                settings.part(topic),
                target,
                feed,
                replace(windows, days=(size,)),
            )
            jobs.append(replace(job, name=topic))
    return jobs


def evaluate(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    feed: str = "raw",
    deliveries: int = 6,
) -> DataFrame:
    """Replay a recorded topic through all six jobs concurrently and return one row of metrics per result topic.

    Each published result is a latency sample, measured from delivery of the reading that closed its window to
    delivery of the result, using the topics' message timestamps. Throughput is input messages per second of
    processing time. The checkpoint and ``target`` must be new.
    """
    messages_df = topics.read_messages(spark, settings.source).select(
        "received_at", "payload"
    )
    replay = Replay(
        messages_df,
        arrival_slice(messages_df, deliveries),
        f"{settings.checkpoint}/replay",
    )
    jobs = create_jobs_per_topic(
        spark, replace(settings, source=replay.inbox, batch_limit=None), target, feed
    )
    with running(jobs) as queries:
        query_metrics = [
            _QueryMetrics(job.name, query) for job, query in zip(jobs, queries)
        ]
        for _ in replay:
            for metrics in query_metrics:
                metrics.settle()
        input_end_ms = time.time_ns() // 10**6
        for job in jobs:
            job.mark_end()
        for metrics in query_metrics:
            metrics.settle()

    readings_df = cleaning.valid(
        get_feed(feed).judge(
            topics.read_messages(spark, replay.inbox, as_delivered=True)
        )
    )
    results_df = topics.read_messages(
        spark,
        topics.subscription_address(target, [job.name for job in jobs]),
        as_delivered=True,
    )
    latencies_df = compute_result_latencies(
        readings_df,
        results_df.withColumn("end_ms", _window_end()),
        settings.delay,
        input_end_ms,
    )
    metrics_df = create_small_dataframe(
        spark, [metrics.totals() for metrics in query_metrics], _QUERY_METRICS_SCHEMA
    )
    report_df = metrics_df.join(
        compute_latency_percentiles(latencies_df), "topic", "left"
    ).fillna(0, _SAMPLE_COUNTS)
    throughput = try_divide("messages_in", "busy_seconds")
    return report_df.withColumns(
        {"messages_out": col("latency_samples"), "messages_per_second": throughput}
    )


def _window_end() -> Column:
    """Return a result message's window end in epoch milliseconds. Both payload formats begin with the window start."""
    days_by_topic = {
        topic_name(prefix, size): size
        for prefix in STREAMING_QUERIES
        for size in ALL_WINDOWS.days
    }
    window_days = map_from_arrays(
        lit(list(days_by_topic)), lit(list(days_by_topic.values()))
    )[col("topic")]
    return (
        regexp_extract("payload", r"-?\d+", 0).cast("long")
        + window_days.cast("long") * DAY_MS
    )


@dataclass
class _QueryMetrics:
    """Metrics collected from a streaming query's progress reports."""

    topic: str
    query: StreamingQuery
    batches: list[StreamingQueryProgress] = field(default_factory=list)

    def settle(self) -> None:
        """Block until all available input is processed, then record the newly completed batches."""
        self.query.processAllAvailable()
        self.batches += completed_batches(
            self.query, after=self.batches[-1].batchId if self.batches else -1
        )

    def totals(self) -> tuple:
        return (
            self.topic,
            len(self.batches),
            sum(batch.sources[0].numInputRows for batch in self.batches),
            sum(batch.durationMs["triggerExecution"] for batch in self.batches) / 1000,
            max(
                (
                    state.numRowsTotal
                    for batch in self.batches
                    for state in batch.stateOperators
                ),
                default=0,
            ),
        )
