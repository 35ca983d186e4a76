"""Multi-job pipelines: the cleaner feeding both streaming queries, and an end-to-end run from exports to reports."""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from platterwatch.jobs.csv_runs import publish_exports
from platterwatch.operators.result_messages import (
    RANKING_PREFIX,
    STATISTICS_PREFIX,
    topic_name,
)
from platterwatch.operators.windows import ALL_WINDOWS, Windows
from platterwatch.sources import topics
from platterwatch.streaming import job
from platterwatch.streaming.ingest import cleaning_job
from platterwatch.streaming.job import RunSummary, StreamSettings
from platterwatch.streaming.report_writer import report_job
from platterwatch.streaming.window_results import ranking_job, temperature_job


class Deployment:
    """Raw topic -> cleaner -> ``cleaned`` topic -> both queries -> six result topics on the bus ``target``.

    Each stage has its own checkpoint under ``settings.checkpoint`` and resumes independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        cleaned: str,
        target: str,
        windows: Windows = ALL_WINDOWS,
    ) -> None:
        topics.ensure_exists(spark, cleaned)
        self.cleaner = cleaning_job(spark, settings.part("cleaner"), cleaned)
        # The cleaner writes each batch from many parallel tasks. Consuming only part of a batch would advance
        # the watermark and make its remaining readings late, unless the watermark is held back as in ``finish``.
        overrides = {"source": cleaned, "batch_limit": None}
        self.queries = [
            temperature_job(
                spark,
                settings.part("temperature", **overrides),
                target,
                "cleaned",
                windows,
            ),
            ranking_job(
                spark, settings.part("ranking", **overrides), target, "cleaned", windows
            ),
        ]
        self.jobs = [self.cleaner, *self.queries]

    def running(self, **trigger) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that starts all three jobs and stops them on exit."""
        return job.running(self.jobs, **trigger)

    def catch_up(self) -> dict[str, RunSummary]:
        """Process all available input through every stage, without forcing open windows to close."""
        return job.catch_up([self.cleaner]) | job.catch_up(self.queries)

    def finish(self) -> dict[str, RunSummary]:
        """Process a bounded input through every stage and close the remaining windows."""
        limit = self.cleaner.settings.batch_limit
        limited_jobs = [
            replace(query, settings=replace(query.settings, batch_limit=limit))
            for query in self.queries
        ]
        return job.catch_up([self.cleaner]) | job.finish(limited_jobs)


def replay_exports(
    spark: SparkSession,
    csv_path: str,
    settings: StreamSettings,
    bus: str,
    target: str,
    windows: Windows = ALL_WINDOWS,
) -> dict[str, RunSummary]:
    """Replay CSV exports -> raw topic ``settings.source`` -> both queries -> ``bus`` -> CSV reports in ``target``.

    The jobs run while the exports are published, then receive an end-of-input signal. Days are published in order,
    so no reading is late even with no watermark delay. An interrupted run resumes from its checkpoint.
    """
    topics.ensure_exists(spark, settings.source)
    topic_names = [
        topic_name(prefix, size)
        for prefix in (STATISTICS_PREFIX, RANKING_PREFIX)
        for size in windows.days
    ]
    jobs = [
        temperature_job(spark, settings.part("temperature"), bus, "raw", windows),
        ranking_job(spark, settings.part("ranking"), bus, "raw", windows),
        report_job(
            spark,
            settings.part(
                "reports", source=topics.subscription_address(bus, topic_names)
            ),
            target,
        ),
    ]

    def publish_and_signal_end() -> None:
        publish_exports(
            spark,
            csv_path,
            settings.source,
            f"exports-{job.writer_id(spark, settings)}",
        )
        job.request_end(spark, settings.checkpoint)

    return job.run(
        jobs, end_signal=settings.checkpoint, meanwhile=publish_and_signal_end
    )
