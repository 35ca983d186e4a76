"""Lifecycle management for streaming jobs: start, resume and finish."""

import json
import logging
import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from platterwatch.operators.cleaning import INGEST_OBSERVATION
from platterwatch.sources import topics
from platterwatch.sources.files import Folder
from platterwatch.sources.scratch import cached, is_local_mode

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]

# Use RocksDB because per-disk or per-reading state outgrows the heap. Changelog checkpointing uploads only
# the changes made by each batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The local file system already provides atomic renames and checksums. Without these settings, every
# checkpoint file write spawns several shell processes.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 2
_END_REQUEST_MARKER = "end-requested"
_session_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration common to all streaming jobs.

    ``source`` is a topic address or a folder. ``checkpoint`` stores the job's progress and state; reuse it to
    resume the job. ``delay`` is the allowed lateness in event time. ``batch_limit`` caps the micro-batch size.
    With ``hold_clock``, readings do not advance the watermark, so none is late regardless of arrival order
    or batch boundaries.
    """

    source: str
    checkpoint: str
    delay: timedelta = timedelta(0)
    batch_limit: int | None = None
    hold_clock: bool = False

    @property
    def end_marker_folder(self) -> str:
        """The folder for markers signaling that the input is complete, either entirely or up to a timestamp."""
        return f"{self.checkpoint}/end-of-input"

    def part(self, name: str, **changes) -> "StreamSettings":
        """Derive settings for one of several concurrent jobs, with a separate checkpoint and consumer group."""
        job_settings = replace(self, checkpoint=f"{self.checkpoint}/{name}", **changes)
        return replace(
            job_settings,
            source=topics.with_consumer_group_suffix(job_settings.source, name),
        )


@dataclass
class RunSummary:
    """Metrics for one job run. ``late`` counts rows dropped by the watermark, after pre-aggregation."""

    batches: int = 0
    received: int = 0
    rejected: int = 0
    late: int = 0
    _last_batch: int = field(default=-1, repr=False, compare=False)

    def update(self, query: StreamingQuery) -> None:
        """Accumulate and log metrics for micro-batches completed since the last call. Warn on rejected or late rows."""
        for progress in completed_batches(query, after=self._last_batch):
            late = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            ingest_metrics = progress.observedMetrics.get(INGEST_OBSERVATION)
            received, rejected = (
                (ingest_metrics.received, ingest_metrics.rejected)
                if ingest_metrics
                else (0, 0)
            )
            message = f"{query.name}, batch {progress.batchId}: {received} received, {rejected} rejected, {late} late"
            log.log(logging.WARNING if rejected or late else logging.INFO, message)
            self._last_batch = progress.batchId
            self.batches += 1
            self.received += received
            self.rejected += rejected
            self.late += late


def completed_batches(
    query: StreamingQuery, after: int
) -> list[StreamingQueryProgress]:
    """Return progress reports for micro-batches with an ID greater than ``after``, excluding idle triggers."""
    return [
        progress
        for progress in query.recentProgress
        if progress.batchId > after and "addBatch" in progress.durationMs
    ]


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to run. ``overrides`` are the Spark settings it requires.

    Each state partition writes a checkpoint file per micro-batch. A job with ``small_state`` (keyed by vault
    or failure rather than by disk or reading) therefore uses a quarter of the session's shuffle partitions.

    ``meaning`` holds the parameters that the state depends on. Resuming a checkpoint with different values fails.

    Event-time jobs pass ``writer`` as a function of the settings, so that a run can enable ``hold_clock``.
    """

    spark: SparkSession
    name: str
    settings: StreamSettings
    writer: DataStreamWriter | Callable[[StreamSettings], DataStreamWriter]
    overrides: Mapping[str, str] = field(default_factory=dict)
    small_state: bool = False
    meaning: Mapping[str, object] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger`` it runs until stopped."""
        checkpoint = Folder(self.spark, self.settings.checkpoint)
        self._require_same_meaning(checkpoint)
        is_local_checkpoint = checkpoint.is_local and is_local_mode(self.spark)
        defaults = {
            **_STATE_DEFAULTS,
            **(_LOCAL_DISK_DEFAULTS if is_local_checkpoint else {}),
        }
        overrides = {
            _SHUFFLE_PARTITIONS: str(self._state_partitions()),
            **self.overrides,
        }
        writer = self.writer(self.settings) if callable(self.writer) else self.writer
        with _temporary_session_settings(self.spark, defaults, overrides):
            return (
                writer.queryName(f"{self.name}-{writer_id(self.spark, self.settings)}")
                .trigger(**(trigger or {"processingTime": "0 seconds"}))
                .start(checkpointLocation=checkpoint / "query")
            )

    def _require_same_meaning(self, checkpoint: Folder) -> None:
        params = json.dumps(self.meaning, default=str, sort_keys=True)
        if (
            self.meaning
            and (
                stored_params := _get_or_init_checkpoint_value(
                    checkpoint, "meaning", params
                )
            )
            != params
        ):
            raise ValueError(
                f"{checkpoint.path} was started with {stored_params}, not {params}; use a new checkpoint"
            )

    def _state_partitions(self) -> int:
        num_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS))
        if (
            is_local_mode(self.spark)
            and self.spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
        ):
            num_partitions = self.spark.sparkContext.defaultParallelism
        return math.ceil(num_partitions / 4) if self.small_state else num_partitions

    def mark_end(self) -> None:
        """Write the end-of-input marker so that the job finalizes all pending state."""
        self._mark("end")

    def _mark(self, marker: str) -> None:
        self._require_same_meaning(Folder(self.spark, self.settings.checkpoint))
        Folder(self.spark, self.settings.end_marker_folder).write_if_absent(
            marker, f"{marker}\n"
        )

    def catch_up(self) -> RunSummary:
        """Process all currently available input and stop. Open windows stay open for the next run."""
        return catch_up([self])[self.name]

    def take_backlog(self, complete_until_ms: int) -> RunSummary:
        """Like ``catch_up``, but hold the watermark so no reading is late, then advance it to ``complete_until_ms``."""
        return _drain(
            [self.holding_clock()], lambda job: job._mark(str(complete_until_ms))
        )[self.name]

    def finish(self) -> RunSummary:
        """Process a bounded input to completion and close the remaining windows. Any later input would be late.

        Readings do not advance the watermark during this run, so the results do not depend on ``batch_limit``.
        """
        return finish([self])[self.name]

    def holding_clock(self) -> "StreamJob":
        """Return a copy of this job in which readings do not advance the watermark."""
        return replace(self, settings=replace(self.settings, hold_clock=True))


@contextmanager
def running(jobs: Sequence[StreamJob], **trigger) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently and stop all of them when the context exits for any reason."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(**trigger))
            stack.callback(queries[-1].stop)
        yield queries


class _Supervisor:
    """Collects metrics from running queries and propagates any query failure."""

    def __init__(
        self, jobs: Sequence[StreamJob], queries: Sequence[StreamingQuery]
    ) -> None:
        self.queries = {job.name: query for job, query in zip(jobs, queries)}
        self.summaries = {job.name: RunSummary() for job in jobs}

    def poll(self) -> None:
        for name, query in self.queries.items():
            self.summaries[name].update(query)
            if error := query.exception():
                raise error

    def wait_for(self, *actions: Callable[[], object]) -> None:
        pool = ThreadPoolExecutor(len(actions))
        futures = [pool.submit(action) for action in actions]
        pool.shutdown(wait=False)
        while wait(futures, _POLL_SECONDS).not_done:
            self.poll()
        self.poll()
        for future in futures:
            future.result()

    def drain(
        self, jobs: Sequence[StreamJob], write_marker: Callable[[StreamJob], None]
    ) -> None:
        """Drain each job's input, then write and process its marker, which must come after every reading."""

        def drain_job(job: StreamJob) -> None:
            self.queries[job.name].processAllAvailable()
            # A stopped query returns immediately, leaving input unprocessed.
            if self.queries[job.name].isActive:
                write_marker(job)
                self.queries[job.name].processAllAvailable()

        self.wait_for(*(partial(drain_job, job) for job in jobs))


def run(
    jobs: Sequence[StreamJob],
    end_signal: str | None = None,
    meanwhile: Callable[[], object] | None = None,
    **trigger,
) -> dict[str, RunSummary]:
    """Run jobs concurrently until all have terminated. If one fails, the others are stopped.

    ``meanwhile`` is called once the jobs have started. When ``request_end`` is called for the folder ``end_signal``,
    they drain their input, close their remaining windows and stop. List each job after its upstream jobs.
    """
    with running(jobs, **trigger) as queries:
        supervisor = _Supervisor(jobs, queries)
        if meanwhile:
            supervisor.wait_for(meanwhile)
        while active_queries := [query for query in queries if query.isActive]:
            if end_signal and Folder(jobs[0].spark, end_signal).exists(
                _END_REQUEST_MARKER
            ):
                for _, stage_jobs in groupby(
                    jobs, lambda job: topics.without_properties(job.settings.source)
                ):
                    supervisor.drain(list(stage_jobs), StreamJob.mark_end)
                break
            active_queries[0].awaitTermination(_POLL_SECONDS)
            supervisor.poll()
        supervisor.poll()
    return supervisor.summaries


def request_end(spark: SparkSession, end_signal: str) -> None:
    """Signal end of input to all jobs started by ``run`` with this ``end_signal``, in any application."""
    Folder(spark, end_signal).write_if_absent(_END_REQUEST_MARKER, "")


def catch_up(jobs: Sequence[StreamJob]) -> dict[str, RunSummary]:
    """Run ``StreamJob.catch_up`` for several jobs concurrently."""
    return run(jobs, availableNow=True)


def finish(jobs: Sequence[StreamJob]) -> dict[str, RunSummary]:
    """Run ``StreamJob.finish`` for several jobs concurrently."""
    return _drain([job.holding_clock() for job in jobs], StreamJob.mark_end)


def _drain(
    jobs: Sequence[StreamJob], write_marker: Callable[[StreamJob], None]
) -> dict[str, RunSummary]:
    with running(jobs) as queries:
        supervisor = _Supervisor(jobs, queries)
        supervisor.drain(jobs, write_marker)
    return supervisor.summaries


def keyed_batch_writer(
    df: DataFrame, settings: StreamSettings, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes every micro-batch to ``handler(batch_df, batch_key)``.

    The key is stable across retries of a batch and unique across checkpoints, so a sink can use it as an
    idempotency key for exactly-once writes.
    """
    checkpoint_id = writer_id(df.sparkSession, settings)
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(
            batch_df, f"batch-{checkpoint_id}-{batch_id:09d}"
        )
    )


def cached_batch_writer(
    df: DataFrame, settings: StreamSettings, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``keyed_batch_writer``, but cache each batch to avoid recomputation and skip empty batches."""

    def process_if_nonempty(batch_df: DataFrame, batch_key: str) -> None:
        with cached(batch_df):
            # count() evaluates every partition, which is required for each state store to commit.
            if batch_df.count():
                handler(batch_df, batch_key)

    return keyed_batch_writer(df, settings, process_if_nonempty)


def table_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table with exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", path)


def writer_id(spark: SparkSession, settings: StreamSettings) -> str:
    """Return the checkpoint's unique, persistent writer ID, creating it on first use."""
    return _get_or_init_checkpoint_value(
        Folder(spark, settings.checkpoint), "writer-id", uuid.uuid4().hex[:12]
    )


def _get_or_init_checkpoint_value(
    checkpoint: Folder, name: str, initial_value: str
) -> str:
    """Return the value stored under ``name`` in the checkpoint, writing ``initial_value`` if there is none."""
    if not checkpoint.exists(name):
        checkpoint.write_if_absent(name, initial_value)
    return checkpoint.read_text(name)


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings for a starting query to copy. User settings take precedence over ``defaults``."""
    with _session_settings_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *overrides)
        }
        applied_conf = {
            **{
                key: value
                for key, value in defaults.items()
                if original_conf[key] is None
            },
            **overrides,
        }
        for key, value in applied_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in applied_conf:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
