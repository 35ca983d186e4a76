"""Analytics for hard-disk health telemetry on Apache Spark.

A topic is given as kafka://host:9092/name or as a folder. A bus, which holds several topics, is
given as kafka://host:9092 or as their parent folder.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from platterwatch.feeds import FEEDS
from platterwatch.jobs import csv_runs, derived_tables, republish, retention, upserts
from platterwatch.operators.common import filter_complete_readings
from platterwatch.operators.result_messages import RANKING_PREFIX, STATISTICS_PREFIX
from platterwatch.operators.temperature import MONITORED_VAULTS, VaultRange
from platterwatch.operators.windows import ALL_WINDOWS, EPOCH, Windows
from platterwatch.plans.catalog import all_queries
from platterwatch.session import build_session
from platterwatch.sources import parquet, reports, topics
from platterwatch.streaming import (
    bursts,
    disks,
    evaluation,
    heat,
    heat_failures,
    ingest,
    job,
    leaderboard,
    report_writer,
    strict_daily,
    window_results,
)
from platterwatch.streaming.deployment import Deployment, replay_exports
from platterwatch.streaming.job import StreamJob, StreamSettings

Command = Callable[[SparkSession, Namespace], None]

# Streaming jobs that need nothing but a source and a target.
STREAMING_JOBS = {
    "deduplicate": ingest.deduplication_job,
    "land": ingest.landing_job,
    "strict-daily": strict_daily.strict_daily_job,
    "leaderboard": leaderboard.leaderboard_job,
    "current-rankings": report_writer.current_rankings_job,
    "current-statistics": report_writer.current_statistics_job,
    "inventory": disks.inventory_job,
    "silences": disks.silence_job,
    "bursts": bursts.bursts_job,
    "percentiles": heat.percentiles_job,
    "overheating": heat.episodes_job,
    "failures-after-heat": heat_failures.failures_after_heat_job,
}

# Tables derived from an archive of readings.
DERIVED_TABLES = {
    "daily-moments": lambda archive, path: derived_tables.store_daily_moments(
        filter_complete_readings(archive), path
    ),
    "daily-rankings": lambda archive, path: derived_tables.store_daily_rankings(
        filter_complete_readings(archive), path
    ),
    "disk-sketches": derived_tables.store_disk_sketches,
    "heat-limits": derived_tables.store_heat_limits,
    "vault-history": derived_tables.store_vault_history,
    "compacted": retention.compact,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of CSV exports to the raw topic."""
    print(csv_runs.publish_exports(spark, args.source, args.target))


def clean(spark: SparkSession, args: Namespace) -> None:
    """Validate the raw topic and republish it to the cleaned topic."""
    _run_jobs(
        [ingest.cleaning_job(spark, _build_stream_settings(args), args.target)], args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a standing query over a feed, publishing to one topic per window size on the target bus."""
    if args.query == "temperature":
        prefix = STATISTICS_PREFIX
        build = partial(window_results.temperature_job, vaults=args.vaults)
    else:
        prefix = RANKING_PREFIX
        build = window_results.ranking_job
    common = (spark, _build_stream_settings(args), args.target, args.feed, args.windows)
    _run_jobs(
        (
            evaluation.create_jobs_per_topic(*common, {prefix: build})
            if args.separate
            else [build(*common)]
        ),
        args,
    )


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Run the cleaner and both standing queries together, from the raw topic to the target bus."""
    deployment = Deployment(
        spark, _build_stream_settings(args), args.cleaned, args.target, args.windows
    )
    if args.until == "stopped":
        _run_jobs(deployment.jobs, args)
    else:
        _print_outcomes(
            deployment.finish() if args.until == "finished" else deployment.catch_up()
        )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV exports in day order while both standing queries and the report writer run, and then end these."""
    _print_outcomes(
        replay_exports(
            spark,
            args.exports,
            _build_stream_settings(args),
            args.results,
            args.target,
            args.windows,
        )
    )


def end(spark: SparkSession, args: Namespace) -> None:
    """Tell a running command that its input has ended, so that it closes its last windows and exits."""
    job.request_end(spark, args.checkpoint)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Replay a recorded topic through six separate jobs, and show the throughput and latency of each."""
    evaluation.evaluate(
        spark, _build_stream_settings(args), args.target, args.feed, args.deliveries
    ).orderBy("topic").show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute both standing queries over a whole feed in batch, and publish every window to the target bus."""
    print(
        republish.backfill_results(
            spark, args.source, args.target, args.feed, args.windows, args.vaults
        )
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Append the result topics to CSV reports, setting aside messages that cannot be used."""
    _run_jobs(
        [report_writer.report_job(spark, _build_stream_settings(args), args.target)],
        args,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Turn CSV exports straight into the CSV reports of a standing query, replacing earlier ones."""
    if args.query == "temperature":
        print(
            csv_runs.write_temperature_reports(
                spark, args.source, args.target, args.windows, args.vaults
            )
        )
    else:
        print(
            csv_runs.write_ranking_reports(
                spark, args.source, args.target, args.windows
            )
        )
    for name in reports.open_report_table(spark, args.target).locations():
        print(f"{args.target.rstrip('/')}/{name}")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run one of the other streaming jobs."""
    _run_jobs(
        [STREAMING_JOBS[args.job](spark, _build_stream_settings(args), args.target)],
        args,
    )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Alert on cleaned messages above the limits written by "derive heat-limits"."""
    _run_jobs(
        [
            heat.baseline_alerts_job(
                spark, _build_stream_settings(args), args.target, args.limits
            )
        ],
        args,
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store the messages of the raw topic that cleaning rejects, and count them by reason."""
    rejects = derived_tables.store_quarantine(
        topics.read_messages(spark, args.source), args.target
    )
    rejects.groupBy("reason").count().show()


def repair(spark: SparkSession, args: Namespace) -> None:
    """Correct the notation of quarantined messages, and publish those that are then valid to the raw topic."""
    republish.replay_quarantine(spark, args.source, args.target)


def derive(spark: SparkSession, args: Namespace) -> None:
    """Write a table derived from an archive of readings, replacing its earlier version."""
    DERIVED_TABLES[args.table](parquet.read_archive(spark, args.source), args.target)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of archived readings into a maintained table. Merging the same files again changes nothing."""
    if args.table == "current-readings":
        upserts.CurrentReadings(spark, args.target).apply(
            parquet.read_archive(spark, args.source)
        )
    else:
        upserts.DailyTemperature(spark, args.target).apply_new_files(args.source)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the days of a current-readings table that hold several loads, so that it reads without a shuffle."""
    upserts.CurrentReadings(spark, args.target).table.compact()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    """One subcommand per function above, described by its docstring."""
    parser = ArgumentParser(
        prog="platterwatch",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *options: Callable[[ArgumentParser], None], **listed: Callable
    ) -> ArgumentParser:
        listing = "\n".join(
            f"{name}\n    {inspect.getdoc(item).splitlines()[0]}"
            for name, item in listed.items()
        )
        subparser = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=listing.replace("%", "%%"),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        return subparser

    add(publish, _path_options)
    add(clean, _path_options, _stream_options, _run_options)
    standing = add(
        stream,
        _query_options,
        _feed_option,
        _path_options,
        _stream_options,
        _run_options,
        _window_options,
    )
    standing.add_argument(
        "--separate",
        action="store_true",
        help="one named job per window size, for its own metrics",
    )
    deployed = add(
        deploy, _path_options, _stream_options, _run_options, _window_options
    )
    deployed.add_argument(
        "--cleaned", required=True, help="the topic between the cleaner and the queries"
    )
    replayed = add(replay, _path_options, _stream_options, _window_options)
    replayed.add_argument(
        "--exports", required=True, help="the CSV files to publish to the source topic"
    )
    replayed.add_argument(
        "--results",
        required=True,
        help="the bus between the queries and the report writer",
    )
    add(end).add_argument(
        "--checkpoint", required=True, help="the checkpoint of the running command"
    )
    evaluated = add(evaluate, _path_options, _stream_options)
    evaluated.add_argument(
        "--feed",
        choices=("raw", "cleaned"),
        default="raw",
        help="what the source holds",
    )
    evaluated.add_argument(
        "--deliveries",
        type=int,
        default=20,
        help="how many parts to replay the topic in",
    )
    add(backfill, _feed_option, _vault_option, _path_options, _window_options)
    add(export, _path_options, _stream_options, _run_options)
    add(report, _query_options, _path_options, _window_options)
    watcher = add(watch, _path_options, _stream_options, _run_options, **STREAMING_JOBS)
    watcher.add_argument(
        "job", choices=STREAMING_JOBS, metavar="JOB", help="one of the jobs below"
    )
    add(alert, _path_options, _stream_options, _run_options).add_argument(
        "--limits", required=True
    )
    add(quarantine, _path_options)
    add(repair, _path_options)
    add(derive, _path_options).add_argument("table", choices=DERIVED_TABLES)
    add(upsert, _path_options).add_argument(
        "table", choices=("current-readings", "daily-temperature")
    )
    add(compact).add_argument("--target", required=True, help="the folder of the table")
    ready_made = add(query, **all_queries())
    ready_made.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the queries below"
    )
    ready_made.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    ready_made.add_argument(
        "--output",
        help="a new folder for the whole result; without it, show the first rows",
    )
    return parser


def _path_options(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="the topic or folder to read")
    parser.add_argument(
        "--target", required=True, help="the topic, bus or folder to write"
    )
    about = "a client property for all Kafka topics, such as group.id=fleet; may be repeated"
    parser.add_argument(
        "--kafka",
        type=_property,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=about,
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument("query", choices=("temperature", "ranking"))
    _vault_option(parser)


def _vault_option(parser: ArgumentParser) -> None:
    about = "FIRST:LAST or all, for temperature (default: 1000:1020)"
    parser.add_argument(
        "--vaults", type=_vault_range, default=MONITORED_VAULTS, help=about
    )


def _feed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        choices=FEEDS,
        default="raw",
        help="what the source holds (default: raw)",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="a shared folder for progress; reuse it to resume",
    )
    parser.add_argument(
        "--delay-hours",
        type=float,
        default=0,
        help="event time to wait for late readings",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most Kafka messages, or files, per micro-batch",
    )


def _run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--until",
        choices=("stopped", "caught-up", "finished"),
        default="stopped",
        help="keep running; or stop at the end of the present input; or also close its last windows for good",
    )
    parser.add_argument(
        "--every",
        default="0 seconds",
        help='the time between micro-batches, such as "1 minute"',
    )


def _window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        type=int,
        nargs="+",
        default=ALL_WINDOWS.days,
        help="window sizes (default: 1 3 23)",
    )
    parser.add_argument(
        "--origin",
        type=datetime.fromisoformat,
        default=EPOCH,
        help="a UTC date that starts a window",
    )
    parser.add_argument(
        "--slide-days",
        type=int,
        help="start a window this often, instead of back to back",
    )


def _property(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _vault_range(text: str) -> VaultRange:
    if text == "all":
        return None
    first, last = text.split(":")
    return int(first), int(last)


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(
        args.source,
        args.checkpoint,
        timedelta(hours=args.delay_hours),
        args.batch_limit,
    )


def _run_jobs(jobs: Sequence[StreamJob], args: Namespace) -> None:
    if args.until == "stopped":
        _print_outcomes(
            job.run(jobs, end_signal=args.checkpoint, processingTime=args.every)
        )
    else:
        _print_outcomes(
            job.finish(jobs) if args.until == "finished" else job.catch_up(jobs)
        )


def _print_outcomes(outcomes: dict) -> None:
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome}")


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = build_parser()
    args = parser.parse_args(argv)
    for name in {"source", "target", "cleaned", "results"} & vars(args).keys():
        setattr(
            args,
            name,
            topics.with_properties(
                getattr(args, name), dict(getattr(args, "kafka", ()))
            ),
        )
    if "days" in args:
        try:
            args.windows = Windows(tuple(args.days), args.origin, args.slide_days)
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = {"spark.ui.enabled": "true"} if args.spark_ui else {}
    args.command(build_session(f"platterwatch {args.command.__name__}", settings), args)
