"""Result topic consumers that write CSV reports and maintain tables of the latest results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline

from platterwatch.operators import cleaning, failures
from platterwatch.operators.common import filter_not_null, latest
from platterwatch.operators.result_messages import (
    select_rejected_messages,
    validate_results,
    route_by_topic,
)
from platterwatch.schemas import RANKING_SIZE
from platterwatch.sources import parquet, reports, topics
from platterwatch.sources.files import Folder
from platterwatch.sources.keyed import KeyedTable
from platterwatch.sources.versioned import Combine
from platterwatch.streaming.job import (
    StreamJob,
    StreamSettings,
    cached_batch_writer,
    keyed_batch_writer,
)

_RANKING_KEY = ("topic", "ts")
_VERSION_COLUMNS = ("received_at", "message_id")

# Upsert keys for each kind of result. A later message replaces an earlier one with the same key.
_RESULT_KEYS = {"ranking": _RANKING_KEY, "statistics": (*_RANKING_KEY, "vault_id")}


def report_job(
    spark: SparkSession,
    settings: StreamSettings,
    target: str,
    kinds: Sequence[str] = tuple(reports.REPORT_SCHEMAS),
) -> StreamJob:
    """Build a job that appends result messages to the CSV reports at ``<target>/<kind>/topic=<topic>``.

    Supported ``kinds`` are statistics and ranking. Each message is parsed once. Malformed messages of the selected
    kinds and messages from unknown topics go to the dead-letter table ``<target>/errors``.
    """
    if not kinds or set(kinds) - reports.REPORT_SCHEMAS.keys():
        raise ValueError(
            f"unknown kinds of report {kinds!r}; expected some of {list(reports.REPORT_SCHEMAS)}"
        )

    def append_reports(batch_df: DataFrame, batch_key: str) -> None:
        for kind in kinds:
            report_df = (
                cleaning.valid(batch_df)
                .filter(col("route") == kind)
                .select("topic", f"{kind}.*")
            )
            report_df = (
                failures.pivot_rankings(report_df, _RANKING_KEY)
                if kind == "ranking"
                else report_df
            )
            reports.append_once(report_df, f"{target}/{kind}", batch_key)
        parquet.append_once(
            select_rejected_messages(batch_df), f"{target}/errors", batch_key
        )

    for output_dir in (*kinds, "errors"):
        Folder(spark, target).make(output_dir)
    validated_df = _judged(spark, settings, kinds, "unknown").observe(
        cleaning.INGEST_OBSERVATION, *cleaning.ingest_count_aggregates()
    )
    return StreamJob(
        spark,
        "reports",
        settings,
        cached_batch_writer(validated_df, settings, append_reports),
    )


def read_report_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read all reports written by ``report_job``, with one row per statistics line or non-empty ranking ``place``."""
    ranks = range(1, RANKING_SIZE + 1)
    rank_structs = (
        expr(f"struct(vault_id{n} AS vault_id, {n} AS place, failures{n} AS failures)")
        for n in ranks
    )
    statistics, rankings = (
        reports.read_appended(spark, f"{path}/{kind}", kind)
        for kind in ("statistics", "ranking")
    )
    entries = filter_not_null(
        rankings.select(*_RANKING_KEY, inline(array(*rank_structs))), "vault_id"
    )
    return statistics.unionByName(entries, allowMissingColumns=True)


def current_rankings_job(
    spark: SparkSession, settings: StreamSettings, target: str
) -> StreamJob:
    """Build a job that upserts the latest ranking per topic and window into the table ``target``.

    Each ranking is stored as a single row, so an update replaces it entirely and leaves no stale entries.
    """
    return _current_results_job(spark, settings, target, "ranking")


def current_statistics_job(
    spark: SparkSession, settings: StreamSettings, target: str
) -> StreamJob:
    """Build a job that upserts the latest temperature statistics per topic, window and vault into ``target``."""
    return _current_results_job(spark, settings, target, "statistics")


def read_current_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``current_rankings_job``, with one row per rank."""
    rankings = KeyedTable(spark, path, _newest("ranking")).read()
    return failures.flatten_ranking(
        failures.explode_entries(rankings, _RANKING_KEY), _RANKING_KEY
    )


def read_current_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``current_statistics_job``."""
    return KeyedTable(spark, path, _newest("statistics")).read().drop(*_VERSION_COLUMNS)


def _current_results_job(
    spark: SparkSession, settings: StreamSettings, target: str, kind: str
) -> StreamJob:
    results = cleaning.drop_and_count_invalid(_judged(spark, settings, [kind])).select(
        "topic", *_VERSION_COLUMNS, f"{kind}.*"
    )
    deduplicate = _newest(kind)
    table = KeyedTable(spark, target, deduplicate, live=True)
    table.stored.create(deduplicate(results))
    writer = keyed_batch_writer(
        results,
        settings,
        lambda batch_df, batch_key: table.upsert(deduplicate(batch_df), batch_key),
    )
    return StreamJob(spark, f"current-{kind}", settings, writer)


def _newest(kind: str) -> Combine:
    return partial(latest, keys=_RESULT_KEYS[kind], version=_VERSION_COLUMNS)


def _judged(
    spark: SparkSession,
    settings: StreamSettings,
    kinds: Sequence[str],
    *extra_routes: str,
) -> DataFrame:
    messages = topics.stream_messages(spark, settings.source, settings.batch_limit)
    return validate_results(
        messages.filter(route_by_topic().isin(*kinds, *extra_routes)), kinds
    )
