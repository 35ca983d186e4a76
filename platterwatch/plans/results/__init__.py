"""Queries for the six result topics: the deployment that produces them, its performance, and their consumers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from platterwatch.jobs import reconciliation, republish
from platterwatch.operators.result_messages import decode_rankings
from platterwatch.plans.tables import Tables
from platterwatch.sources import reports, topics
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.streaming import evaluation, report_writer
from platterwatch.streaming.deployment import Deployment, replay_exports


def stream_export_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV exports through both streaming queries and the report writer, and return the six reports."""
    tables = Tables(spark, data_dir)
    settings, output_dir = tables.new_stream("csv_lines")
    raw_settings = replace(settings, source=f"{output_dir}/raw")
    replay_exports(
        spark,
        tables.csv_files(),
        raw_settings,
        f"{output_dir}/results",
        f"{output_dir}/reports",
    )
    return report_writer.read_report_entries(spark, f"{output_dir}/reports")


def stream_evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic through six separate jobs, one per result, and report each job's throughput and latency."""
    return evaluation.evaluate(
        spark, *Tables(spark, data_dir).new_stream("raw_messages")
    )


def export_temperature_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each temperature result topic to its own CSV report and return the report rows."""
    return _export_reports(spark, data_dir, "statistics")


def export_ranking_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each ranking result topic to its own 21-column CSV report and return the report rows."""
    return _export_reports(spark, data_dir, "ranking")


def upsert_published_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result topics, upsert the latest ranking per topic and window, and return the ranking entries."""
    settings, table = Tables(spark, data_dir).new_stream("result_messages")
    report_writer.current_rankings_job(spark, settings, table).catch_up()
    return report_writer.read_current_rankings(spark, table)


def upsert_published_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result topics, upsert the latest statistics per topic, window and vault, and return the table."""
    settings, table = Tables(spark, data_dir).new_stream("result_messages")
    report_writer.current_statistics_job(spark, settings, table).catch_up()
    return report_writer.read_current_statistics(spark, table)


def reconcile_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's published 3-day and 23-day results against a rollup of its published daily results."""
    return reconciliation.reconcile_runs(Tables(spark, data_dir).published_results())[0]


def _export_reports(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    settings, report_dir = Tables(spark, data_dir).new_stream("result_messages")
    report_writer.report_job(spark, settings, report_dir, [kind]).catch_up()
    return reports.read_appended(spark, f"{report_dir}/{kind}", kind)
