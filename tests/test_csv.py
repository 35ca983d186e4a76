"""Tests for reading CSV exports and writing CSV reports."""

import csv
import io
import json
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platterwatch.functions.records import parse_csv_fields
from platterwatch.jobs import csv_runs
from platterwatch.jobs.intake import IngestCounts
from platterwatch.sources import csv_exports, reports, topics
from tests.builders import (
    make_df,
    message,
    day_millis,
    make_record,
    collect_sorted_rows,
    write_export,
)


def read_report_lines(spark, report_dir: str, topic: str) -> list[str]:
    (location,) = reports.open_report_table(spark, report_dir).locations()[
        f"topic={topic}"
    ]
    (part_file,) = Path(location).glob("*.csv")
    return part_file.read_text().splitlines()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('ab,," \\é#', max_size=5), min_size=1, max_size=6),
        min_size=25,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = make_df(
        spark, [message(line) for line in buffer.getvalue().splitlines()]
    )
    parsed_df = lines_df.orderBy("message_id").select(parse_csv_fields(col("payload")))
    assert [fields for (fields,) in parsed_df.collect()] == records


def test_publish_preserves_all_fields_of_records_with_valid_dates(spark, tmp_path):
    date = make_record()[0]
    valid_records = [
        [date],
        [date, "", " a ", 'q"', "b,c", "\\", ""],
        [date, *map(str, range(30_000))],
        [date],
    ]
    write_export(
        tmp_path / "in/a.csv",
        [*valid_records, ["2023-04-01", "x"], ["# comment"], [], [" "]],
        header=[date, "header"],
    )

    counts = csv_runs.publish_exports(
        spark, str(tmp_path / "in"), str(tmp_path / "raw")
    )

    published = collect_sorted_rows(
        topics.read_messages(spark, str(tmp_path / "raw")),
        "message_id",
        "topic",
        "payload",
    )
    assert counts == IngestCounts(received=8, rejected=4)
    assert sorted(json.loads(payload) for *_, payload in published) == sorted(
        valid_records
    )
    assert len({message_id for message_id, *_ in published}) == 4
    assert {topic for _, topic, _ in published} == {"raw"}


def test_restore_splits_long_exports_into_ordered_chunks_with_headers(spark, tmp_path):
    lines = [
        {"line_id": -n, "file_name": "a.csv", "line_no": n, "line_text": f"line {n}"}
        for n in (5, 1, 3, 2, 4, 6)
    ]
    csv_exports.restore_exports(
        make_df(spark, lines), str(tmp_path / "out"), piece_lines=4
    )
    header = ",".join(csv_exports.RECORD_COLUMNS)
    chunks = [
        path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))
    ]
    assert chunks == [
        [header, "line 2", "line 3"],
        [header, "line 4", "line 5", "line 6"],
    ]


def test_temperature_reports_include_header_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    source = tmp_path / "in/a.csv"
    target = str(tmp_path / "reports")
    write_export(
        source,
        [
            make_record(degrees="20.0"),
            make_record(degrees="24.9"),
            make_record(degrees="22"),
            make_record(degrees=""),
        ],
    )
    assert csv_runs.write_temperature_reports(
        spark, str(source), target
    ) == IngestCounts(received=4, rejected=1)
    header = "ts,vault_id,count,mean_s194,stddev_s194"
    assert read_report_lines(spark, target, "query1_day") == [
        header,
        f"{day_millis(1)},1000,3,22.0,2.0",
    ]

    write_export(source, [make_record(vault="1001")])
    csv_runs.write_temperature_reports(spark, str(source), target)
    assert read_report_lines(spark, target, "query1_3days") == [
        header,
        f"{day_millis(-1)},1001,1,31.0,NaN",
    ]
    assert (
        collect_sorted_rows(reports.open_report_table(spark, target).read(), "vault_id")
        == [(1001,)] * 3
    )
    assert (
        collect_sorted_rows(spark.read.csv(target, header=True), "vault_id")
        == [("1001",)] * 3
    )
    assert collect_sorted_rows(
        spark.read.csv(f"{target}/topic=query1_day", header=True), "vault_id"
    ) == [("1001",)]


def test_ranking_reports_leave_unused_ranks_empty(spark, tmp_path):
    source = tmp_path / "in/a.csv"
    target = str(tmp_path / "reports")
    write_export(
        source, [make_record(serial=serial, model="M", failure="1") for serial in "JI"]
    )
    csv_runs.write_ranking_reports(spark, str(source), target)
    header = "ts," + ",".join(f"vault_id{rank},failures{rank}" for rank in range(1, 11))
    assert read_report_lines(spark, target, "query2_day") == [
        header,
        f'{day_millis(1)},1000,"2 (M, I, M, J)"' + "," * 18,
    ]

    write_export(source, [make_record(), make_record(serial="")])
    assert csv_runs.write_ranking_reports(spark, str(source), target) == IngestCounts(
        received=2, rejected=1
    )
    assert reports.open_report_table(spark, target).read().isEmpty()
