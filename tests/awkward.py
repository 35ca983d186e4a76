"""Small synthetic test tables with far more edge cases than any real feed.

One placeholder serial number accounts for a third of the readings and changes vaults within minutes, one row
has hundreds of duplicates, numeric fields include boundary values, and many messages are deliberately malformed.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import (
    day_timestamp,
    cleaned_payload,
    message,
    make_reading,
    make_record,
)

VAULTS = [
    1000,
    1001,
    1007,
    1007,
    1020,
    1021,
    999,
    63,
    64,
    -1,
    -65,
    2**40,
    *range(2000, 2012),
]
MODELS = ["M1", "M1", "M2", "m1", "", "M, bay 2", "Ｍ1", "\U0001f4be"]
EDGE_CASE_FIELDS = {
    "date": [
        "2023-02-30T00:00:00.000000",
        "2023-04-01T24:00:00.000000",
        "2023-4-01T00:00:00.000000",
        "",
    ],
    "serial": ["sn-1", "", "SN 1", "ＸN"],
    "model": ['3.5"', "A, bay 2", "", "back\\slash"],
    "failure": ["", "2", " -1 ", "+0", "1.0", "true", "2147483648", "١"],
    "vault": ["", " 1001", "+01020", "1001.0", "-2147483648", "\t1001"],
    "degrees": [
        "",
        "-5.5",
        "31",
        " 41.99 ",
        "31.",
        ".5",
        "1e2",
        "NaN",
        "2147483647.9",
        "-0.5",
    ],
}


def write_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        "disk_readings": _generate_archive(rng),
        "raw_messages": _generate_raw_messages(rng),
        "clean_messages": _generate_clean_messages(rng),
        "csv_lines": _generate_csv_lines(rng),
        "result_messages": _generate_result_messages(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                builders.to_arrow_table(rows[part::2]),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    _write_published_results(builders.to_arrow_table(tables["result_messages"]), folder)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    schemas = {
        "disk_readings": builders.ARCHIVE_ARROW_SCHEMA,
        "csv_lines": builders.CSV_LINE_ARROW_SCHEMA,
    }
    for name in (*schemas, "raw_messages", "clean_messages", "result_messages"):
        pq.write_table(
            schemas.get(name, builders.MESSAGE_ARROW_SCHEMA).empty_table(),
            folder / f"{name}.parquet",
        )
    _write_published_results(builders.MESSAGE_ARROW_SCHEMA.empty_table(), folder)
    return str(folder)


def _write_published_results(messages: pa.Table, folder: Path) -> None:
    run_ids = pa.array([index % 3 for index in range(len(messages))], pa.int64())
    pq.write_table(
        messages.append_column("run_id", run_ids), folder / "published_results.parquet"
    )


def _random_timestamp(rng: random.Random, day: int) -> datetime:
    return day_timestamp(
        day,
        microseconds=rng.choice([0, 0, 0, 1, -1, 999, rng.randrange(86_400 * 10**6)]),
    )


def _generate_archive(rng: random.Random) -> list[dict]:
    rows = []
    for disk in range(90):
        serial = ["", " D1", "Ｄ", "\U0001f4bd"][disk] if disk < 4 else f"D{disk}"
        vault, model, initial_hours, base_temperature = (
            rng.choice(VAULTS),
            rng.choice(MODELS),
            rng.randrange(30_000),
            rng.randrange(25, 46),
        )
        error_counts = dict.fromkeys(("s5", "s187", "s188", "s197", "s198"), 0)
        day = rng.randrange(1, 6)
        while day < 40:
            error_counts[rng.choice(list(error_counts))] += rng.random() < 0.08
            vault = rng.choice(VAULTS) if rng.random() < 0.004 else vault
            temperature = (
                base_temperature
                + round(9 * math.sin(day / (2 + vault % 3)))
                + rng.randrange(2)
            )
            temperature = (
                rng.choice([-5, 255, 2**31 - 1, -(2**30)])
                if rng.random() < 0.004
                else temperature
            )
            power_on_hours = (
                rng.choice([0, -3]) if rng.random() < 0.01 else initial_hours + 24 * day
            )
            for _ in range(rng.choice([1] * 12 + [2])):
                event_time = _random_timestamp(rng, day)
                has_failed = rng.random() < 0.06
                rows.append(
                    make_reading(
                        event_time,
                        serial,
                        vault,
                        temperature,
                        has_failed,
                        model,
                        power_on_hours,
                        **error_counts,
                    )
                )
            day += rng.choice([1] * 40 + [2, 3, 4, 8, 9])
    for _ in range(len(rows) // 2):
        event_time = day_timestamp(rng.randrange(1, 30), minutes=rng.randrange(150))
        vault, temperature = rng.choice(VAULTS[2:11]), rng.randrange(25, 47)
        rows.append(
            make_reading(
                event_time, "UNKNOWN", vault, temperature, rng.random() < 0.01, "M2"
            )
        )
    rows += [builders.failed(9, f"F{vault}", vault) for vault in VAULTS]
    rows += [
        builders.failed(datetime(2000, 1, 1, tzinfo=UTC), f"D{disk}") for disk in (5, 6)
    ]
    for row in rows:
        row["received_at"] = max(row["event_time"], day_timestamp(1)).replace(
            minute=0, second=0, microsecond=0
        )
        row["received_at"] += timedelta(
            hours=rng.choice([1] * 9 + [-3, 24, 30, 100, 700])
        )
        for column in builders.ARCHIVE_ARROW_SCHEMA.names[2:]:
            row[column] = None if rng.random() < 0.02 else row[column]
    stuck_sensor_rows = [
        make_reading(day, "STUCK", 999) for day in (*range(1, 15), 19)
    ] + [make_reading(8.5, "STUCK", 999, degrees=31)]
    return (
        rows
        + rng.sample(rows, 150)
        + stuck_sensor_rows
        + [builders.failed(12, "D7", 1001, degrees=50)] * 400
    )


def _record(rng: random.Random) -> list[str]:
    fields = {
        "date": _random_timestamp(rng, rng.randrange(1, 8)).strftime(
            "%Y-%m-%dT%H:%M:%S.%f"
        ),
        "serial": f"S{rng.randrange(12)}",
        "model": rng.choice(["M", "M", "M 2.x "]),
        "failure": rng.choice("0001"),
        "vault": str(rng.choice([1000, 1000, 1020, rng.randrange(995, 1030)])),
        "degrees": rng.choice(["30.0", "30.0", f"{rng.randrange(20, 60)}.0"]),
    }
    for name in rng.sample(list(EDGE_CASE_FIELDS), rng.choice([0, 0, 0, 1, 2])):
        fields[name] = rng.choice(EDGE_CASE_FIELDS[name])
    attribute_values = ["", "7", "-0.25", "9999999999.0", " 1", "x", '"', ","]
    extra_fields = [
        rng.choice(attribute_values) for _ in range(rng.choice([0, 4, 4, 300]))
    ]
    return (make_record(**fields) + extra_fields)[: rng.choice([None] * 15 + [1, 25])]


def _generate_raw_messages(rng: random.Random) -> list[dict]:
    payloads = [
        None,
        "",
        "[]",
        "null",
        '{"a": 1}',
        "restarted",
        json.dumps([make_record()]),
        json.dumps(make_record())[:-1],
    ]
    payloads += [
        json.dumps([*make_record(), non_string])
        for non_string in (None, 1, True, ["x"])
    ]
    payloads += [
        json.dumps(make_record()) + " x",
        json.dumps(make_record()).replace('"', "'"),
    ]
    payloads += [
        json.dumps(make_record(serial=serial, failure="1"))
        for serial in ("S1\n", "S1\r", "S1\n\n")
    ]
    payloads += [json.dumps(make_record("1969-12-31T23:59:59.999500", failure="1"))]
    json_options = [
        {},
        {"separators": (",", ":")},
        {"indent": 1},
        {"ensure_ascii": False},
    ]
    payloads += [
        json.dumps(_record(rng), **rng.choice(json_options)) for _ in range(700)
    ]
    return [
        message(payload, received=rng.randrange(1, 9))
        for payload in payloads + [builders.make_raw_payload(2)] * 300
    ]


def _generate_clean_messages(rng: random.Random) -> list[dict]:
    payloads = [
        None,
        "",
        "null",
        "{}",
        f"[{cleaned_payload()}]",
        cleaned_payload()[:-1],
        cleaned_payload() * 2,
    ]
    type_mismatches = [
        {"serial": 5},
        {"serial": None},
        {"vault": "1000"},
        {"vault": 2**31},
        {"degrees": 30.0},
        {"failure": 1},
    ]
    payloads += [cleaned_payload(**fields) for fields in type_mismatches]
    payloads += [
        cleaned_payload(-20_000, failure=True),
        cleaned_payload(serial='lower, "quoted"\n', failure=True),
    ]
    messages = [message(payload) for payload in payloads]
    for _ in range(600):
        day = rng.randrange(1, 6)
        vault = rng.choice([1000, 1000, 1007, rng.randrange(995, 1030)])
        extra_fields = rng.choice(
            [{}, {}, {"model": "M2"}, {"meta": {"vault_id": None}}]
        )
        serial = f"S{rng.randrange(12)}"
        temperature = rng.choice([30, 30, 70])
        payload = cleaned_payload(
            day, serial, vault, temperature, rng.random() < 0.2, **extra_fields
        )
        messages.append(message(payload, received=day + rng.choice([0.5] * 5 + [1, 2])))
    return messages + [message(cleaned_payload(2), received=2) for _ in range(300)]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        return buffer.getvalue()

    rows = []
    for file_name in ("a.csv", "_b c/é.csv"):
        edge_case_lines = [
            format_csv_line(make_record(failure="1")),
            "",
            "# interrupted",
            ";".join(make_record()),
            format_csv_line([*make_record(), *[""] * 25_000]),
        ]
        for line_no, line_text in enumerate(
            edge_case_lines + [format_csv_line(_record(rng)) for _ in range(300)],
            start=1,
        ):
            rows.append(
                {
                    "line_id": len(rows),
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": line_text,
                }
            )
    return rows


def _generate_result_messages(rng: random.Random) -> list[dict]:
    edge_case_strings = [
        "M",
        " padded ",
        'say "hi"',
        "a, b",
        "back\\slash",
        "line\nbreak",
        "é\U0001f4be",
        "",
        "]]",
    ]

    def make_ranking_payload(num_entries: int) -> str:
        disk_lists = [
            [
                [rng.choice(edge_case_strings), rng.choice(edge_case_strings)]
                for _ in range(rng.randrange(4))
            ]
            for _ in range(num_entries)
        ]
        return json.dumps(
            [
                rng.randrange(4),
                [[rng.randrange(9), rng.randrange(9), disks] for disks in disk_lists],
            ]
        )

    payloads = [
        None,
        "",
        "[",
        "[1, 2, 3, 4.5]",
        "[1.0, 2, 3, 4.5, 1]",
        '["1", 2, 3, 4, 5]',
        "[1, 2, 3, NaN, 1]",
    ]
    payloads += [
        '[1, 2, 3, 4, "NaN"]',
        "[1, 2, 3, 4, null]",
        "[1, 2, 3, 4, 5, 6]",
        "[1, 2, 3, 4, 5] x",
    ]
    payloads += [
        "[-1, 2, 1, 4, NaN]",
        " [9007199254740993,2,3,\n1e-7,1.5E+3 ] ",
        "[1, 2, 3, 0.1, 0.30000000000000004]",
    ]
    payloads += ['[1, [[2, 3, [["M", 4]]]]]', '[1, [[2, 3, [["M"]]]]]']
    payloads += ["[1, [[2, 3]]]", '[1, [[2.0, 3, [["M", "S"]]]]]']
    payloads += [
        make_ranking_payload(num_entries)
        for num_entries in (0, 11, 10, *(rng.randrange(1, 11) for _ in range(25)))
    ]
    topics = [
        "query1_day",
        "query1 odd/name",
        "query2_day",
        "query2_3days",
        "query2",
        "Query2_day",
        " query1",
        "",
    ]
    return [
        message(payload, topic, rng.randrange(3))
        for topic in topics
        for payload in payloads
    ]
