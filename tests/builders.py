"""Test data builders. Day numbers are days of April 2023, and all timestamps are UTC."""

import csv
import itertools
import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platterwatch.schemas import ERROR_COUNTERS, HOURS, TEMPERATURE
from platterwatch.streaming.job import StreamSettings

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ARCHIVE_ARROW_SCHEMA = pa.schema(
    {
        "reading_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "event_time": _TIMESTAMP_TYPE,
        "serial_number": pa.string(),
        "model": pa.string(),
        "failure": pa.bool_(),
        "vault_id": pa.int64(),
        HOURS: pa.int32(),
        TEMPERATURE: pa.int32(),
        **dict.fromkeys(ERROR_COUNTERS.values(), pa.int64()),
    }
)
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "topic": pa.string(),
        "payload": pa.string(),
    }
)
CSV_LINE_ARROW_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)

_ids = itertools.count(1)


def day_timestamp(day: float, **offset: float) -> datetime:
    return datetime(2023, 4, 1, tzinfo=UTC) + timedelta(days=day - 1, **offset)


def day_millis(day: float) -> int:
    return round(day_timestamp(day).timestamp() * 1000)


def make_reading(
    when=1,
    serial="A",
    vault=1000,
    degrees=30,
    failure=False,
    model="M",
    hours=100,
    **columns,
) -> dict:
    """Build an archive row. ``when`` is a day number or a datetime; pass error counters by their short names."""
    event_time = day_timestamp(when) if isinstance(when, int | float) else when
    return {
        "reading_id": next(_ids),
        "received_at": event_time or day_timestamp(1),
        "event_time": event_time,
        "serial_number": serial,
        "model": model,
        "failure": failure,
        "vault_id": vault,
        HOURS: hours,
        TEMPERATURE: degrees,
        **dict.fromkeys(ERROR_COUNTERS.values(), 0),
        **{ERROR_COUNTERS.get(name, name): value for name, value in columns.items()},
    }


def failed(when=1, serial="A", vault=1000, **columns) -> dict:
    return make_reading(when, serial, vault, failure=True, **columns)


def make_record(
    date="2023-04-01T00:00:00.000000",
    serial="SN-1",
    model="Model A_1.0",
    failure="0",
    vault="1000",
    degrees="31.0",
):
    """Build the 26 string fields of a raw record."""
    return [
        date,
        serial,
        model,
        failure,
        vault,
        *[""] * 7,
        "12000.0",
        *[""] * 12,
        degrees,
    ]


def write_export(
    path: Path, records: list[list[str]], header: list[str] | None = None
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header or ["date", "serial_number"], *records])


def make_raw_payload(day: float = 1, **fields: str) -> str:
    return json.dumps(
        make_record(day_timestamp(day).strftime("%Y-%m-%dT%H:%M:%S.%f"), **fields)
    )


def cleaned_payload(
    day: float = 1, serial="A", vault=1000, degrees=30, failure=False, **extra
) -> str:
    fields = {
        "timestamp": day_millis(day),
        "serial_number": serial,
        "model": "M",
        "failure": failure,
        "vault_id": vault,
    }
    return json.dumps({**fields, TEMPERATURE: degrees, **extra})


def message(payload: str | None, topic: str | None = None, received: float = 1) -> dict:
    return {
        "message_id": next(_ids),
        "received_at": day_timestamp(received),
        "topic": topic,
        "payload": payload,
    }


def to_arrow_table(
    rows: list[dict] | pa.Table, schema: pa.Schema | None = None
) -> pa.Table:
    if isinstance(rows, pa.Table):
        return rows
    return pa.Table.from_pylist(
        rows,
        schema
        or next(
            s
            for s in (ARCHIVE_ARROW_SCHEMA, MESSAGE_ARROW_SCHEMA, CSV_LINE_ARROW_SCHEMA)
            if s.names[0] in rows[0]
        ),
    )


def make_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last and timestamps in UTC."""
    table = df.select(*columns or ["*"]).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


class StreamFixture:
    """A file source directory for streaming tests, with checkpoint and target paths for the job that reads it."""

    def __init__(self, root: Path) -> None:
        self._folder = root / "source"
        self._folder.mkdir()
        self._clock = itertools.count(int(time.time()) - 3600)
        self.source, self.checkpoint, self.target = (
            str(root / name) for name in ("source", "checkpoint", "target")
        )

    def settings(self, **options) -> StreamSettings:
        return StreamSettings(self.source, self.checkpoint, **options)

    def deliver(
        self, rows: list[dict] | pa.Table, age: timedelta = timedelta(0)
    ) -> None:
        mtime = next(self._clock) - int(age.total_seconds())
        staging_path = self._folder / f".{mtime}"
        pq.write_table(to_arrow_table(rows), staging_path)
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self._folder / f"{mtime}.parquet")

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.checkpoint).rglob("commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
