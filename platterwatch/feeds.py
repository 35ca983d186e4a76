"""Supported input feeds, with the readers and validator for each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import cleaning
from platterwatch.operators.reading_messages import judge_cleaned
from platterwatch.sources import csv_exports, parquet, topics


@dataclass(frozen=True)
class Feed:
    """A source's batch reader (``read``), streaming reader with a batch limit (``stream``) and validator (``judge``)."""

    read: Callable[[SparkSession, str], DataFrame]
    stream: Callable[[SparkSession, str, int | None], DataFrame]
    judge: Callable[[DataFrame], DataFrame]


FEEDS = {
    "raw": Feed(topics.read_messages, topics.stream_messages, cleaning.judge_raw),
    "cleaned": Feed(topics.read_messages, topics.stream_messages, judge_cleaned),
    "csv": Feed(csv_exports.read_records, csv_exports.stream_records, cleaning.judge),
    "archive": Feed(parquet.read_archive, parquet.stream_archive, cleaning.judge_typed),
}


def get_feed(name: str) -> Feed:
    """Look up a feed: ``raw`` or ``cleaned`` (topics), ``csv`` (export directory) or ``archive`` (typed readings)."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of {list(FEEDS)}")
    return FEEDS[name]
