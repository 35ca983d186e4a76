"""Merge-on-read upserts whose cost scales with the changes rather than the table size.

A few late or corrected readings affect keys across the whole table, so a load would rewrite most of it under
any partitioning scheme. Instead, each load is appended and merged by key with earlier loads at read time.
A partition is compacted only after it has accumulated many loads.
"""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.sources.versioned import Combine, VersionedTable


class KeyedTable:
    """A table with one row per key. ``combine`` merges rows that share a key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Combine,
        partition_by: str | None = None,
        max_loads: int = 32,
        live: bool = False,
    ) -> None:
        self.stored = VersionedTable(spark, path, partition_by, live=live)
        self._combine = combine
        self._max_loads = max_loads

    def upsert(
        self,
        changes_df: DataFrame,
        batch_key: str | None = None,
        remember: bool = False,
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key. A retry with the same ``batch_key`` is skipped."""
        self.stored.append(changes_df, batch_key, remember)
        self.compact(self._max_loads)

    def compact(self, max_loads: int = 1) -> None:
        """Rewrite partitions with more than ``max_loads`` loads so that their files contain one row per key."""
        if partitions_to_compact := self._holding_more_than(max_loads):
            self.stored.replace_partitions(
                self._combine(self.stored.read(partitions_to_compact)),
                partitions_to_compact,
            )

    def read(self) -> DataFrame:
        """Return the current row for each key. Partitions with a single load are read without a shuffle."""
        partitions_to_merge = self._holding_more_than(1)
        single_load_df = self.stored.read(
            self.stored.locations().keys() - partitions_to_merge
        )
        return (
            single_load_df.unionByName(
                self._combine(self.stored.read(partitions_to_merge))
            )
            if partitions_to_merge
            else single_load_df
        )

    def _holding_more_than(self, max_loads: int) -> set[str]:
        return {
            partition
            for partition, folders in self.stored.locations().items()
            if len(folders) > max_loads
        }
