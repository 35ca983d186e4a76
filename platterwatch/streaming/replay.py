"""Replay a recorded topic in arrival order."""

import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from platterwatch.sources.files import Folder


class Replay:
    """Publishes recorded messages to the file-based topic ``inbox``, one ``delivery`` partition at a time.

    A partition can span many files, so its size is not limited by what one task can write. Partitions are staged
    under ``path`` until they are published, so an interrupted replay can resume where it stopped.
    """

    def __init__(self, messages: DataFrame, delivery_id: Column, path: str) -> None:
        """Stage ``messages`` partitioned by the integer ``delivery_id``, unless an earlier run already did."""
        self._folder = Folder(messages.sparkSession, path)
        self.inbox = self._folder / "inbox"
        self._folder.make("inbox")
        if not self._folder.exists("waiting"):
            with self._folder.staging() as staging_dir:
                deliveries = messages.withColumn("delivery", delivery_id).hint(
                    "rebalance", "delivery"
                )
                deliveries.write.partitionBy("delivery").parquet(
                    self._folder / staging_dir
                )
                self._folder.move_if_absent(staging_dir, "waiting")

    def __iter__(self) -> Iterator[int]:
        """Timestamp and publish pending partitions in order, yielding each delivery ID once it is in the inbox."""
        for delivery_id in sorted(
            int(name.removeprefix("delivery="))
            for name in self._folder.names("waiting")
        ):
            self._folder.stamp_files(
                f"waiting/delivery={delivery_id}", time.time_ns() // 10**6
            )
            self._folder.move_if_absent(
                f"waiting/delivery={delivery_id}", f"inbox/delivery-{delivery_id}"
            )
            yield delivery_id
