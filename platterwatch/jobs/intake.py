"""Ingestion metrics that count a batch job's rejected records without an extra scan."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation

from platterwatch.operators import cleaning

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestCounts:
    """The number of records a job received, and how many of those it rejected."""

    received: int
    rejected: int


class IngestTracker:
    """Expose the ``valid`` rows of a validated DataFrame, and its ``counts()`` once an action has consumed them."""

    def __init__(self, validated_df: DataFrame) -> None:
        self._judged = validated_df
        self._observation = Observation()
        self.valid = cleaning.drop_and_count_invalid(validated_df, self._observation)

    def counts(self) -> IngestCounts:
        """Log and return the counts. Blocks until an action has consumed ``valid``."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            # Adaptive query execution (AQE) prunes empty stages along with their observations.
            metrics = (
                self._judged.agg(*cleaning.ingest_count_aggregates()).first().asDict()
            )
        counts = IngestCounts(**metrics)
        log.info("dropped %d of %d records", counts.rejected, counts.received)
        return counts
