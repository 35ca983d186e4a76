"""Event-time windows of several sizes, assigned in one pass."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from platterwatch.functions.days import DAY_MS, floor_to

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Key columns of a window: its size in days and its start in epoch milliseconds.
WINDOW_KEYS = ("window_days", "ts")


@dataclass(frozen=True)
class Windows:
    """End-exclusive windows of each size in ``days``, aligned to ``origin`` and extending before and after it.

    Windows are tumbling unless ``slide_days`` sets a slide interval. A timezone-naive origin is
    interpreted as UTC.
    """

    days: tuple[int, ...] = (1, 3, 23)
    origin: datetime = EPOCH
    slide_days: int | None = None

    def __post_init__(self) -> None:
        if not self.days or any(
            not isinstance(size, int) or size < 1 for size in self.days
        ):
            raise ValueError(
                f"window sizes must be positive whole days, got {self.days}"
            )
        if len(set(self.days)) < len(self.days):
            raise ValueError(f"window sizes must differ, got {self.days}")
        slide = self.slide_days
        if slide is not None and (slide < 1 or any(size % slide for size in self.days)):
            raise ValueError(
                f"a slide of {slide} days does not divide the window sizes {self.days}"
            )

    def __str__(self) -> str:
        slide = f", sliding by {self.slide_days}" if self.slide_days else ""
        return f"{sorted(self.days)} days from {self.origin_ms} ms{slide}"

    @property
    def origin_ms(self) -> int:
        """The origin in epoch milliseconds."""
        origin = self.origin if self.origin.tzinfo else self.origin.replace(tzinfo=UTC)
        return (origin - EPOCH) // timedelta(milliseconds=1)

    def require_whole_days(self) -> None:
        """Raise ``ValueError`` unless the windows are aligned to UTC midnight."""
        if self.origin_ms % DAY_MS:
            raise ValueError(
                f"windows over whole days must start at UTC midnight, not at {self.origin}"
            )

    def assign(self, df: DataFrame, time_ms: Column) -> DataFrame:
        """Explode each row into one row per window containing ``time_ms``, adding ``window_days`` and ``ts``."""
        window_structs = [
            struct(
                lit(size).alias("window_days"),
                lit((self.slide_days or size) * DAY_MS).cast("long").alias("step_ms"),
                lit(offset_days * DAY_MS).cast("long").alias("back_ms"),
            )
            for size in self.days
            for offset_days in range(0, size, self.slide_days or size)
        ]
        window_start = floor_to(time_ms, col("step_ms"), self.origin_ms) - col(
            "back_ms"
        )
        return (
            df.select("*", inline(array(*window_structs)))
            .withColumn("ts", window_start)
            .drop("step_ms", "back_ms")
        )


ALL_WINDOWS = Windows()
LONG_WINDOWS = Windows((3, 23))
THREE_DAYS = Windows((3,))
ONE_DAY = Windows((1,))
