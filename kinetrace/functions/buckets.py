"""Fixed-width time buckets up to a horizon."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, least, lit


@dataclass(frozen=True)
class TimeBuckets:
    """Intervals of width ``seconds`` that cover the first ``horizon_minutes`` of a recording."""

    horizon_minutes: int = 10
    seconds: int = 10

    def __post_init__(self) -> None:
        if self.horizon_minutes < 1 or self.seconds < 1:
            raise ValueError("The horizon and the bucket width must be positive")

    @property
    def count(self) -> int:
        """Number of buckets within the horizon."""
        return math.ceil(self.horizon_minutes * 60 / self.seconds)

    @property
    def end_s(self) -> int:
        """End time of the last bucket, in seconds."""
        return self.count * self.seconds

    def number(self, time_col: str = "time_s") -> Column:
        """Return the bucket index of a finite time. Truncation is toward zero, so bucket 0 starts before 0 s.

        Earlier times are clamped to bucket -1, and times past the horizon to ``count``.
        """
        position = col(time_col) / self.seconds
        return least(greatest(position, lit(-1)), lit(self.count)).cast("int")

    def inside(self, bucket_col: str = "bucket_no") -> Column:
        """Return whether a bucket is within the horizon."""
        return col(bucket_col).between(0, self.count - 1)

    def minute(self, bucket_col: str = "bucket_no") -> Column:
        """Return the 1-based minute in which a bucket starts."""
        return expr(f"int({bucket_col} * {self.seconds} div 60 + 1)")


STUDY_BUCKETS = TimeBuckets()

# For jobs with no time limit: the horizon is longer than any recording.
UNBOUNDED_BUCKETS = TimeBuckets(horizon_minutes=10_000_000)


def is_finite_time(time_col: str = "time_s") -> Column:
    """Return a predicate for finite times that can be pushed down to Parquet scans."""
    column = col(time_col)
    return column.isNotNull() & (column > -math.inf) & (column < math.inf)
