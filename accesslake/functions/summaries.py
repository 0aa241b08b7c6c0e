"""Mergeable partial aggregates for rolling up short periods into longer ones."""

from typing import Protocol

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)


class Summary(Protocol):
    """Interface for a set of mergeable partial aggregate columns."""

    def of_rows(self) -> list[Column]:
        """Return expressions that compute partial aggregates for a group of log rows."""

    def merged(self, window_spec: WindowSpec | None = None) -> list[Column]:
        """Return expressions that merge partial aggregates over a group or window frame."""


def _over(aggregate: Column, window_spec: WindowSpec | None) -> Column:
    return aggregate if window_spec is None else aggregate.over(window_spec)


class Sums:
    """Named additive aggregates, such as counts and sums."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = aggregates

    def of_rows(self) -> list[Column]:
        return [aggregate.alias(name) for name, aggregate in self._aggregates.items()]

    def merged(self, window_spec: WindowSpec | None = None) -> list[Column]:
        return [
            _over(F.sum(name), window_spec).alias(name) for name in self._aggregates
        ]


class Moments:
    """Count, min, max, mean and sum of squared deviations of a non-null column."""

    def __init__(self, column: str) -> None:
        self._column = column

    def of_rows(self) -> list[Column]:
        return [
            F.count(self._column).alias("size"),
            F.min(self._column).alias("least"),
            F.max(self._column).alias("greatest"),
            avg(self._column).alias("mean"),
            (var_pop(self._column) * F.count(self._column)).alias("deviation"),
        ]

    def merged(self, window_spec: WindowSpec | None = None) -> list[Column]:
        count, mean = col("size"), col("mean")
        total_count = _over(F.sum(count), window_spec)
        overall_mean = _over(F.sum(count * mean), window_spec) / total_count
        # Between-group sum of squares: sum(count * (mean - overall_mean)^2). Spark centres
        # covariances incrementally, which avoids the catastrophic cancellation that subtracting
        # sums of squares causes when the variance is small relative to the mean.
        between_group_ss = _over(F.count(count), window_spec) * (
            _over(covar_pop(count * mean, mean), window_spec)
            - overall_mean * _over(covar_pop(count, mean), window_spec)
        )
        within_group_ss = _over(F.sum("deviation"), window_spec)
        return [
            total_count.alias("size"),
            _over(F.min("least"), window_spec).alias("least"),
            _over(F.max("greatest"), window_spec).alias("greatest"),
            overall_mean.alias("mean"),
            (within_group_ss + greatest(between_group_ss, lit(0.0))).alias("deviation"),
        ]

    @staticmethod
    def sample_stddev() -> Column:
        """Return a summary's sample standard deviation, or null if it has only one value."""
        return sqrt(try_divide(col("deviation"), col("size") - 1))


def statistics_of_moments() -> list[Column]:
    """Derive the `response_time_stats` columns from merged `Moments`."""
    return [
        col("least").alias("min_response_time"),
        col("greatest").alias("max_response_time"),
        col("mean").alias("avg_response_time"),
        Moments.sample_stddev().alias("stddev_response_time"),
    ]
