"""Exact quantiles of integer measures, computed from histograms.

Durations in seconds have low cardinality. Counting each distinct value on the map side reduces a
group to one row per distinct value, regardless of its number of trips. Each histogram row
represents ``count`` occurrences of a value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return one row per group, with its ``count`` and a quantile column per ``name=percent``.

    A quantile is the value at rank ``ceil(count * percent / 100)`` in ascending order, so 0 gives
    the minimum and 50 the lower median.
    """
    return histogram_quantiles(
        df.groupBy(*keys, value).count(), keys, value, **percentiles
    )


def histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute :func:`exact_quantiles` from pre-aggregated value counts."""
    quantiles = [
        _value_at_percentile(percent, value).alias(name)
        for name, percent in percentiles.items()
    ]
    cumulative = _with_cumulative_counts(histogram, keys, value)
    return cumulative.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)


def with_median(
    histogram: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the group's lower median to each histogram row as ``output_col``."""
    median = _value_at_percentile(50, value).over(_full_group_window(keys, value))
    return (
        _with_cumulative_counts(histogram, keys, value)
        .withColumn(output_col, median)
        .drop("_place", "_size")
    )


def _ascending_window(keys: Sequence[str], value: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(value)


def _full_group_window(keys: Sequence[str], value: str) -> WindowSpec:
    return _ascending_window(keys, value).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return histogram.withColumns(
        {
            "_place": F.sum("count").over(_ascending_window(keys, value)),
            "_size": F.sum("count").over(_full_group_window(keys, value)),
        }
    )


def _value_at_percentile(percent: int, value: str) -> Column:
    return F.min(when(col("_place") * 100 >= col("_size") * percent, col(value)))
