"""Scan one day of a table in time order. Rows are returned unchanged, including duplicates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    left,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from tollflow.functions.days import build_date_filter
from tollflow.operators.joins import lookup_join
from tollflow.operators.running import with_preceding_aggregates
from tollflow.session import materialize


def scan_raw_day(raw_df: DataFrame, day: date) -> DataFrame:
    """Return the raw rows for ``day``, sorted by the ``transit_time`` string, with a ``time_rank``."""
    hour_and_minute = left("transit_time", lit(5))
    return _rank_by_time(
        raw_df.where(build_date_filter([day])), "transit_time", hour_and_minute
    )


def scan_minute_day(minute_df: DataFrame, day: date) -> DataFrame:
    """Return the minute rows for ``day``, sorted by ``minute_of_day``, with a ``time_rank``."""
    time_bucket = shiftright("minute_of_day", 16)
    return _rank_by_time(
        minute_df.where(build_date_filter([day])), "minute_of_day", time_bucket
    )


def _rank_by_time(df: DataFrame, time_col: str, time_bucket: Column) -> DataFrame:
    """Rank by ``time_col`` (nulls first, ties share a rank) without a single-partition window.

    Ranks are computed from the row counts per distinct time, which ``time_bucket`` splits into
    consecutive ranges, and then joined back. The input partition ID is the last sort key, so the
    sort is spread across tasks even when most rows share one time value.
    """
    join_key = struct(time_col).alias("_moment")
    counts = df.groupBy("transit_date", time_col).count()
    ranks = with_preceding_aggregates(
        counts, ["transit_date"], time_col, [time_bucket], earlier=(F.sum, "count")
    )
    ranks = ranks.select(join_key, (coalesce("earlier", lit(0)) + 1).alias("time_rank"))
    keyed_df = df.select("*", join_key, spark_partition_id().alias("_split"))
    return (
        lookup_join(keyed_df, materialize(ranks), ["_moment"])
        .orderBy("time_rank", "_split")
        .select("time_rank", *df.columns)
    )
