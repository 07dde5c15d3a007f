"""One-minute rollups of vehicle count and minimum travel time per route.

Counts and minimum positive times can be re-aggregated, so merging partial rollups gives the same
result as one rollup of all rows. Map-side aggregation, late loads and streaming all rely on this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, unix_date, when

from tollflow.functions.clock import (
    LAST_MINUTE,
    is_valid_time_string,
    minute_of_day,
    wall_seconds_to_date,
    to_wall_seconds,
)
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import (
    min_positive,
    all_not_null,
    total,
    travel_seconds,
)
from tollflow.operators.joins import aggregate_high_cardinality
from tollflow.operators.running import with_preceding_aggregates
from tollflow.operators.transits import assign_minute_buckets
from tollflow.session import materialize

BUCKET = ["transit_date", "minute_of_day"]
MINUTE_KEY = [*ROUTE, *BUCKET]

# Number of most recent non-empty buckets that a live load keeps open for late-arriving rows.
HOLD_BACK_BUCKETS = 5
# When a deadline is set, an exit time is an outlier if it exceeds the median of the last
# RECENT_ARRIVALS arrivals by more than DEVIATIONS_AHEAD median deviations plus SECONDS_AHEAD.
# Outlier detection needs at least MIN_ARRIVALS arrivals.
RECENT_ARRIVALS = 31
MIN_ARRIVALS = 3
DEVIATIONS_AHEAD = 6
SECONDS_AHEAD = 300


def is_valid_minute() -> Column:
    """Check that a minute row has a route, a date and an in-range ``minute_of_day``."""
    return all_not_null(*MINUTE_KEY) & col("minute_of_day").between(0, LAST_MINUTE)


def minute_measures() -> list[Column]:
    """Return the vehicle count and minimum travel time aggregates.

    Transits without a message number contribute to the travel time but not to the count.
    """
    return [
        count("message_no").alias("vehicles"),
        min_positive("travel_seconds").alias("min_travel_seconds"),
    ]


def roll_up(raw: DataFrame, *keys: str) -> DataFrame:
    """Aggregate raw transits by route, minute and any additional ``keys``.

    Rows without a route, a date or a valid time are dropped. Most groups have only a few transits,
    so batch input is counted and repartitioned by size first. Streaming input cannot be counted
    and is aggregated directly.
    """
    bucketed = assign_minute_buckets(raw.where(all_not_null(*ROUTE)))
    group_keys = [*keys, *MINUTE_KEY]
    if raw.isStreaming:
        return bucketed.groupBy(*group_keys).agg(*minute_measures())
    return aggregate_high_cardinality(bucketed, group_keys, *minute_measures())


def roll_up_log(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate log rows directly into minute rows, with any additional ``aggregates``.

    Rows with a null key are retained for the caller to handle.
    """
    bucketed = log.withColumns(
        {
            "minute_of_day": minute_of_day("transit_secs"),
            "travel_seconds": travel_seconds(),
        }
    )
    return bucketed.groupBy(*MINUTE_KEY).agg(*minute_measures(), *aggregates)


def merge_minutes(minutes: DataFrame) -> DataFrame:
    """Merge partial rollups into one row per route and minute, equivalent to a single rollup."""
    return minutes.groupBy(*MINUTE_KEY).agg(
        total("vehicles").alias("vehicles"),
        min_positive("min_travel_seconds").alias("min_travel_seconds"),
    )


def unbucketed_transits(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`roll_up` drops, with a ``reason`` column."""
    reason = (
        when(~all_not_null("transit_date"), "no_date")
        .when(~is_valid_time_string("transit_time").eqNullSafe(True), "no_exit_time")
        .when(~all_not_null(*ROUTE), "no_route")
    )
    return raw.withColumn("reason", reason).where(all_not_null("reason"))


def active_minutes(raw: DataFrame, hold_back: int = HOLD_BACK_BUCKETS) -> DataFrame:
    """Return each non-empty bucket with its count of newer buckets and whether it is held back.

    Each day is ranked independently. Only the daily bucket counts, one row per date, are summed in
    a single partition.
    """
    buckets = materialize(
        assign_minute_buckets(raw)
        .groupBy(*BUCKET)
        .agg(count("*").alias("transits"), lit(1).cast("long").alias("one"))
        .withColumn("backwards", -col("minute_of_day"))
    )
    newest_day_first = [-unix_date("transit_date")]
    ranked = with_preceding_aggregates(
        buckets, [], "backwards", newest_day_first, newer=(F.sum, "one")
    )
    num_newer = coalesce("newer", lit(0))
    return ranked.select(
        *BUCKET,
        "transits",
        num_newer.alias("newer_buckets"),
        (num_newer < hold_back).alias("held")
    )


def oldest_minute(raw: DataFrame) -> DataFrame:
    """Roll up the earliest bucket. Rows without a route also count when finding that bucket."""
    (earliest,) = assign_minute_buckets(raw).agg(F.min(bucket_start())).first()
    start = lit(earliest).cast("long")
    earliest_day_df = raw.where(col("transit_date") == wall_seconds_to_date(start))
    return roll_up(earliest_day_df).where(col("minute_of_day") == minute_of_day(start))


def split_newest(minutes: DataFrame, hold_back: int) -> tuple[DataFrame, DataFrame]:
    """Split minute rows into the older buckets and the ``hold_back`` most recent buckets."""
    starts = minutes.select(bucket_start().alias("start")).distinct()
    latest_starts = starts.orderBy(desc("start")).take(hold_back)
    is_held = bucket_start() >= latest_starts[-1].start if latest_starts else lit(False)
    return minutes.where(~is_held), minutes.where(is_held)


def bucket_start() -> Column:
    """Return the start of a minute row's bucket in wall-clock seconds."""
    return to_wall_seconds("transit_date", col("minute_of_day") * 60)
