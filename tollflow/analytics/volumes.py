"""Traffic volumes by time of day, by weekday and week over week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from tollflow.functions.clock import (
    HOURS_PER_DAY,
    LAST_MINUTE,
    wall_seconds_to_timestamp,
    to_wall_seconds,
    floor_div,
)
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import (
    MAX_TRIP_SECONDS,
    is_eligible,
    all_not_null,
    total,
)
from tollflow.operators.joins import lookup_join
from tollflow.operators.rollup import is_valid_minute
from tollflow.operators.topology import Topology
from tollflow.operators.transits import timed_trips

PEAK_MINUTES = 60
PROFILE_MINUTES = 15
SAMPLE_INTERVAL_SECONDS = 300


def filter_minutes_with_traffic(minutes: DataFrame) -> DataFrame:
    """Return the valid minute rows with at least one vehicle."""
    return minutes.where(is_valid_minute() & (col("vehicles") > 0))


def hourly_counts(minutes: DataFrame) -> DataFrame:
    """Return one row per route and loaded day, with 24 ``hourly`` sums and ``day_vehicles``."""
    hour_col = col("hour_of_day")
    hourly_sums = [
        total(when(hour_col == hour, col("vehicles"))) for hour in range(HOURS_PER_DAY)
    ]
    return (
        filter_minutes_with_traffic(minutes)
        .withColumn("hour_of_day", floor_div(col("minute_of_day"), 60))
        .groupBy(*ROUTE, "transit_date")
        .agg(
            array(*hourly_sums).alias("hourly"), F.sum("vehicles").alias("day_vehicles")
        )
    )


def plaza_peak_hour(minutes: DataFrame, topology: Topology) -> DataFrame:
    """Find the busiest 60-minute window per plaza and day, breaking ties by earliest start.

    The earliest peak window starts at midnight or ends in a minute with traffic, so rolling sums
    over the minutes with traffic find it without a dense minute grid.
    """
    station_day_keys = ["station", "transit_date"]
    minute_totals = (
        lookup_join(filter_minutes_with_traffic(minutes), topology.routes(), ROUTE)
        .groupBy(*station_day_keys, "minute_of_day")
        .agg(F.sum("vehicles").alias("vehicles"))
    )
    trailing_window = (
        Window.partitionBy(*station_day_keys)
        .orderBy("minute_of_day")
        .rangeBetween(1 - PEAK_MINUTES, 0)
    )
    start_minute = greatest(col("minute_of_day") - (PEAK_MINUTES - 1), lit(0))
    return (
        minute_totals.withColumn("in_span", F.sum("vehicles").over(trailing_window))
        .groupBy(*station_day_keys)
        .agg(
            max_by(start_minute, struct("in_span", -start_minute)).alias(
                "start_minute"
            ),
            F.max("in_span").alias("peak_vehicles"),
            F.sum("vehicles").alias("day_vehicles"),
        )
        .withColumn("peak_share", col("peak_vehicles") / col("day_vehicles"))
    )


def week_over_week_change(minutes: DataFrame) -> DataFrame:
    """Compare each route's hourly volume with the mean of the loaded days 7 and 14 days earlier."""
    route_window = Window.partitionBy(*ROUTE).orderBy("day_no")
    lag_columns = {
        f"back_{days}": first("hourly").over(route_window.rangeBetween(-days, -days))
        for days in (7, 14)
    }
    baseline_days = sum(all_not_null(name).cast("int") for name in lag_columns)
    baseline_sum = sum(
        coalesce(get(name, "hour_of_day"), lit(0)) for name in lag_columns
    )
    baseline = baseline_sum / baseline_days
    return (
        hourly_counts(minutes)
        .withColumn("day_no", unix_date("transit_date"))
        .withColumns(lag_columns)
        .where(baseline_days > 0)
        .select("*", posexplode("hourly").alias("hour_of_day", "vehicles"))
        .select(
            *ROUTE,
            "transit_date",
            "hour_of_day",
            "vehicles",
            baseline_days.alias("baseline_days"),
            baseline.alias("baseline"),
            try_divide(col("vehicles") - baseline, baseline).alias("relative_change"),
        )
    )


def typical_weekday_profile(minutes: DataFrame) -> DataFrame:
    """Compute the mean, min and max vehicles per hour by route, weekday and 15-minute bucket.

    Days with no rows for a route were not loaded, so they are excluded instead of counted as zero.
    """
    route_weekday_keys = [*ROUTE, "weekday_no"]
    minute = col("minute_of_day")
    bucket_rates = (
        filter_minutes_with_traffic(minutes)
        .groupBy(
            *ROUTE,
            "transit_date",
            (minute - minute % PROFILE_MINUTES).alias("start_minute"),
        )
        .agg((F.sum("vehicles") * (60 // PROFILE_MINUTES)).alias("per_hour"))
    )
    daily_profiles = bucket_rates.groupBy(*ROUTE, "transit_date").agg(
        map_from_entries(collect_list(struct("start_minute", "per_hour"))).alias(
            "quarters"
        )
    )
    bucket_starts = sequence(lit(0), lit(LAST_MINUTE), lit(PROFILE_MINUTES))
    per_hour = coalesce(try_element_at("quarters", "start_minute"), lit(0))
    return (
        daily_profiles.withColumn("weekday_no", weekday("transit_date") + 1)
        .withColumn("start_minute", explode(bucket_starts))
        .withColumn("per_hour", per_hour)
        .groupBy(*route_weekday_keys, "start_minute")
        .agg(
            count("*").alias("loaded_days"),
            avg("per_hour").alias("mean_per_hour"),
            F.min("per_hour").alias("min_per_hour"),
            F.max("per_hour").alias("max_per_hour"),
        )
    )


def count_vehicles_in_transit(log: DataFrame) -> DataFrame:
    """Count the timed trips in progress towards each station, sampled every five minutes.

    A trip spans at most 48 sample points, so exploding and counting them avoids a range join.
    """
    exit_at = to_wall_seconds("transit_date", "transit_secs")
    entry_at = exit_at - col("travel_seconds")
    first_sample = floor_div(entry_at - 1, SAMPLE_INTERVAL_SECONDS) + 1
    last_sample = floor_div(exit_at - 1, SAMPLE_INTERVAL_SECONDS)
    return (
        timed_trips(log.where(is_eligible(None)), MAX_TRIP_SECONDS)
        .select(
            "station",
            explode(
                when(first_sample <= last_sample, sequence(first_sample, last_sample))
            ).alias("mark"),
        )
        .groupBy("station", "mark")
        .agg(count("*").alias("vehicles"))
        .select(
            "station",
            wall_seconds_to_timestamp(col("mark") * SAMPLE_INTERVAL_SECONDS).alias(
                "mark_at"
            ),
            "vehicles",
        )
    )
