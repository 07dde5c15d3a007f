"""Data quality checks on the stored tables that identify the days to reload."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
)

from tollflow.functions.clock import HOURS_PER_DAY, wall_seconds_to_timestamp, floor_div
from tollflow.functions.days import is_weekend
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import all_not_null, total
from tollflow.operators.joins import lookup_join
from tollflow.operators.quantiles import exact_quantiles
from tollflow.operators.rollup import is_valid_minute
from tollflow.operators.running import with_preceding_aggregates
from tollflow.operators.topology import Topology
from tollflow.operators.transits import assign_minute_buckets
from tollflow.schemas import MINUTE
from tollflow.session import materialize

# A loaded date with no other date within this many days is attributed to a clock reset.
_OUTLIER_GAP_DAYS = 366
_SUSPECT_FINDINGS = ("missing", "repeated")


def reconcile_tables(raw: DataFrame, minutes: DataFrame) -> DataFrame:
    """Compare vehicle counts per route and day to find loads written to only one of the tables."""
    keys = ["transit_date", *ROUTE]
    vehicle_count = all_not_null("message_no").cast("long")
    raw_counts = assign_minute_buckets(raw.where(all_not_null(*ROUTE))).select(
        *keys, vehicle_count.alias("in_raw")
    )
    minute_counts = minutes.where(is_valid_minute()).select(
        *keys, coalesce("vehicles", lit(0)).alias("in_minutes")
    )
    status = (
        when(count("in_minutes") == 0, "raw_only")
        .when(count("in_raw") == 0, "minutes_only")
        .when(F.sum("in_raw") == F.sum("in_minutes"), "equal")
        .otherwise("differs")
    )
    return (
        raw_counts.unionByName(minute_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            total("in_raw").alias("raw_vehicles"),
            total("in_minutes").alias("minute_vehicles"),
            status.alias("status"),
        )
    )


def find_suspect_loads(
    minutes: DataFrame, topology: Topology, min_rows: int = 10
) -> DataFrame:
    """Find whole-hour intervals in which a plaza's minute rows are missing or loaded incorrectly.

    An hour is ``missing`` if it is empty although that time of day usually has ``min_rows`` rows,
    on both weekdays and weekends; a gap may be of any length. It is ``repeated`` if it has that
    many distinct rows and most have an exact duplicate. Hours with too little data to classify do
    not end an interval. A date more than a year from all others is a ``stray_date``.
    """
    route_hours = materialize(_aggregate_route_hours(minutes.where(is_valid_minute())))
    is_outlier = col("day").isin(_find_outlier_days(route_hours))
    start_day, end_hour = (
        route_hours.where(~is_outlier).agg(F.min("day"), F.max("hour") + 1).first()
    )
    sums = [total(name).alias(name) for name in ("distinct_rows", "copied")]
    listed_route_hours = lookup_join(route_hours, topology.routes(), ROUTE)
    station_hours = materialize(
        listed_route_hours.groupBy("station", "day", "hour").agg(*sums)
    )
    outliers = (
        station_hours.where(is_outlier)
        .groupBy(
            "station", lit("stray_date").alias("finding"), col("day").alias("span")
        )
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            count("*").alias("hours"),
        )
    )
    valid_hours = station_hours.where(~is_outlier)
    gaps = _find_gaps(
        valid_hours, (start_day or 0) * HOURS_PER_DAY, end_hour or 0, min_rows
    )
    intervals = _merge_intervals(
        materialize(_classify_loaded_hours(valid_hours, min_rows).unionByName(gaps))
    )
    return intervals.unionByName(outliers).select(
        "station",
        "finding",
        wall_seconds_to_timestamp(col("first") * 3600).alias("starts_at"),
        wall_seconds_to_timestamp((col("last") + 1) * 3600).alias("ends_at"),
        col("hours").alias("suspect_hours"),
    )


def _aggregate_route_hours(minutes: DataFrame) -> DataFrame:
    """Count distinct and duplicated rows per route, epoch ``day`` and epoch ``hour``."""
    epoch_day = unix_date("transit_date").cast("long")
    epoch_hour = epoch_day * HOURS_PER_DAY + floor_div(col("minute_of_day"), 60)
    return (
        minutes.groupBy(*MINUTE.names)
        .count()
        .groupBy(*ROUTE, epoch_day.alias("day"), epoch_hour.alias("hour"))
        .agg(
            count("*").alias("distinct_rows"),
            count_if(col("count") > 1).alias("copied"),
        )
    )


def _find_outlier_days(route_hours: DataFrame) -> list[int]:
    """Return isolated days, excluding the busiest day overall. Collects only one row per day."""
    row_counts = dict(route_hours.groupBy("day").sum("distinct_rows").collect())
    days = [-math.inf, *sorted(row_counts), math.inf]
    busiest_day = max(row_counts, key=lambda day: (row_counts[day], day), default=None)
    return [
        day
        for prev_day, day, next_day in zip(days, days[1:], days[2:])
        if min(day - prev_day, next_day - day) > _OUTLIER_GAP_DAYS
        and day != busiest_day
    ]


def _classify_loaded_hours(station_hours: DataFrame, min_rows: int) -> DataFrame:
    distinct_rows = col("distinct_rows")
    finding = when(col("copied") * 2 <= distinct_rows, "sound").when(
        distinct_rows >= min_rows, "repeated"
    )
    classified = station_hours.withColumn("finding", finding).where(
        all_not_null("finding")
    )
    return classified.selectExpr(
        "station", "finding", "hour AS first", "hour AS last", "1L AS hours"
    )


def _find_gaps(
    station_hours: DataFrame, start_hour: int, end_hour: int, min_rows: int
) -> DataFrame:
    """Find normally busy hours missing between loaded hours, without enumerating every hour."""
    time_of_day = pmod("hour", lit(HOURS_PER_DAY))
    is_weekend_day = is_weekend(date_from_unix_date(col("day").cast("int")))
    with_calendar = station_hours.withColumns(
        {"time": time_of_day, "weekend": is_weekend_day}
    )
    busy_hours = (
        exact_quantiles(
            with_calendar, ["station", "time", "weekend"], "distinct_rows", usual=50
        )
        .groupBy("station", "time")
        .agg(F.min("usual").alias("usual"))
        .where(col("usual") >= min_rows)
    )
    stations = station_hours.select("station").distinct()
    sentinels = stations.withColumn("hour", explode(lit([start_hour - 1, end_hour])))
    boundaries = station_hours.select("station", "hour").unionByName(sentinels)
    prev_hour = col("before")
    next_hour = col("hour")
    busy_hour = col("time")
    gaps = with_preceding_aggregates(
        boundaries,
        ["station"],
        "hour",
        [_time_bucket(next_hour)],
        before=(F.max, "hour"),
    )
    first_missing = prev_hour + 1 + pmod(busy_hour - prev_hour - 1, lit(HOURS_PER_DAY))
    last_missing = next_hour - 1 - pmod(next_hour - 1 - busy_hour, lit(HOURS_PER_DAY))
    return (
        gaps.join(busy_hours, "station")
        .where(first_missing < next_hour)
        .groupBy("station", lit("missing").alias("finding"), "hour")
        .agg(
            F.min(first_missing).alias("first"),
            F.max(last_missing).alias("last"),
            F.sum(floor_div(last_missing - first_missing, HOURS_PER_DAY) + 1).alias(
                "hours"
            ),
        )
        .drop("hour")
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals with the same finding unless a different finding separates them."""
    finding = col("finding")
    start_hour = col("first")
    with_breaks = intervals.withColumns(
        {label: when(finding != label, start_hour) for label in _SUSPECT_FINDINGS}
    )
    last_break_aggs = {label: (F.max, label) for label in _SUSPECT_FINDINGS}
    group_id = coalesce(
        *[when(finding == label, col(label)) for label in _SUSPECT_FINDINGS]
    )
    return (
        with_preceding_aggregates(
            with_breaks,
            ["station"],
            "first",
            [_time_bucket(start_hour)],
            **last_break_aggs
        )
        .where(finding.isin(*_SUSPECT_FINDINGS))
        .groupBy("station", "finding", group_id.alias("span"))
        .agg(
            F.min(start_hour).alias("first"),
            F.max("last").alias("last"),
            F.sum("hours").alias("hours"),
        )
    )


def _time_bucket(hour: Column) -> Column:
    """Bucket hours into blocks of about six weeks, so that no task scans a plaza's full history."""
    return shiftright(hour, 10)
