"""Travel-time analytics: reliability, speeds, congestion episodes and delay curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, regr_intercept, regr_slope, when

from tollflow.functions.clock import LAST_MINUTE, hour_of_day
from tollflow.functions.geo import great_circle_km
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import (
    MAX_TRIP_SECONDS,
    SLOW_FACTOR,
    is_transit,
    all_not_null,
)
from tollflow.operators.joins import lookup_join
from tollflow.operators.quantiles import exact_quantiles, with_median
from tollflow.operators.rollup import MINUTE_KEY, merge_minutes
from tollflow.operators.series import route_steps
from tollflow.operators.steps import FIRST_MINUTE, INTENSITY_SPAN
from tollflow.operators.topology import Topology
from tollflow.operators.transits import timed_trips

_ROUTE_DAY_KEYS = [*ROUTE, "transit_date"]


def median_travel_times(minutes: DataFrame) -> DataFrame:
    """Return each route's ``usual_seconds``: the lower median of its known per-minute times."""
    timed_minutes = minutes.where(
        all_not_null(*ROUTE) & (col("min_travel_seconds") > 0)
    )
    return exact_quantiles(
        timed_minutes, ROUTE, "min_travel_seconds", usual_seconds=50
    ).drop("count")


def travel_time_reliability(log: DataFrame) -> DataFrame:
    """Compute exact travel-time quantiles by route and hour of day.

    ``buffer_index`` is the extra time needed to be on time for 95% of trips, as a fraction of the
    median.
    """
    trips = timed_trips(log.where(is_transit() & all_not_null(*ROUTE)))
    quantiles = exact_quantiles(
        trips.withColumn("hour_of_day", hour_of_day("transit_secs")),
        [*ROUTE, "hour_of_day"],
        "travel_seconds",
        fastest_seconds=0,
        median_seconds=50,
        p95_seconds=95,
    )
    buffer_index = (col("p95_seconds") - col("median_seconds")) / col("median_seconds")
    return quantiles.withColumnRenamed("count", "trips").withColumn(
        "buffer_index", buffer_index
    )


def approach_speeds(log: DataFrame, topology: Topology) -> DataFrame:
    """Compute each inbound segment's hourly straight-line speed from its median travel time."""
    distance_km = great_circle_km(
        *map(col, ["node_lat", "node_lon", "plaza_lat", "plaza_lon"])
    )
    approaches = (
        topology.segments()
        .where(col("direction") == "inbound")
        .groupBy("station", col("node_id").alias("origin"))
        .agg(min_by(distance_km, "node_rank").alias("distance_km"))
    )
    trips = timed_trips(log.where(is_transit() & all_not_null("station", "origin")))
    medians = exact_quantiles(
        lookup_join(trips, approaches, ["station", "origin"]).withColumn(
            "hour_of_day", hour_of_day("transit_secs")
        ),
        ["station", "origin", "transit_date", "hour_of_day", "distance_km"],
        "travel_seconds",
        median_seconds=50,
    )
    return medians.select(
        "station",
        "origin",
        "transit_date",
        "hour_of_day",
        col("count").alias("trips"),
        "median_seconds",
        "distance_km",
        (col("distance_km") * 3600 / col("median_seconds")).alias("speed_kmh"),
    )


def congestion_episodes(
    minutes: DataFrame, topology: Topology, min_minutes: int = 10
) -> DataFrame:
    """Find runs of consecutive minutes in which a route is slow relative to that day's median.

    Operates on the steps of the travel-time series, weighted by duration. A route shared by
    several plazas is processed only once.
    """
    routes = topology.routes()
    steps = (
        route_steps(minutes, routes)
        .fastest_seconds()
        .where(all_not_null("value"))
        .withColumn("count", col("last_minute") - col("first_minute") + 1)
    )
    slow_steps = with_median(steps, _ROUTE_DAY_KEYS, "value", "usual_seconds").where(
        col("value") > col("usual_seconds") * SLOW_FACTOR
    )
    # Gaps and islands: last_minute minus the cumulative slow minutes is constant within a run.
    cumulative_slow_minutes = F.sum("count").over(
        Window.partitionBy(*_ROUTE_DAY_KEYS).orderBy("first_minute")
    )
    episodes = (
        slow_steps.withColumn("run", col("last_minute") - cumulative_slow_minutes)
        .groupBy(*_ROUTE_DAY_KEYS, "run")
        .agg(
            F.min("first_minute").alias("start_minute"),
            F.max("last_minute").alias("end_minute"),
            F.max("value").alias("peak_seconds"),
            F.max("usual_seconds").alias("usual_seconds"),
        )
        .where(col("end_minute") - col("start_minute") + 1 >= min_minutes)
        .drop("run")
    )
    return episodes.join(routes, ROUTE).select("station", *episodes.columns)


def fit_delay_curves(minutes: DataFrame) -> DataFrame:
    """Fit a linear regression per route of per-minute minimum travel time on vehicles per hour."""
    minute = col("minute_of_day")
    valid_minutes = minutes.where(
        all_not_null(*MINUTE_KEY) & minute.between(FIRST_MINUTE, LAST_MINUTE)
    )
    trailing_window = (
        Window.partitionBy(*_ROUTE_DAY_KEYS)
        .orderBy(minute)
        .rangeBetween(1 - INTENSITY_SPAN, 0)
    )
    intensity = col("intensity")
    seconds = col("min_travel_seconds")
    points = (
        merge_minutes(valid_minutes)
        .withColumn(
            "intensity", F.sum("vehicles").over(trailing_window) * 60.0 / INTENSITY_SPAN
        )
        .where(minute >= FIRST_MINUTE + INTENSITY_SPAN - 1)
        .where(seconds.between(1, MAX_TRIP_SECONDS))
    )
    has_variance = F.min(intensity) < F.max(intensity)
    return points.groupBy(*ROUTE).agg(
        count("*").alias("points"),
        when(has_variance, regr_intercept(seconds, intensity)).alias("base_seconds"),
        when(has_variance, regr_slope(seconds, intensity)).alias("slope"),
    )
