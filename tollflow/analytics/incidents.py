"""Incident detection: periods when trips to a plaza are much slower than its volume explains.

Each plaza is aggregated into 15-minute slots with a vehicle count and a *delay*, the log ratio of
travel time to the route's median. Baselines use medians, so that historical incidents do not skew
them. Three sources of false positives are handled:

* Rush hours are covered by the time-of-day baseline, and delay due to extra traffic is discounted.
* Holidays are identified by their traffic profile and compared with weekends.
* Missing loads lower the counts without slowing any trip, and only slow trips raise an incident.

Baselines are aggregated and joined back, so no window partition exceeds one day of one plaza.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from tollflow.analytics.travel_times import median_travel_times
from tollflow.functions.days import is_weekend
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import total
from tollflow.operators.joins import lookup_join
from tollflow.operators.rollup import is_valid_minute
from tollflow.operators.topology import Topology
from tollflow.session import materialize

SLOT_MINUTES = 15

# A slot is anomalous if both its slowdown ratio and its score (in standard deviations) exceed these.
_SLOWDOWN_THRESHOLD = 1.25
_ANOMALY_SCORE_THRESHOLD = 3.0
# Minimum timed minutes per incident, so that a single vehicle that stopped is not flagged.
_MIN_READINGS = 3
# Minimum days with travel times for a slot to get its own baseline delay.
_MIN_DAYS = 3
# Converts a median absolute deviation to a standard deviation, for normally distributed noise.
_MAD_TO_STDDEV = 1.4826
_MIN_STDDEV = 0.02

_PLAZA_DAY_KEYS = ["station", "transit_date"]


def detect_incidents(
    minutes: DataFrame, topology: Topology, min_score: float = 6.0
) -> DataFrame:
    """Return each incident's interval, peak ``slowdown``, and actual and baseline traffic.

    ``score`` is the delay beyond what time of day and volume explain, in standard deviations.
    Anomalous slots merge into one incident if at most one slot, possibly empty, separates them.
    """
    slots = _with_anomaly_scores(
        _with_baselines(_with_day_type(_aggregate_plaza_slots(minutes, topology)))
    )
    is_anomalous = (col("excess") > math.log(_SLOWDOWN_THRESHOLD)) & (
        col("score") > _ANOMALY_SCORE_THRESHOLD
    )
    slot_window = Window.partitionBy(*_PLAZA_DAY_KEYS).orderBy("slot")
    continues_incident = col("slot") - lag("slot").over(slot_window) <= 2 * SLOT_MINUTES
    return (
        slots.where(is_anomalous)
        .withColumn("opens", when(continues_incident, 0).otherwise(1))
        .withColumn("incident", F.sum("opens").over(slot_window))
        .groupBy(*_PLAZA_DAY_KEYS, "day_kind", "incident")
        .agg(
            F.min("slot").alias("start_minute"),
            (F.max("slot") + (SLOT_MINUTES - 1)).alias("end_minute"),
            F.sum("readings").alias("readings"),
            exp(F.max("excess")).alias("slowdown"),
            F.sum("vehicles").alias("vehicles"),
            F.sum("normal_vehicles").alias("normal_vehicles"),
            sqrt(F.sum(col("score") ** 2)).alias("score"),
        )
        .where((col("readings") >= _MIN_READINGS) & (col("score") >= min_score))
        .drop("incident")
    )


def _aggregate_plaza_slots(minutes: DataFrame, topology: Topology) -> DataFrame:
    """Compute the vehicle count, timed minute count and median delay of each non-empty slot."""
    valid_minutes = minutes.where(is_valid_minute())
    routes = materialize(
        topology.routes().join(median_travel_times(valid_minutes), ROUTE, "left")
    )
    minute = col("minute_of_day")
    seconds = col("min_travel_seconds")
    delay = when(seconds > 0, log(seconds / col("usual_seconds")))
    return materialize(
        lookup_join(valid_minutes, routes, ROUTE)
        .groupBy(*_PLAZA_DAY_KEYS, (minute - minute % SLOT_MINUTES).alias("slot"))
        .agg(
            total(greatest("vehicles", lit(0))).alias("vehicles"),
            count(delay).alias("readings"),
            percentile_approx(delay, 0.5).alias("delay"),
        )
    )


def _with_day_type(slots: DataFrame) -> DataFrame:
    """Add ``day_kind``; a weekday closer to the plaza's weekend profile is labelled a holiday."""
    day_window = Window.partitionBy(*_PLAZA_DAY_KEYS)
    is_weekend_day = is_weekend("transit_date")
    vehicles = col("vehicles")

    def similarity_to(profile_col: str) -> Column:
        overlap = F.sum(sqrt(vehicles * col(profile_col))).over(day_window)
        return try_divide(overlap, sqrt(F.sum(profile_col).over(day_window)))

    profiles = slots.groupBy("station", "slot").agg(
        _approx_median(when(is_weekend_day, vehicles)).alias("on_weekends"),
        _approx_median(when(~is_weekend_day, vehicles)).alias("on_weekdays"),
    )
    day_type = (
        when(is_weekend_day, "weekend")
        .when(similarity_to("on_weekends") > similarity_to("on_weekdays"), "holiday")
        .otherwise("working")
    )
    joined = slots.join(profiles, ["station", "slot"])
    return materialize(joined.select(*slots.columns, day_type.alias("day_kind")))


def _with_baselines(slots: DataFrame) -> DataFrame:
    """Add baselines per plaza, day type and time of day, and each slot's deviation from them."""
    slots = slots.withColumn("working", col("day_kind") == "working")
    baseline_keys = ["station", "working", "slot"]
    has_enough_days = count("delay") >= _MIN_DAYS
    baselines = slots.groupBy(*baseline_keys).agg(
        _approx_median(col("vehicles")).alias("normal_vehicles"),
        when(has_enough_days, _approx_median(col("delay")))
        .otherwise(0.0)
        .alias("normal_delay"),
    )
    deviations = {
        "extra_delay": col("delay") - col("normal_delay"),
        "extra_traffic": log1p("vehicles") - log1p("normal_vehicles"),
    }
    return materialize(slots.join(baselines, baseline_keys).withColumns(deviations))


def _with_anomaly_scores(slots: DataFrame) -> DataFrame:
    """Regress out the delay due to extra traffic and scale the residual by the plaza's noise."""

    def with_plaza_aggregate(df: DataFrame, agg_expr: Column) -> DataFrame:
        return lookup_join(
            df, materialize(df.groupBy("station").agg(agg_expr)), ["station"]
        )

    delay = col("extra_delay")
    traffic = col("extra_traffic")
    inlier_delay = when(F.abs(delay) < math.log(_SLOWDOWN_THRESHOLD), delay)
    slope = greatest(regr_slope(inlier_delay, traffic), lit(0.0)).alias("response")
    excess_delay = delay - col("response") * greatest(traffic, lit(0.0))
    residuals = with_plaza_aggregate(slots, slope).withColumn("excess", excess_delay)
    weighted_residual = col("excess") * sqrt("readings")
    robust_stddev = greatest(
        _approx_median(F.abs(weighted_residual)) * _MAD_TO_STDDEV, lit(_MIN_STDDEV)
    )
    with_stddev = with_plaza_aggregate(residuals, robust_stddev.alias("noise"))
    return with_stddev.withColumn("score", weighted_residual / col("noise"))


def _approx_median(value: Column) -> Column:
    """Approximate the median as the mean of the two middle values of a bounded-size sketch."""
    middle_values = percentile_approx(value, [0.5, 0.5 + 1e-9])
    return (middle_values[0] + middle_values[1]) / 2
