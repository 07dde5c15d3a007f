"""Day-ahead hourly traffic forecasts per route, based on similar historical days."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    get,
    lit,
    median,
    posexplode,
    weekday,
    when,
)

from tollflow.analytics.volumes import hourly_counts
from tollflow.functions.days import date_literal, is_weekend, build_date_filter
from tollflow.functions.scopes import ROUTE
from tollflow.session import materialize

# Weights of past days, relative to 1 for a typical day of the same type (weekday or weekend).
_SAME_WEEKDAY_WEIGHT = 2.0
_OTHER_DAY_TYPE_WEIGHT = 0.001
_ATYPICAL_WEIGHT = 0.01
# A day is atypical, like a holiday or a partial load, if its total is off by more than this factor.
_ATYPICAL_FACTOR = 1.6
# Half-life of the exponential weight decay, measured from the route's latest date.
_HALF_LIFE_DAYS = 56
# Prior strength: the route and network profiles have equal weight at this many vehicles of history.
_PRIOR_VEHICLES = 50.0


def forecast_hourly(minutes: DataFrame, day: date) -> DataFrame:
    """Return ``forecast_vehicles`` per route and ``hour_of_day``, using only rows before ``day``.

    The forecast is a daily total times an hourly profile, both weighted means over past days. A
    low-volume route's profile is mostly noise, so it is shrunk towards the network-wide profile.
    """
    history = hourly_counts(minutes.where(col("transit_date") < date_literal(day)))
    weight = col("weight")
    weighted_totals = materialize(
        _with_similarity_weights(history, day)
        .select("*", posexplode("hourly").alias("hour_of_day", "vehicles"))
        .groupBy(*ROUTE, "hour_of_day")
        .agg(
            F.sum(weight * col("vehicles")).alias("in_hour"),
            F.sum(weight * col("day_vehicles")).alias("in_day"),
            F.sum(weight).alias("days"),
        )
    )
    network_profile = broadcast(
        weighted_totals.groupBy("hour_of_day").agg(
            (F.sum("in_hour") / F.sum("in_day")).alias("network")
        )
    )
    smoothed_share = (col("in_hour") + _PRIOR_VEHICLES * col("network")) / (
        col("in_day") + _PRIOR_VEHICLES
    )
    return weighted_totals.join(network_profile, "hour_of_day").select(
        *ROUTE,
        "hour_of_day",
        (smoothed_share * col("in_day") / col("days")).alias("forecast_vehicles")
    )


def backtest_hourly(minutes: DataFrame, day: date) -> DataFrame:
    """Join the output of :func:`forecast_hourly` with the ``actual_vehicles`` for ``day``."""
    actuals = hourly_counts(minutes.where(build_date_filter([day])))
    actual_vehicles = coalesce(get("hourly", "hour_of_day"), lit(0))
    return (
        forecast_hourly(minutes, day)
        .join(actuals, ROUTE, "left")
        .select(
            *ROUTE,
            "hour_of_day",
            actual_vehicles.alias("actual_vehicles"),
            "forecast_vehicles"
        )
    )


def _with_similarity_weights(history: DataFrame, day: date) -> DataFrame:
    target_date = date_literal(day)
    route_window = Window.partitionBy(*ROUTE)
    is_same_day_type = is_weekend("transit_date") == is_weekend(target_date)
    median_vehicles = median(when(is_same_day_type, col("day_vehicles"))).over(
        route_window
    )
    is_typical = (col("day_vehicles") / median_vehicles).between(
        1 / _ATYPICAL_FACTOR, _ATYPICAL_FACTOR
    )
    similarity = (
        when(~is_same_day_type, _OTHER_DAY_TYPE_WEIGHT)
        .when(~is_typical, _ATYPICAL_WEIGHT)
        .when(weekday("transit_date") == weekday(target_date), _SAME_WEEKDAY_WEIGHT)
        .otherwise(1.0)
    )
    age_days = datediff(F.max("transit_date").over(route_window), "transit_date")
    return history.withColumn(
        "weight", similarity * F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    )
