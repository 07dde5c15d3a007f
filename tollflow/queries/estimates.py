"""Sketch and ML queries. These have no reference SQL; the tests measure their accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollflow.analytics import (
    day_profiles,
    forecasting,
    incidents,
    sketches,
    travel_model,
)
from tollflow.queries.defaults import YESTERDAY
from tollflow.sources.dataset import Dataset
from tollflow.sources.warehouse import Warehouse


def approx_travel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel-time percentiles per route over all history from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches.store_travel_sketches(
        Dataset(spark, data_dir).read("transit_log"), warehouse
    )
    return sketches.estimate_travel_percentiles(warehouse)


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log's distinct message and work key counts per date."""
    return sketches.estimate_daily_distinct_counts(
        Dataset(spark, data_dir).read("transit_log")
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes estimated to carry at least 1% of all traffic."""
    return sketches.find_busiest_routes(Dataset(spark, data_dir).read("transit_log"))


def forecast_route_intensity(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY
) -> DataFrame:
    """Return hourly forecasts and actuals per route for ``day``, trained on earlier days."""
    return forecasting.backtest_hourly(
        Dataset(spark, data_dir).read("stored_minutes"), day
    )


def predict_travel_seconds(
    spark: SparkSession, data_dir: str, first_day: date = YESTERDAY
) -> DataFrame:
    """Predict each transit's travel time from ``first_day`` onward, training on earlier days."""
    return travel_model.backtest_travel(
        Dataset(spark, data_dir).read("transit_log"), first_day
    )


def cluster_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group route-days into four clusters by traffic profile."""
    return day_profiles.cluster_day_profiles(
        Dataset(spark, data_dir).read("stored_minutes")
    )


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely incidents per plaza, as distinct from rush hours, holidays and missing loads."""
    dataset = Dataset(spark, data_dir)
    return incidents.detect_incidents(
        dataset.read("stored_minutes"), dataset.topology()
    )
