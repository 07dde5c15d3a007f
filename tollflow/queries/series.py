"""Per-minute time series for every plaza and every date in the minute table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tollflow.functions.days import date_literal
from tollflow.functions.scopes import ScopeLevel, scope_label
from tollflow.operators import series
from tollflow.operators.series import Metric
from tollflow.queries.defaults import FIRST_ANCHOR
from tollflow.sources.dataset import Dataset

_VALUE_NAMES = {Metric.INTENSITY: "vehicles_per_hour", Metric.TRAVEL: "travel_minutes"}
_BELOW_PLAZA = [ScopeLevel.ORIGIN, ScopeLevel.DESTINATION, ScopeLevel.ROUTE]


def series_input_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series input: minute rows on configured routes, after 00:10."""
    dataset = Dataset(spark, data_dir)
    return series.filter_series_input(
        dataset.read("stored_minutes"), dataset.topology().routes()
    )


def scope_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count and minimum travel time (null at plaza level) per scope and minute."""
    dataset = Dataset(spark, data_dir)
    totals_df = series.scope_totals(
        dataset.read("stored_minutes"), dataset.topology().scopes(*ScopeLevel).routes
    )
    min_travel_expr = when(scope_label() != "all", col("min_travel_seconds"))
    return totals_df.withColumns(
        {"scope": scope_label(), "min_travel_seconds": min_travel_expr}
    )


def zero_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute vehicle counts for each configured route, filling gaps with 0."""
    dataset = Dataset(spark, data_dir)
    return series.zero_filled_counts(
        dataset.read("stored_minutes"), dataset.topology().routes()
    )


def forward_filled_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled per-minute travel times for each configured route."""
    dataset = Dataset(spark, data_dir)
    return series.forward_filled_travel(
        dataset.read("stored_minutes"), dataset.topology().routes()
    )


def intensity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling vehicles per hour by plaza."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.INTENSITY, ScopeLevel.PLAZA
    )


def intensity_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling vehicles per hour by origin."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.INTENSITY, ScopeLevel.ORIGIN
    )


def intensity_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling vehicles per hour by destination."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.INTENSITY, ScopeLevel.DESTINATION
    )


def intensity_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling vehicles per hour by route."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.INTENSITY, ScopeLevel.ROUTE
    )


def travel_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling travel time in minutes by origin."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.TRAVEL, ScopeLevel.ORIGIN
    )


def travel_by_origin_skip_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`travel_by_origin`, ignoring unknown times so they cannot mask known ones."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.TRAVEL, ScopeLevel.ORIGIN, skip_unknown=True
    )


def travel_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling travel time in minutes by destination."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.TRAVEL, ScopeLevel.DESTINATION
    )


def travel_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling travel time in minutes by route."""
    return _build_daily_series(
        Dataset(spark, data_dir), Metric.TRAVEL, ScopeLevel.ROUTE
    )


def weekly_intensity_total(
    spark: SparkSession, data_dir: str, first_anchor: date = FIRST_ANCHOR
) -> DataFrame:
    """Compare each plaza's vehicles per hour with the same weekday in the previous two weeks."""
    dataset = Dataset(spark, data_dir)
    return _build_weekly_series(
        dataset, Metric.INTENSITY, [ScopeLevel.PLAZA], first_anchor
    ).drop("scope")


def weekly_intensity_scoped(
    spark: SparkSession, data_dir: str, first_anchor: date = FIRST_ANCHOR
) -> DataFrame:
    """Compare same-weekday vehicles per hour over three weeks by origin, destination and route."""
    return _build_weekly_series(
        Dataset(spark, data_dir), Metric.INTENSITY, _BELOW_PLAZA, first_anchor
    )


def weekly_travel_scoped(
    spark: SparkSession, data_dir: str, first_anchor: date = FIRST_ANCHOR
) -> DataFrame:
    """Compare same-weekday travel minutes over three weeks by origin, destination and route."""
    return _build_weekly_series(
        Dataset(spark, data_dir), Metric.TRAVEL, _BELOW_PLAZA, first_anchor
    )


def _build_daily_series(
    dataset: Dataset, metric: Metric, level: ScopeLevel, skip_unknown: bool = False
) -> DataFrame:
    minutes_df = dataset.read("stored_minutes")
    if skip_unknown:
        minutes_df = series.nullify_unknown_times(minutes_df)
    return series.day_series(
        minutes_df, dataset.topology().scopes(level), metric
    ).select(
        "station",
        *[f"scope.{endpoint}" for endpoint in level.value],
        "transit_date",
        "minute_of_day",
        col("value").alias(_VALUE_NAMES[metric]),
    )


def _build_weekly_series(
    dataset: Dataset, metric: Metric, levels: list[ScopeLevel], first_anchor: date
) -> DataFrame:
    minutes_df = dataset.read("stored_minutes")
    anchors_df = series.loaded_days(
        minutes_df.where(col("transit_date") >= date_literal(first_anchor))
    )
    weekly_df = series.weekly_series(
        minutes_df, dataset.topology().scopes(*levels), metric, anchors_df
    )
    return weekly_df.withColumn("scope", scope_label())
