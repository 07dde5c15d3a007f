"""Exact analytical queries on traffic volumes, travel times and the road network."""

from pyspark.sql import DataFrame, SparkSession

from tollflow.analytics import incident_impact as impact
from tollflow.analytics import lanes, network, route_matrix, travel_times, volumes
from tollflow.sources.dataset import Dataset


def daily_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily origin-destination matrix with totals and mean travel times."""
    return route_matrix.daily_route_matrix(Dataset(spark, data_dir).read("transit_log"))


def complete_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily route matrix, imputing a missing origin or destination."""
    return route_matrix.impute_route_matrix(
        Dataset(spark, data_dir).read("transit_log")
    )


def plaza_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 60-minute window for each plaza and day."""
    data = Dataset(spark, data_dir)
    return volumes.plaza_peak_hour(data.read("stored_minutes"), data.topology())


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's hourly traffic with the same weekday in the previous two weeks."""
    return volumes.week_over_week_change(
        Dataset(spark, data_dir).read("stored_minutes")
    )


def typical_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's typical traffic by weekday and 15-minute interval."""
    return volumes.typical_weekday_profile(
        Dataset(spark, data_dir).read("stored_minutes")
    )


def vehicles_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transponder vehicles in transit to each station at five-minute intervals."""
    return volumes.count_vehicles_in_transit(
        Dataset(spark, data_dir).read("transit_log")
    )


def lane_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's daily traffic volume by payment method."""
    return lanes.lane_payment_mix(Dataset(spark, data_dir).read("transit_log"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's congestion episodes with their peak travel times."""
    data = Dataset(spark, data_dir)
    return travel_times.congestion_episodes(
        data.read("stored_minutes"), data.topology()
    )


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th percentile travel time by route and hour of day."""
    return travel_times.travel_time_reliability(
        Dataset(spark, data_dir).read("transit_log")
    )


def approach_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly straight-line speed from each origin to its plaza."""
    data = Dataset(spark, data_dir)
    return travel_times.approach_speeds(data.read("transit_log"), data.topology())


def fit_delay_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of travel time on traffic volume for each route."""
    return travel_times.fit_delay_curves(
        Dataset(spark, data_dir).read("stored_minutes")
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay on each route for each logged incident.

    The baseline is the same weekday in the previous two weeks.
    """
    data = Dataset(spark, data_dir)
    reports = data.read("incident_reports")
    minutes = data.read("stored_minutes")
    return impact.incident_impact(reports, minutes, data.topology())


def road_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the road network formed by logged transits."""
    return network.find_road_corridors(Dataset(spark, data_dir).read("transit_log"))


def fastest_journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected places, across plazas."""
    return network.fastest_journey_times(
        Dataset(spark, data_dir).read("stored_minutes")
    )
