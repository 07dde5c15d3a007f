"""Data quality checks for the transit log and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tollflow.analytics import lanes, lateness, load_checks, quality
from tollflow.sources.dataset import Dataset


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why log rows are filtered out, excluded from counts or missing a travel time."""
    return quality.log_quality_report(Dataset(spark, data_dir).read("transit_log"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages in the log, which inflate the counts."""
    return quality.find_duplicate_messages(Dataset(spark, data_dir).read("transit_log"))


def message_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each lane's daily message number sequence."""
    return quality.find_message_number_gaps(
        Dataset(spark, data_dir).read("transit_log")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how late transits arrive in the log, per station."""
    return lateness.late_arrival_profile(Dataset(spark, data_dir).read("transit_log"))


def wait_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transits per station that would miss their bucket under a hold-back or deadline."""
    return lateness.wait_tradeoff(Dataset(spark, data_dir).read("transit_log"))


def unlisted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic excluded from reports because its route is not in the topology."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unlisted_routes(dataset.read("transit_log"), dataset.topology())


def entry_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset of each entry lane."""
    return quality.estimate_entry_clock_offsets(
        Dataset(spark, data_dir).read("transit_log")
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with the minute table, per route and day."""
    dataset = Dataset(spark, data_dir)
    return load_checks.reconcile_tables(
        dataset.read("stored_transits"), dataset.read("stored_minutes")
    )


def suspect_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a plaza's minute rows appear missing, duplicated or misdated."""
    dataset = Dataset(spark, data_dir)
    return load_checks.find_suspect_loads(
        dataset.read("stored_minutes"), dataset.topology()
    )


def lane_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long periods of lane inactivity while the rest of the station was active."""
    return lanes.lane_outages(Dataset(spark, data_dir).read("transit_log"))
