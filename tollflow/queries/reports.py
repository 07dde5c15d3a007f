"""Dashboard queries: map topology, reports and report request handling."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollflow.operators import requests
from tollflow.plans import reporting, topology
from tollflow.queries.defaults import YESTERDAY
from tollflow.sources.dataset import Dataset
from tollflow.sources.warehouse import Warehouse


def load_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nested plaza configs into the topology by station, and return the node table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    nodes_table = warehouse.table(topology.NODES)
    nodes_table.append(dataset.topology().nodes())
    topology.load_topology(dataset.read("plaza_configs"), warehouse)
    return nodes_table.read()


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plaza's routes, with its main route flagged."""
    return Dataset(spark, data_dir).topology().route_catalog()


def plaza_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map segments that connect each plaza to its origins and destinations."""
    return Dataset(spark, data_dir).topology().segments()


def plaza_report(
    spark: SparkSession, data_dir: str, anchor: date = YESTERDAY
) -> DataFrame:
    """Build each plaza's overview report: vehicles per hour and main route travel time."""
    return _run_report(reporting.write_plaza_report, Dataset(spark, data_dir), anchor)


def origin_report(
    spark: SparkSession, data_dir: str, anchor: date = YESTERDAY
) -> DataFrame:
    """Build chart data for vehicles per hour and travel time by origin."""
    return _run_report(reporting.write_origin_report, Dataset(spark, data_dir), anchor)


def destination_report(
    spark: SparkSession, data_dir: str, anchor: date = YESTERDAY
) -> DataFrame:
    """Build chart data for vehicles per hour by destination."""
    return _run_report(
        reporting.write_destination_report, Dataset(spark, data_dir), anchor
    )


def route_report(
    spark: SparkSession, data_dir: str, anchor: date = YESTERDAY
) -> DataFrame:
    """Build chart data for vehicles per hour and travel time by route."""
    return _run_report(reporting.write_route_report, Dataset(spark, data_dir), anchor)


def log_to_plaza_report(
    spark: SparkSession, data_dir: str, anchor: date = YESTERDAY
) -> DataFrame:
    """Run end to end: load the log into the raw and minute tables, then build the plaza report."""
    dataset = Dataset(spark, data_dir)
    log_df = dataset.read_checked("transit_log")
    return reporting.load_and_report(
        log_df, dataset.topology(), Warehouse.scratch(spark), anchor
    )


def resolve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's element name to a plaza, origin or destination."""
    dataset = Dataset(spark, data_dir)
    resolved_df = requests.resolve_requests(
        dataset.read("report_requests"), dataset.topology()
    )
    return resolved_df.select("request_id", "node_role", "node_id")


def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each requested report once, and return its series' summary statistics per request."""
    dataset = Dataset(spark, data_dir)
    return reporting.serve_requests(
        dataset.read("report_requests"),
        dataset.read("stored_minutes"),
        dataset.topology(),
        Warehouse.scratch(spark),
    )


def _run_report(
    write_report: Callable[..., DataFrame], dataset: Dataset, anchor: date
) -> DataFrame:
    warehouse = Warehouse.scratch(dataset.spark)
    return write_report(
        dataset.read("stored_minutes"), dataset.topology(), warehouse, anchor
    )
