"""Jobs that write the dashboard's report tables.

Each report overwrites its table's rows for the same anchor date and is returned as stored. A report
filtered by location or metric overwrites only the matching charts.
"""

from datetime import date

from pyspark.sql import DataFrame

from tollflow import schemas
from tollflow.functions.transits import all_not_null
from tollflow.operators import reports, requests
from tollflow.operators.joins import repartition_for_fanout
from tollflow.operators.series import Metric
from tollflow.operators.topology import Topology
from tollflow.plans.loading import load_network
from tollflow.schemas import STRING, build_schema
from tollflow.session import materialize
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import STATION_MINUTES, Warehouse

PLAZA_REPORT = TableSpec("plaza_report", schemas.REPORT, "anchor_date")
ORIGIN_REPORT = TableSpec("origin_report", schemas.REPORT, "anchor_date")
DESTINATION_REPORT = TableSpec("destination_report", schemas.REPORT, "anchor_date")
ROUTE_REPORT = TableSpec("route_report", schemas.REPORT, "anchor_date")
REQUESTED_SERIES = TableSpec("requested_series", schemas.REPORT, day_column=None)
UNANSWERED_REQUESTS = TableSpec(
    "unanswered_requests",
    build_schema(schemas.REPORT_REQUEST, reason=STRING),
    day_column=None,
)


def write_plaza_report(
    minutes: DataFrame, topology: Topology, warehouse: Warehouse, anchor: date
) -> DataFrame:
    """Write every plaza's overview report for ``anchor``."""
    report = reports.plaza_report(minutes, topology, anchor)
    return _upsert_charts(report, warehouse, PLAZA_REPORT, anchor)


def write_origin_report(
    minutes: DataFrame,
    topology: Topology,
    warehouse: Warehouse,
    anchor: date,
    origin: int | None = None,
    only: Metric | None = None,
) -> DataFrame:
    """Write the origin charts for ``anchor``, optionally filtered by origin or metric."""
    report = reports.origin_report(minutes, topology, anchor, origin, only)
    return _upsert_charts(
        report, warehouse, ORIGIN_REPORT, anchor, origin=origin, only=only
    )


def write_destination_report(
    minutes: DataFrame,
    topology: Topology,
    warehouse: Warehouse,
    anchor: date,
    destination: int | None = None,
    only: Metric | None = None,
) -> DataFrame:
    """Write the destination charts for ``anchor``, optionally filtered by destination or metric."""
    report = reports.destination_report(minutes, topology, anchor, destination, only)
    return _upsert_charts(
        report,
        warehouse,
        DESTINATION_REPORT,
        anchor,
        destination=destination,
        only=only,
    )


def write_route_report(
    minutes: DataFrame,
    topology: Topology,
    warehouse: Warehouse,
    anchor: date,
    origin: int | None = None,
    destination: int | None = None,
    only: Metric | None = None,
) -> DataFrame:
    """Write the route charts for ``anchor``, optionally filtered by endpoint or metric."""
    report = reports.route_report(minutes, topology, anchor, origin, destination, only)
    filters = {"origin": origin, "destination": destination, "only": only}
    return _upsert_charts(report, warehouse, ROUTE_REPORT, anchor, **filters)


def load_and_report(
    log: DataFrame, topology: Topology, warehouse: Warehouse, anchor: date
) -> DataFrame:
    """Load the full log, then write each plaza's overview from its own station's minute rollups."""
    load_network(log, warehouse)
    return write_plaza_report(
        warehouse.table(STATION_MINUTES).read(), topology, warehouse, anchor
    )


def serve_requests(
    report_requests: DataFrame,
    minutes: DataFrame,
    topology: Topology,
    warehouse: Warehouse,
) -> DataFrame:
    """Write the series of each distinct requested report once and return per-request summaries.

    Requests that cannot be served are written to :data:`UNANSWERED_REQUESTS` with the reason.
    """
    resolved = requests.resolve_requests(report_requests, topology)
    resolved = materialize(resolved.withColumn("reason", requests.unanswered_reason()))
    TableRewriter(warehouse, UNANSWERED_REQUESTS).replace(
        resolved.where(all_not_null("reason"))
    )
    valid_requests = resolved.where(~all_not_null("reason"))
    charts = materialize(requests.requested_charts(valid_requests, topology))
    steps = materialize(requests.requested_steps(minutes, topology, charts))
    partitioned_steps = repartition_for_fanout(steps, *requests.CHART_KEY)
    TableRewriter(warehouse, REQUESTED_SERIES).replace(
        reports.to_report_rows(partitioned_steps), rebalance=False
    )
    return requests.join_line_summaries(
        valid_requests, materialize(requests.summarize_lines(charts, steps))
    )


def _upsert_charts(
    report: DataFrame, warehouse: Warehouse, spec: TableSpec, anchor: date, **filters
) -> DataFrame:
    """Replace the charts matching ``filters`` for the anchor date, preserving the others."""
    rewriter = TableRewriter(warehouse, spec)
    matches_filters = reports.is_chart_of(**filters)
    if all(value is None for value in filters.values()):
        return rewriter.table.read(loads=[rewriter.replace(report, [anchor])])
    with rewriter.rewrite("narrowed", [anchor]) as (existing, load_id):
        rewriter.table.append(
            existing.where(~matches_filters).unionByName(report),
            load_id,
            rebalance=False,
        )
    return rewriter.table.read([anchor]).where(matches_filters)
