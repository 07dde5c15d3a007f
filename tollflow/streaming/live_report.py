"""Live charts for the latest date, refreshed as minute rows arrive.

The anchor is the latest date with minute rows. While it is unchanged, a refresh recomputes only
those of the three comparison dates whose rows changed, normally just the current day. When the
anchor changes, readers switch to the new charts atomically.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tollflow import schemas
from tollflow.functions.days import Days
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import all_not_null
from tollflow.operators.reports import front_pages, node_charts
from tollflow.operators.series import comparison_days, aggregate_readings
from tollflow.operators.topology import Topology
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import Partition, TableSpec
from tollflow.sources.warehouse import ROUTE_MINUTES, Warehouse
from tollflow.streaming.batches import (
    DEFAULT_INTERVAL,
    Batch,
    for_each_batch,
    start_stream,
    create_heartbeat_stream,
)

# Each plaza's front page, and the drill-down charts for the origins and destinations on its map.
LIVE_REPORT = TableSpec("live_plaza_report", schemas.REPORT)
LIVE_NODE_REPORTS = TableSpec("live_node_reports", schemas.REPORT)

_CHART_BUILDERS = {LIVE_REPORT.name: front_pages, LIVE_NODE_REPORTS.name: node_charts}


class _LiveReportWriter:
    def __init__(
        self, warehouse: Warehouse, report: TableSpec, topology: Topology
    ) -> None:
        self._rewriter = TableRewriter(warehouse, report)
        self._charts = _CHART_BUILDERS[report.name](topology)

    @property
    def days(self) -> set[date]:
        return self._rewriter.table.days()

    def refresh(
        self, minutes: DataFrame, anchor: date | None, changed_days: Days
    ) -> None:
        table = self._rewriter.table
        partitions = table.partitions()
        if anchor != max((partition.day for partition in partitions), default=None):
            with self._rewriter.rewrite("edition") as (_, load_id):
                if anchor:
                    table.append(
                        self._charts.rows(minutes, anchor), load_id, rebalance=False
                    )
        elif anchor and (stale_days := comparison_days([anchor]) & set(changed_days)):
            report_df = self._charts.rows(minutes, anchor, stale_days)
            table.append(report_df, partitions[0].load_id, rebalance=False)


def start_live_report(
    minutes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    *,
    topology: Topology,
    report: TableSpec = LIVE_REPORT,
) -> StreamingQuery:
    """Maintain :data:`LIVE_REPORT` or :data:`LIVE_NODE_REPORTS` from a stream of minute rows."""
    writer = _LiveReportWriter(warehouse, report, topology)
    spec = TableSpec(f"{report.name}_minutes", schemas.MINUTE)
    minutes_table = warehouse.table(spec)

    def update_report(batch_df: DataFrame, batch: Batch) -> None:
        changed_days = minutes_table.days(
            minutes_table.append(aggregate_readings(batch_df, *ROUTE), batch.load_id)
        )
        anchor = max(changed_days | writer.days, default=None)
        writer.refresh(
            minutes_table.read(including=batch.load_id), anchor, changed_days
        )

    dated_minutes = minutes.where(all_not_null("transit_date"))
    return start_stream(
        dated_minutes, update_report, warehouse, checkpoint, interval, [spec]
    )


def follow_minute_table(
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    *,
    topology: Topology,
    report: TableSpec = LIVE_REPORT,
) -> StreamingQuery:
    """Keep a live ``report`` in sync with the warehouse's minute table.

    That table cannot be read as a stream, because reloads and compactions replace its rows.
    Changed days are detected from the catalog instead.
    """
    writer, minutes_table = _LiveReportWriter(
        warehouse, report, topology
    ), warehouse.table(ROUTE_MINUTES)
    previous_partitions: set[Partition] | None = None

    def update_report(*_) -> None:
        nonlocal previous_partitions
        partitions = set(minutes_table.committed())
        changed_days = (
            writer.days
            if previous_partitions is None
            else {part.day for part in partitions ^ previous_partitions}
        )
        anchor = max(
            (partition.day for partition in partitions if partition.day), default=None
        )
        writer.refresh(minutes_table.read(), anchor, changed_days)
        previous_partitions = partitions

    return for_each_batch(
        create_heartbeat_stream(warehouse.spark), update_report, checkpoint, interval
    )
