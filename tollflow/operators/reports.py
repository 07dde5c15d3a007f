"""Build the report data for the dashboard's charts.

A chart shows one metric for one scope as three lines: the anchor date and the same weekday in each
of the two previous weeks. All reports use the :data:`tollflow.schemas.REPORT` schema.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, datediff, lit, when

from tollflow import schemas
from tollflow.functions.days import date_literal
from tollflow.functions.scopes import ScopeLevel, scope_label
from tollflow.operators.joins import union_all
from tollflow.operators.series import Metric, comparison_days, scope_steps
from tollflow.operators.steps import expand_to_minute_grid
from tollflow.operators.topology import Scopes, Topology

# Chart titles. AHT stands for average hourly traffic.
PLAZA_TITLE = "TOLL AHT"
TITLE_PREFIXES = {Metric.INTENSITY: "AHT ", Metric.TRAVEL: "Time "}


def chart_title(metric: Metric) -> Column:
    """Build the chart title for ``metric`` and a row's ``scope``, such as ``AHT from 13``."""
    title = concat(lit(TITLE_PREFIXES[metric]), scope_label())
    if metric is Metric.INTENSITY:
        return when(scope_label() == "all", PLAZA_TITLE).otherwise(title)
    return title


def label_chart_steps(steps: DataFrame, metric: Metric) -> DataFrame:
    """Add ``weeks_back``, ``metric`` and ``title`` to steps that have an ``anchor_date``."""
    return steps.withColumns(
        {
            "weeks_back": (datediff("anchor_date", "transit_date") / 7).cast("int"),
            "metric": lit(metric.value),
            "title": chart_title(metric),
        }
    )


def to_report_rows(labelled_steps: DataFrame) -> DataFrame:
    """Expand the output of :func:`label_chart_steps` into per-minute report rows."""
    return expand_to_minute_grid(labelled_steps).select(*schemas.REPORT.names)


def build_charts(
    minutes: DataFrame,
    scopes: Scopes,
    metrics: Iterable[Metric],
    anchor: date,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Build a chart for each scope and metric, optionally limited to the lines for ``days``."""
    steps = scope_steps(minutes, scopes, days or comparison_days([anchor]))
    anchor_cols = {"anchor_date": date_literal(anchor)}
    return union_all(
        to_report_rows(
            label_chart_steps(metric.of(steps).withColumns(anchor_cols), metric)
        )
        for metric in metrics
    )


@dataclass(frozen=True)
class ChartSet:
    """A set of charts, where ``shown`` maps each metric to the scopes to plot."""

    shown: Mapping[Metric, Scopes]

    def rows(
        self, minutes: DataFrame, anchor: date, days: Collection[date] | None = None
    ) -> DataFrame:
        """Build the report rows for all charts, optionally limited to the lines for ``days``."""
        return union_all(
            build_charts(minutes, scopes, [metric], anchor, days)
            for metric, scopes in self.shown.items()
        )


def front_pages(topology: Topology) -> ChartSet:
    """Return each plaza's front-page charts: total traffic and main-route travel time."""
    plazas = topology.scopes(ScopeLevel.PLAZA)
    return ChartSet(
        {Metric.INTENSITY: plazas, Metric.TRAVEL: topology.main_route_scopes()}
    )


def node_charts(topology: Topology) -> ChartSet:
    """Return the charts for map points, as shown in the origin and destination reports."""
    points = topology.scopes(ScopeLevel.ORIGIN, ScopeLevel.DESTINATION)
    return ChartSet(
        {Metric.INTENSITY: points, Metric.TRAVEL: topology.scopes(ScopeLevel.ORIGIN)}
    )


def is_chart_of(
    origin: int | None = None,
    destination: int | None = None,
    only: Metric | None = None,
) -> Column:
    """Build a report row filter on origin, destination and metric (``only``), each optional."""
    condition = lit(True) if only is None else col("metric") == only.value
    for direction, node_id in {"from": origin, "to": destination}.items():
        if node_id is not None:
            condition &= concat("title", lit(" ")).contains(f" {direction} {node_id} ")
    return condition


def plaza_report(minutes: DataFrame, topology: Topology, anchor: date) -> DataFrame:
    """Build the :func:`front_pages` report for ``anchor``."""
    return front_pages(topology).rows(minutes, anchor)


def origin_report(
    minutes: DataFrame,
    topology: Topology,
    anchor: date,
    origin: int | None = None,
    only: Metric | None = None,
) -> DataFrame:
    """Report both metrics per origin, optionally filtered by ``origin`` and metric (``only``)."""
    scopes = topology.scopes(ScopeLevel.ORIGIN).narrowed(origin=origin)
    return build_charts(minutes, scopes, Metric if only is None else [only], anchor)


def destination_report(
    minutes: DataFrame,
    topology: Topology,
    anchor: date,
    destination: int | None = None,
    only: Metric | None = None,
) -> DataFrame:
    """Report vehicles per hour for each destination, optionally filtered by ``destination``.

    Trips are timed only as far as the plaza, so travel time does not reflect the road beyond it
    and is reported only when requested through ``only``.
    """
    scopes = topology.scopes(ScopeLevel.DESTINATION).narrowed(destination=destination)
    return build_charts(minutes, scopes, [only or Metric.INTENSITY], anchor)


def route_report(
    minutes: DataFrame,
    topology: Topology,
    anchor: date,
    origin: int | None = None,
    destination: int | None = None,
    only: Metric | None = None,
) -> DataFrame:
    """Report both metrics per route, optionally filtered by endpoints and metric (``only``)."""
    scopes = topology.scopes(ScopeLevel.ROUTE).narrowed(
        origin=origin, destination=destination
    )
    return build_charts(minutes, scopes, Metric if only is None else [only], anchor)
