"""Resolve viewer requests (a date and the name of a clicked map element) to charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    lit,
    struct,
    when,
)

from tollflow.functions.days import collect_distinct_dates, build_date_filter
from tollflow.functions.scopes import ROUTE, ScopeLevel, make_scope, scope_at
from tollflow.functions.transits import all_not_null, total
from tollflow.operators.joins import Lookup, lookup_join, union_all
from tollflow.operators.reports import label_chart_steps, chart_title, is_chart_of
from tollflow.operators.series import (
    Metric,
    comparison_days,
    expand_by_week,
    scope_totals,
)
from tollflow.operators.steps import StepBuilder
from tollflow.operators.topology import PLAZA_ROLE, SCOPE_KEY, Topology
from tollflow.session import materialize

# Resolved requests with the same values in these columns share a report.
REPORT_KEY = ["station", "anchor_date", "node_role", "node_id"]
CHART_KEY = ["station", "anchor_date", "title"]

# Ties between map elements with the same name are broken by this role order, then by lowest rank.
_ROLE_PRECEDENCE = [PLAZA_ROLE, "origin", "destination"]


def _null_safe_name_key(name: Column) -> Column:
    """Build a null-safe join key from ``name``, where null means nothing was clicked."""
    return coalesce(concat(lit("="), name), lit("")).alias("clicked")


def resolve_requests(requests: DataFrame, topology: Topology) -> DataFrame:
    """Add ``node_role`` and ``node_id`` by looking up each request's station and element name.

    A null name (no click) resolves to the plaza. Both are null for an unknown station or name.
    """
    plazas = topology.plazas.select(
        "station",
        explode(array("plaza_name", lit(None))).alias("node_name"),
        lit(PLAZA_ROLE).alias("node_role"),
    )
    points = topology.points.where(
        col("node_role").isin(ROUTE) & all_not_null("node_name")
    ).join(topology.plazas, "station", "left_semi")
    precedence = array_position(lit(_ROLE_PRECEDENCE), col("node_role"))
    elements = (
        points.unionByName(plazas, allowMissingColumns=True)
        .groupBy("station", _null_safe_name_key(col("node_name")))
        .agg(
            F.min(struct(precedence, "node_rank", "node_role", "node_id")).alias(
                "winner"
            )
        )
        .select("station", "clicked", "winner.node_role", "winner.node_id")
    )
    clicks = requests.select("*", _null_safe_name_key(col("element_name")))
    return lookup_join(clicks, elements, ["station", "clicked"], "left").drop("clicked")


def unanswered_reason() -> Column:
    """Return the reason a resolved request cannot be served, or null if it is valid."""
    return (
        when(~all_not_null("node_role"), "nothing_found")
        .when(~all_not_null("anchor_date"), "no_date")
        .when(
            (col("node_role") != PLAZA_ROLE) & ~all_not_null("node_id"),
            "point_without_id",
        )
    )


def requested_charts(valid_requests: DataFrame, topology: Topology) -> DataFrame:
    """Return each chart's ``metric``, ``scope`` and ``title`` per distinct requested report."""
    main_routes = topology.main_routes().select(
        "station", scope_at(ScopeLevel.ROUTE).alias("main_route")
    )
    reports = (
        valid_requests.select(*REPORT_KEY)
        .distinct()
        .join(main_routes, "station", "left")
    )
    role = col("node_role")
    node_id = col("node_id")
    origin_scope = when(role == "origin", make_scope(origin=node_id))
    scope_by_metric = {
        Metric.INTENSITY: origin_scope.when(role == PLAZA_ROLE, make_scope()).otherwise(
            make_scope(destination=node_id)
        ),
        Metric.TRAVEL: origin_scope.when(role == PLAZA_ROLE, col("main_route")),
    }
    return union_all(
        reports.select(
            *REPORT_KEY, lit(metric.value).alias("metric"), scope.alias("scope")
        )
        .where(all_not_null("scope"))
        .withColumn("title", chart_title(metric))
        for metric, scope in scope_by_metric.items()
    )


def requested_steps(
    minutes: DataFrame, topology: Topology, charts: DataFrame
) -> DataFrame:
    """Build the labelled steps for :func:`requested_charts`, reading each required date once."""
    minutes = minutes.where(
        build_date_filter(
            comparison_days(collect_distinct_dates(charts, "anchor_date"))
        )
    )
    lines = expand_by_week(charts).withColumn(
        "transit_date", date_sub("anchor_date", col("weeks_back") * 7)
    )
    routes = topology.scopes(*ScopeLevel).routes.rows.join(
        charts, SCOPE_KEY, "left_semi"
    )
    totals = materialize(scope_totals(minutes, Lookup(routes)))
    series_key = [*SCOPE_KEY, "transit_date"]
    row_count = totals.count()

    def build_metric_steps(metric: Metric) -> DataFrame:
        metric_lines = lines.where(col("metric") == metric.value).select(
            *series_key, "anchor_date"
        )
        steps = metric.of(
            StepBuilder(totals, metric_lines.select(*series_key), size=row_count)
        )
        return label_chart_steps(steps.join(metric_lines, series_key), metric).drop(
            "scope"
        )

    return union_all(map(build_metric_steps, Metric))


def summarize_lines(charts: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute the non-null point count, peak and mean for each line of each requested report."""
    point_count = when(
        all_not_null("value"), col("last_minute") - col("first_minute") + 1
    )
    summaries = steps.groupBy(*CHART_KEY, "weeks_back", "transit_date").agg(
        total(point_count).alias("known_points"),
        F.max("value").alias("peak_value"),
        (F.sum(point_count * col("value")) / F.sum(point_count)).alias("mean_value"),
    )
    return summaries.join(charts.select(*REPORT_KEY, "title"), CHART_KEY)


def clicked_charts(
    report: DataFrame, topology: Topology, station: int, name: str
) -> DataFrame:
    """Filter a stored ``report`` to the charts for the clicked origin or destination ``name``."""
    click = report.sparkSession.range(1).select(
        lit(station).cast("long").alias("station"), lit(name).alias("element_name")
    )
    role, node_id = (
        resolve_requests(click, topology).select("node_role", "node_id").first()
    )
    if role not in ROUTE or node_id is None:
        return report.limit(0)
    return report.where((col("station") == station) & is_chart_of(**{role: node_id}))


def join_line_summaries(valid_requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join requests to their :func:`summarize_lines` rows. Requests may be skewed to one report."""
    # Plazas have no node_id, so fill in a placeholder: null join keys never match.
    default_id = {"node_id": 0}
    return lookup_join(
        valid_requests.fillna(default_id), summaries.fillna(default_id), REPORT_KEY
    ).select(
        "request_id",
        "title",
        "weeks_back",
        "transit_date",
        "known_points",
        "peak_value",
        "mean_value",
    )
