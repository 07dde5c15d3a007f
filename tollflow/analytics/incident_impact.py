"""Traffic impact of road patrol incident reports, compared with the same time in prior weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_sub,
    expr,
    size,
    try_divide,
    when,
)

from tollflow.functions.days import collect_distinct_dates, build_date_filter
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import all_not_null, total
from tollflow.operators.joins import lookup_join
from tollflow.operators.quantiles import histogram_quantiles
from tollflow.operators.series import comparison_days, expand_by_week
from tollflow.operators.topology import Topology
from tollflow.session import materialize

_REPORT_ROUTE_KEYS = ["report_id", *ROUTE]


def incident_impact(
    reports: DataFrame, minutes: DataFrame, topology: Topology
) -> DataFrame:
    """Compute traffic and median travel time during each incident, for every route of its plaza.

    The baseline is the same time window one and two weeks earlier, using only days on which the
    route has data. ``delay_hours`` is the vehicle count times the difference of the medians.
    Reports without a date or a valid interval are dropped; overlapping ones each count in full.
    """
    valid_reports = reports.where(
        all_not_null("incident_date") & expr("first_minute <= last_minute")
    )
    affected_routes = materialize(
        lookup_join(valid_reports, topology.routes(), ["station"])
    )
    histograms = materialize(_build_travel_time_histograms(affected_routes, minutes))
    is_baseline = col("is_baseline")
    seconds = col("seconds")
    timed_bins = histograms.where(seconds > 0)
    medians = histogram_quantiles(
        timed_bins, [*_REPORT_ROUTE_KEYS, "is_baseline"], "seconds", median=50
    )
    combined = (
        affected_routes.select(*_REPORT_ROUTE_KEYS)
        .unionByName(histograms, True)
        .unionByName(medians, True)
    )
    baseline_days = size(collect_set(when(is_baseline, col("weeks_back"))))
    baseline_total = total(when(is_baseline, col("vehicles")))
    metrics = combined.groupBy(*_REPORT_ROUTE_KEYS).agg(
        total(when(~is_baseline, col("vehicles"))).alias("vehicles"),
        F.max(when(~is_baseline, col("median"))).alias("median_seconds"),
        baseline_days.alias("baseline_days"),
        try_divide(baseline_total, baseline_days).alias("baseline_vehicles"),
        F.max(when(is_baseline, col("median"))).alias("baseline_seconds"),
    )
    delay_seconds = (col("median_seconds") - col("baseline_seconds")).cast("double")
    return metrics.withColumn("delay_hours", col("vehicles") * delay_seconds / 3600)


def _build_travel_time_histograms(
    affected_routes: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Build each window's travel time histogram and vehicle counts, reading only the dates needed.

    Rows outside the window are grouped into a bin with null metrics, marking the day as loaded.
    """
    days = comparison_days(collect_distinct_dates(affected_routes, "incident_date"))
    windows = expand_by_week(affected_routes).select(
        *_REPORT_ROUTE_KEYS,
        "weeks_back",
        "first_minute",
        "last_minute",
        date_sub("incident_date", col("weeks_back") * 7).alias("transit_date"),
    )
    in_window = col("minute_of_day").between(col("first_minute"), col("last_minute"))
    vehicles = F.sum(when(in_window, col("vehicles"))).alias("vehicles")
    return (
        lookup_join(
            minutes.where(build_date_filter(days)), windows, [*ROUTE, "transit_date"]
        )
        .groupBy(
            *_REPORT_ROUTE_KEYS,
            "weeks_back",
            when(in_window, col("min_travel_seconds")).alias("seconds"),
        )
        .agg(count("*").alias("count"), vehicles)
        .withColumn("is_baseline", col("weeks_back") > 0)
    )
