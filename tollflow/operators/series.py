"""Per-minute time series of vehicles per hour and travel time, for any scopes and dates.

Scopes and dates are key columns, so one job can process a whole network over any date range.
"""

from collections.abc import Collection
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, nullif, when

from tollflow.functions.clock import LAST_MINUTE
from tollflow.functions.days import (
    date_array,
    day_from_ordinal,
    collect_distinct_dates,
    build_date_filter,
)
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import all_not_null, total
from tollflow.operators.joins import Lookup, lookup_join
from tollflow.operators.steps import (
    FIRST_MINUTE,
    StepBuilder,
    expand_to_minute_grid,
    pivot_series,
)
from tollflow.operators.topology import SCOPE_KEY, Scopes

# Column names for a weekly comparison: the same weekday 0, 1 and 2 weeks back.
WEEK_COLUMNS = ("same_day", "week_before", "two_weeks_before")


class Metric(Enum):
    """The quantity a series measures: vehicles per hour, or travel time in minutes."""

    INTENSITY = "intensity"
    TRAVEL = "travel"

    def of(self, steps: StepBuilder) -> DataFrame:
        """Build the steps for this metric."""
        return (
            steps.vehicles_per_hour()
            if self is Metric.INTENSITY
            else steps.travel_minutes()
        )


def loaded_days(minutes: DataFrame) -> list[date]:
    """Return the distinct non-null dates in ``minutes``, sorted ascending."""
    return sorted(collect_distinct_dates(minutes) - {None})


def expand_by_day(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Explode each row into one row per ``transit_date`` in ``days``."""
    return df.withColumn("transit_date", explode(date_array(days)))


def comparison_days(anchors: Collection[date]) -> set[date]:
    """Return all dates needed for the weekly comparisons of ``anchors``."""
    weeks = range(len(WEEK_COLUMNS))
    return {
        day_from_ordinal(day.toordinal() - 7 * offset)
        for day in anchors
        for offset in weeks
    }


def expand_by_week(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``weeks_back`` offset of a weekly comparison."""
    return df.withColumn("weeks_back", explode(lit(list(range(len(WEEK_COLUMNS))))))


def filter_series_input(minutes: DataFrame, routes: DataFrame) -> DataFrame:
    """Filter to minute rows after 00:10 that have a date and a route listed in ``routes``."""
    after_cutoff = all_not_null("transit_date") & (col("minute_of_day") >= FIRST_MINUTE)
    distinct_routes = routes.select(*ROUTE).distinct()
    return lookup_join(minutes.where(after_cutoff), distinct_routes, ROUTE, "left_semi")


def nullify_unknown_times(minutes: DataFrame) -> DataFrame:
    """Set unknown (zero) travel times to null so they cannot mask known times in that minute."""
    return minutes.withColumn(
        "min_travel_seconds", nullif("min_travel_seconds", lit(0))
    )


def aggregate_readings(minutes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate total vehicles and minimum travel time by ``keys``, date and minute.

    The minimum includes zeros, so a single unknown time leaves the minute without a reading.
    """
    return minutes.groupBy(*keys, "transit_date", "minute_of_day").agg(
        total("vehicles").alias("vehicles"),
        F.min("min_travel_seconds").alias("min_travel_seconds"),
    )


def minute_totals(minutes: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`aggregate_readings` to rows that have a date and fall within the minute grid."""
    on_grid = col("minute_of_day").between(FIRST_MINUTE, LAST_MINUTE)
    return aggregate_readings(
        minutes.where(all_not_null("transit_date") & on_grid), *keys
    )


def scope_totals(minutes: DataFrame, routes: Lookup) -> DataFrame:
    """Compute :func:`minute_totals` per station and scope, using the ``routes`` of :class:`Scopes`.

    All shared columns form the join key. Minute rows with a ``station`` column therefore count only
    towards that station, while those without count towards every station that lists their route.
    """
    totals, _ = _scope_totals_with_input_count(minutes, routes)
    return totals


def _scope_totals_with_input_count(
    minutes: DataFrame, routes: Lookup
) -> tuple[DataFrame, int]:
    """Return :func:`scope_totals` and its input row count (one per minute row and scope)."""
    join_keys = [name for name in routes.rows.columns if name in minutes.columns]
    group_keys = [*SCOPE_KEY, "transit_date", "minute_of_day"]
    row_count = routes.joined_size(minutes, join_keys)
    return (
        minute_totals(
            routes.join_in_portions(minutes, join_keys, group_keys, row_count),
            *SCOPE_KEY,
        ),
        row_count,
    )


def scope_steps(
    minutes: DataFrame, scopes: Scopes, days: Collection[date]
) -> StepBuilder:
    """Return a builder with one series per scope and date in ``days``. Other dates are not read."""
    totals, row_count = _scope_totals_with_input_count(
        minutes.where(build_date_filter(days)), scopes.routes
    )
    return StepBuilder(totals, expand_by_day(scopes.listed, days), size=row_count)


def route_steps(minutes: DataFrame, routes: DataFrame) -> StepBuilder:
    """Return a builder with one series per distinct route and loaded day, regardless of station."""
    route_days = expand_by_day(routes.select(*ROUTE).distinct(), loaded_days(minutes))
    return StepBuilder(
        minute_totals(minutes.where(all_not_null(*ROUTE)), *ROUTE), route_days
    )


def day_series(
    minutes: DataFrame,
    scopes: Scopes,
    metric: Metric,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return a ``value`` per station, scope, date and minute, for all loaded days by default."""
    days = loaded_days(minutes) if days is None else days
    dense = expand_to_minute_grid(metric.of(scope_steps(minutes, scopes, days)))
    return dense.select(*SCOPE_KEY, "transit_date", "minute_of_day", "value")


def weekly_series(
    minutes: DataFrame, scopes: Scopes, metric: Metric, anchors: Collection[date]
) -> DataFrame:
    """Pivot each anchor's series and those from 1 and 2 weeks earlier into :data:`WEEK_COLUMNS`.

    Dates shared by several anchors are computed once. Dates with the same scope and weekday are
    colocated in one partition, so the pivot needs no extra shuffle. That partition holds one copy
    of each step per week offset and is sized accordingly.
    """
    daily = scope_steps(minutes, scopes, comparison_days(anchors))
    weekday = {"weekday": F.weekday("transit_date")}
    partition_keys = [*SCOPE_KEY, *weekday]
    totals = daily.totals.withColumns(weekday)
    scope_days = daily.wanted.withColumns(weekday)
    steps = StepBuilder(
        totals, scope_days, partition_keys, daily.size * len(WEEK_COLUMNS)
    )
    aligned_steps = (
        expand_by_week(metric.of(steps))
        .withColumn("anchor_date", date_add("transit_date", col("weeks_back") * 7))
        .where(build_date_filter(anchors, "anchor_date"))
    )
    week_filters = {
        name: col("weeks_back") == offset for offset, name in enumerate(WEEK_COLUMNS)
    }
    dense = expand_to_minute_grid(
        pivot_series(aligned_steps, [*partition_keys, "anchor_date"], **week_filters)
    )
    return dense.select(*SCOPE_KEY, "anchor_date", "minute_of_day", *WEEK_COLUMNS)


def zero_filled_counts(minutes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return vehicle counts per route and minute for every loaded day, filling gaps with 0."""
    dense = expand_to_minute_grid(route_steps(minutes, routes).counts())
    return dense.select(
        *ROUTE, "transit_date", "minute_of_day", col("value").alias("vehicles")
    )


def forward_filled_travel(minutes: DataFrame, routes: DataFrame) -> DataFrame:
    """Forward-fill each route's travel time by minute, including the minute it was observed."""
    readings = route_steps(minutes, routes).readings()
    timestamped = readings.withColumn(
        "reading_minute", when(all_not_null("value"), col("first_minute"))
    )
    return expand_to_minute_grid(timestamped).select(
        *ROUTE,
        "transit_date",
        "minute_of_day",
        col("value").alias("travel_seconds"),
        "reading_minute",
    )
