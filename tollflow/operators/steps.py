"""Gap filling and rolling windows over the minutes of a day, computed on step intervals.

A daily series has a value for every minute from 00:11 to 23:59, but that value can only change
when a minute row enters or leaves the rolling window. A series is therefore represented as
*steps*: rows with a constant ``value`` from ``first_minute`` through ``last_minute``. Only steps
are shuffled and sorted; :func:`expand_to_minute_grid` builds the full grid after the last shuffle.

Each window partition holds one series for one day, a few thousand rows at most, so skew is not a
concern. Values are null only at the start of a day, until the rolling window is full.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tollflow.functions.clock import LAST_MINUTE
from tollflow.operators.joins import repartition_for_fanout

# A day's series starts at 00:11; earlier minutes are ignored.
FIRST_MINUTE = 11
# Trailing window lengths, in minutes.
INTENSITY_SPAN = 10
TRAVEL_SPAN = 5

# Each requested series gets a sentinel row just before the grid, which sorts ahead of its data.
_INITIAL_MINUTE = FIRST_MINUTE - 1


@dataclass(frozen=True)
class StepBuilder:
    """Builds steps for exactly the series in ``wanted``, including those without data.

    The columns of ``wanted`` form the series key. ``totals`` has at most one row per series and
    ``minute_of_day`` on the grid. ``together`` lists the partitioning columns; co-locating series
    saves a shuffle if they are combined later. ``size`` is the approximate row count of
    ``totals``, used to scale the number of partitions rather than their size.
    """

    totals: DataFrame
    wanted: DataFrame
    together: Sequence[str] | None = None
    size: int = 0

    @property
    def keys(self) -> list[str]:
        return self.wanted.columns

    def counts(self, span: int = 1) -> DataFrame:
        """Return the vehicle count over the trailing ``span`` minutes, treating gaps as 0.

        Each row is added to a running sum when it enters the window and subtracted when it leaves.
        The window is full from the minute the sentinel row leaves it.
        """
        minute = col("minute_of_day")
        vehicles = coalesce("vehicles", lit(0))
        changes = [
            struct(change_minute.alias("minute_of_day"), delta.alias("change"))
            for change_minute, delta in [(minute, vehicles), (minute + span, -vehicles)]
        ]
        deltas = self._opened(self.totals, "vehicles").select(
            *self.keys, inline(array(changes))
        )
        rolling_count = when(
            minute >= _INITIAL_MINUTE + span,
            F.sum("change").over(_cumulative_window(self.keys)),
        )
        return self._from_changes(deltas.where(minute <= LAST_MINUTE), rolling_count)

    def vehicles_per_hour(self, span: int = INTENSITY_SPAN) -> DataFrame:
        """Return the mean count over the trailing ``span`` minutes as an hourly rate."""
        return self.counts(span).withColumn("value", col("value") * 60.0 / span)

    def readings(self) -> DataFrame:
        """Forward-fill travel seconds within each day, with no staleness limit.

        Each step starts at the minute of its reading. A ``min_travel_seconds`` of 0 means missing.
        """
        seconds = col("min_travel_seconds")
        observations = self._opened(
            self.totals.where(seconds != 0), "min_travel_seconds"
        )
        return self._from_changes(observations, seconds)

    def fastest_seconds(self, span: int = TRAVEL_SPAN) -> DataFrame:
        """Return the rolling minimum of :meth:`readings` over the trailing ``span`` minutes.

        The result is null unless every minute in the window has a value. Each reading lasts at
        least a minute, so a window overlaps at most ``span - 1`` earlier readings, all of which
        have left it ``span - 1`` minutes later.
        """
        series_window = Window.partitionBy(*self.keys).orderBy("first_minute")
        running_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        first = col("first_minute")
        last = col("last_minute")
        value = col("value")
        helper_columns = {
            "_known_from": F.min(when(value.isNotNull(), first)).over(running_window)
        }
        minute, rolling_min = col("_minute"), value
        for offset in range(1, span):
            helper_columns[f"_value{offset}"] = lag(value, offset).over(series_window)
            helper_columns[f"_last{offset}"] = lag(last, offset).over(series_window)
            in_window = col(f"_last{offset}") > minute - span
            rolling_min = least(rolling_min, when(in_window, col(f"_value{offset}")))
        stable_from = least(first + (span - 1), last)
        return (
            self.readings()
            .withColumns(helper_columns)
            .withColumn("_minute", explode(sequence(first, stable_from)))
            .select(
                *self.keys,
                minute.alias("first_minute"),
                when(minute == stable_from, last)
                .otherwise(minute)
                .alias("last_minute"),
                when(minute - col("_known_from") >= span - 1, rolling_min).alias(
                    "value"
                ),
            )
        )

    def travel_minutes(self, span: int = TRAVEL_SPAN) -> DataFrame:
        """Return :meth:`fastest_seconds` converted to minutes."""
        return self.fastest_seconds(span).withColumn("value", col("value") / 60)

    def _opened(self, totals: DataFrame, measure: str) -> DataFrame:
        """Add a sentinel row per requested series and repartition to co-locate each series."""
        sentinels = self.wanted.withColumn("minute_of_day", lit(_INITIAL_MINUTE))
        measurements = totals.select(*sentinels.columns, measure)
        combined = measurements.unionByName(sentinels, allowMissingColumns=True)
        return repartition_for_fanout(
            combined, *(self.together or self.keys), size=self.size
        )

    def _from_changes(self, changes: DataFrame, value: Column) -> DataFrame:
        is_requested = (
            F.min("minute_of_day").over(_cumulative_window(self.keys))
            == _INITIAL_MINUTE
        )
        steps = _changes_to_steps(changes, self.keys, value=value, _wanted=is_requested)
        return steps.where("_wanted").drop("_wanted")


def expand_to_minute_grid(steps: DataFrame) -> DataFrame:
    """Explode each step into one row per ``minute_of_day`` it covers."""
    minutes = explode(sequence("first_minute", "last_minute"))
    return steps.withColumn("minute_of_day", minutes).drop(
        "first_minute", "last_minute"
    )


def pivot_series(
    steps: DataFrame, keys: Sequence[str], **series_filters: Column
) -> DataFrame:
    """Pivot the series that share ``keys`` into steps with one value column per series.

    Each filter is ``name=condition``, where the condition selects the steps of one series.
    """
    latest_values = {
        name: F.last(when(condition, col("value")), ignorenulls=True).over(
            _cumulative_window(keys)
        )
        for name, condition in series_filters.items()
    }
    return _changes_to_steps(
        steps.withColumnRenamed("first_minute", "minute_of_day"), keys, **latest_values
    )


def _minute_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("minute_of_day")


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return _minute_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _changes_to_steps(
    changes: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Convert each change to a step lasting until the next, keeping the last change per minute."""
    next_minute = lead("minute_of_day", 1, LAST_MINUTE + 1).over(_minute_window(keys))
    return changes.select(
        *keys,
        greatest("minute_of_day", lit(FIRST_MINUTE)).alias("first_minute"),
        (next_minute - 1).alias("last_minute"),
        *[value.alias(name) for name, value in values.items()],
    ).where(col("first_minute") <= col("last_minute"))
