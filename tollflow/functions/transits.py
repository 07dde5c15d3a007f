"""Expressions for identifying transits in the log and computing their travel times."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tollflow.functions.clock import clock_seconds, to_wall_seconds

# Default station for single-plaza jobs.
HOME_STATION = 6
# Lanes from this number up are service lanes.
FIRST_SERVICE_LANE = 20
# Longer trips indicate a mid-trip stop or a stale entry record, not slow traffic.
MAX_TRIP_SECONDS = 4 * 3600
# Traffic is slow when travel time exceeds this multiple of the usual time.
SLOW_FACTOR = 1.5


def all_not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_transit() -> Column:
    """Check whether a log row records a vehicle in a traffic lane; null if unknown."""
    return (col("lane") < FIRST_SERVICE_LANE) & (col("advance_flag") == 0)


def is_eligible(station: int | None = HOME_STATION) -> Column:
    """Check whether a row is a transit at ``station``, or at any non-null station if None."""
    at_station = (
        all_not_null("station") if station is None else col("station") == station
    )
    return at_station & is_transit()


def travel_seconds(
    exit_secs: Column | str = "transit_secs", entry_secs: Column | str = "entry_secs"
) -> Column:
    """Return the wall-clock seconds from entry to exit, or 0 if the entry record is invalid.

    An entry is valid if ``entry_status`` is 0 and ``obu_payment`` is anything but 0, which means
    no transponder. Negative results are kept because they indicate clock skew.
    """
    has_valid_entry = (col("entry_status") == 0) & ~col("obu_payment").eqNullSafe(0)
    elapsed = to_wall_seconds("transit_date", exit_secs) - to_wall_seconds(
        "entry_date", entry_secs
    )
    return coalesce(when(has_valid_entry, elapsed), lit(0))


def travel_seconds_from_text() -> Column:
    """Compute :func:`travel_seconds` from time strings, returning 0 if either is invalid."""
    return travel_seconds(clock_seconds("transit_time"), clock_seconds("entry_time"))


def min_positive(column: str) -> Column:
    """Return the group's minimum positive value, or 0 (unknown) if there is none."""
    return coalesce(F.min(when(col(column) > 0, col(column))), lit(0))


def total(column: Column | str) -> Column:
    """Return the group's sum, or 0 if every value is null."""
    return coalesce(F.sum(column), lit(0))
