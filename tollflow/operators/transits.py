"""Conversion of log rows to raw table rows, and cursors for reading the log incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when

from tollflow import schemas
from tollflow.functions.clock import (
    parse_minute_of_day,
    clock_seconds,
    clock_text,
    wall_seconds_to_timestamp,
    is_valid_time_string,
    minute_label,
    minute_of_day,
    to_wall_seconds,
)
from tollflow.functions.transits import (
    HOME_STATION,
    is_eligible,
    all_not_null,
    travel_seconds,
)


def dated_transits(log: DataFrame, station: int | None = HOME_STATION) -> DataFrame:
    """Return eligible transits with a non-null date, the input to an incremental load."""
    return log.where(is_eligible(station) & all_not_null("transit_date"))


def with_clock_text(log: DataFrame) -> DataFrame:
    """Add ``transit_time`` and ``entry_time`` by formatting the log's seconds as ``HH:MM:SS``."""
    return log.withColumns(
        {
            "transit_time": clock_text("transit_secs"),
            "entry_time": clock_text("entry_secs"),
        }
    )


def normalize_transits(log: DataFrame) -> DataFrame:
    """Convert log rows to the transit schema, keeping ``source_index``."""
    return with_clock_text(log).select("source_index", *schemas.TRANSIT.names)


def raw_rows(log: DataFrame) -> DataFrame:
    """Normalise log rows and add their travel time to match the raw table schema."""
    return with_clock_text(log).select(
        "source_index", *schemas.TRANSIT.names, travel_seconds().alias("travel_seconds")
    )


def timed_trips(log: DataFrame, max_seconds: int | None = None) -> DataFrame:
    """Return log rows whose ``travel_seconds`` is positive and at most ``max_seconds``, if set."""
    seconds = col("travel_seconds")
    is_valid = seconds > 0 if max_seconds is None else seconds.between(1, max_seconds)
    return log.withColumn("travel_seconds", travel_seconds()).where(is_valid)


def assign_minute_buckets(raw: DataFrame) -> DataFrame:
    """Filter to raw rows with a date and a valid exit time, and add ``minute_of_day``."""
    valid_transits = raw.where(
        all_not_null("transit_date") & is_valid_time_string("transit_time")
    )
    return valid_transits.withColumn(
        "minute_of_day", parse_minute_of_day("transit_time")
    )


def with_timestamps(raw: DataFrame) -> DataFrame:
    """Add ``exit_at``, ``entry_at`` and the exit minute to raw rows, null where parsing fails."""
    exit_secs = clock_seconds("transit_time")
    timestamped = raw.withColumns(
        {
            "exit_at": wall_seconds_to_timestamp(
                to_wall_seconds("transit_date", exit_secs)
            ),
            "entry_at": wall_seconds_to_timestamp(
                to_wall_seconds("entry_date", clock_seconds("entry_time"))
            ),
            "minute_of_day": when(
                all_not_null("transit_date"), minute_of_day(exit_secs)
            ),
        }
    )
    return timestamped.withColumn("minute_label", minute_label(col("minute_of_day")))


def high_water_marks(log: DataFrame, *keys: str) -> DataFrame:
    """Return the next cursor (the maximum source index) and row count per ``keys`` and date."""
    return log.groupBy(*keys, "transit_date").agg(
        F.max("source_index").alias("last_index"), count("*").alias("fetched_rows")
    )


def latest_cursors(cursors: DataFrame) -> DataFrame:
    """Return the highest saved cursor for each date."""
    return cursors.groupBy("transit_date").agg(F.max("last_index").alias("last_index"))


def advance_cursors(cursors: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the cursors advanced to cover the log rows in ``fetched``."""
    fetched_indexes = fetched.select(
        "transit_date", col("source_index").alias("last_index")
    )
    return latest_cursors(cursors.unionByName(fetched_indexes).dropna())


def filter_after_cursors(
    log: DataFrame, cursors: DataFrame, start: int | None = 0
) -> DataFrame:
    """Return log rows whose index exceeds their date's cursor. Null dates share one cursor.

    Dates without a saved cursor default to ``start``; if that is None, all their rows are returned.
    """
    cursor_lookup = broadcast(latest_cursors(cursors).toDF("cursor_date", "last_index"))
    cursor = coalesce("last_index", lit(start))
    return (
        log.join(cursor_lookup, expr("transit_date <=> cursor_date"), "left")
        .where(cursor.isNull() | (col("source_index") > cursor))
        .select(*log.columns)
    )
