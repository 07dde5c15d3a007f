"""Time-of-day and wall-clock timestamp expressions.

All calculations use integer arithmetic on a date and the seconds since midnight, so results are
independent of the session time zone and daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    rlike,
    substring_index,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
HOURS_PER_DAY = 24
LAST_MINUTE = MINUTES_PER_DAY - 1


def floor_div(value: Column, divisor: int) -> Column:
    """Divide ``value`` by ``divisor``, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def wrap_seconds(seconds: Column | str) -> Column:
    """Wrap ``seconds`` into the range 0..86399. Whole days are dropped, not carried."""
    return pmod(seconds, lit(SECONDS_PER_DAY))


def minute_of_day(seconds: Column | str) -> Column:
    """Return the minute of day (0..1439) for the wrapped ``seconds``."""
    return (wrap_seconds(seconds) / 60).cast("int")


def hour_of_day(seconds: Column | str) -> Column:
    """Return the hour of day (0..23) for the wrapped ``seconds``."""
    return (wrap_seconds(seconds) / 3600).cast("int")


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("int").cast("string"), 2, "0")


def minute_label(minute: Column) -> Column:
    """Format a minute of day as ``HH:MM``."""
    return concat(_pad_two_digits(minute / 60), lit(":"), _pad_two_digits(minute % 60))


def clock_text(seconds: Column | str) -> Column:
    """Format the wrapped ``seconds`` as ``HH:MM:SS``, preserving nulls."""
    padded_seconds = _pad_two_digits(pmod(seconds, lit(60)))
    return concat(minute_label(minute_of_day(seconds)), lit(":"), padded_seconds)


def is_valid_time_string(text: Column | str) -> Column:
    """Check whether ``text`` is a valid ``H:M:S`` time, with one or two digits per field."""
    return rlike(text, lit(r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"))


def parse_minute_of_day(valid_text: Column | str) -> Column:
    """Parse the minute of day from a string that passed :func:`is_valid_time_string`."""
    hours = substring_index(valid_text, ":", 1)
    minutes = substring_index(substring_index(valid_text, ":", 2), ":", -1)
    return hours.try_cast("short") * 60 + minutes.try_cast("short")


def clock_seconds(text: Column | str) -> Column:
    """Parse an ``H:M:S`` string into seconds since midnight, or null if it is invalid."""
    seconds = substring_index(text, ":", -1).try_cast("short")
    return when(is_valid_time_string(text), parse_minute_of_day(text) * 60 + seconds)


def to_wall_seconds(day: Column | str, seconds: Column | str) -> Column:
    """Convert ``day`` and the wrapped ``seconds`` to wall-clock seconds since 1970-01-01 00:00."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY + wrap_seconds(seconds)


def wall_seconds_to_timestamp(wall_seconds: Column) -> Column:
    """Convert a :func:`to_wall_seconds` value to a timestamp without time zone."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * wall_seconds
    )


def wall_seconds_to_date(wall_seconds: Column) -> Column:
    """Convert a :func:`to_wall_seconds` value to a date."""
    return date_from_unix_date(floor_div(wall_seconds, SECONDS_PER_DAY).cast("int"))
