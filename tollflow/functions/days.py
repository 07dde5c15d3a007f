"""Date utilities: strict parsing, ranges and partition-pruning filters."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import total_ordering
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, unix_date, weekday, when

# A collection of dates, where None matches rows with a null date.
Days = Collection[date | None]

# Sentinel value for a missing date in CSV files.
MISSING_DATE = "0000-00-00"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_MIN_RANGE_DAYS = 16
# Length of the Gregorian calendar cycle, in years and in days.
_CYCLE_YEARS, _CYCLE_DAYS = 400, 146_097
_EPOCH = date(1970, 1, 1)


@total_ordering
@dataclass(frozen=True)
class OutOfRangeDate:
    """An ordinal-based substitute for ``date`` for years outside 1..9999, which Spark allows."""

    ordinal: int

    def toordinal(self) -> int:
        return self.ordinal

    def isoformat(self) -> str:
        cycles, day_offset = divmod(self.ordinal - 1, _CYCLE_DAYS)
        equivalent_date = date.fromordinal(day_offset + 1)
        year = equivalent_date.year + cycles * _CYCLE_YEARS
        return (f"{year:+05d}" if year else "0000") + equivalent_date.isoformat()[4:]

    def __lt__(self, other: date) -> bool:
        return self.ordinal < other.toordinal()


def day_from_ordinal(ordinal: int) -> date | OutOfRangeDate:
    """Convert an ordinal to a date, where 0001-01-01 is day 1."""
    is_in_range = 1 <= ordinal <= date.max.toordinal()
    return date.fromordinal(ordinal) if is_in_range else OutOfRangeDate(ordinal)


def day_from_iso(text: str) -> date | OutOfRangeDate:
    """Parse a ``Y-M-D`` string whose year may be signed and have any number of digits."""
    year, month, day = map(int, text.rsplit("-", 2))
    cycles, year_offset = divmod(year - 1, _CYCLE_YEARS)
    return day_from_ordinal(
        date(year_offset + 1, month, day).toordinal() + cycles * _CYCLE_DAYS
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``Y-M-D`` date (4, 1-2 and 1-2 digits), returning null for other input."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def format_date(day: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``, or ``0000-00-00`` if it is null."""
    return coalesce(day.cast("string"), lit(MISSING_DATE))


def days_until_yesterday(start: date, today: date) -> list[date]:
    """Return the dates from ``start`` up to but excluding ``today``; the list may be empty."""
    return [start + timedelta(days=offset) for offset in range((today - start).days)]


def build_date_filter(days: Days | None, column: str = "transit_date") -> Column:
    """Build a predicate for ``column`` being in ``days``; ``days=None`` matches every row.

    The predicate uses only literals, so it supports partition pruning and Parquet and JDBC
    pushdown. Long runs of consecutive dates become ranges to keep it short for multi-year
    backfills.
    """
    if days is None:
        return lit(True)
    date_col = col(column)
    predicate = date_col.isNull() if None in days else lit(False)
    individual_days = []
    indexed_days = enumerate(sorted(set(days) - {None}))
    for _, pairs in groupby(
        indexed_days, key=lambda pair: pair[1].toordinal() - pair[0]
    ):
        run = [day for _, day in pairs]
        if len(run) < _MIN_RANGE_DAYS:
            individual_days += run
        else:
            predicate |= date_col.between(date_literal(run[0]), date_literal(run[-1]))
    return predicate | date_col.isin([date_literal(day) for day in individual_days])


def date_literal(day: date) -> Column:
    """Return ``day`` as a SQL date literal, avoiding time zone and calendar conversions."""
    return expr(f"DATE '{day.isoformat()}'")


def collect_distinct_dates(
    df: DataFrame, column: str = "transit_date"
) -> set[date | None]:
    """Collect the distinct dates in ``df``. The date range, not the row count, bounds the size."""
    epoch_days = df.select(unix_date(column)).distinct().collect()
    return {
        None if n is None else day_from_ordinal(_EPOCH.toordinal() + n)
        for (n,) in epoch_days
    }


def date_array(days: Collection[date]) -> Column:
    """Return ``days`` as a sorted, deduplicated array literal."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return expr(f"CAST(array({literals}) AS array<date>)")


def is_weekend(day: Column | str) -> Column:
    """Check whether ``day`` is a Saturday or Sunday."""
    return weekday(day) >= 5
