"""Jobs that rewrite stored tables in place: compaction, late merges and repairs.

Each job rewrites only the days that need it and can safely be interrupted and rerun. None touches
an uncommitted streaming batch, which is replayed when the stream resumes.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tollflow import schemas
from tollflow.functions.days import collect_distinct_dates
from tollflow.functions.transits import (
    HOME_STATION,
    is_eligible,
    all_not_null,
    travel_seconds_from_text,
)
from tollflow.operators.rollup import (
    MINUTE_KEY,
    is_valid_minute,
    merge_minutes,
    roll_up,
    roll_up_log,
)
from tollflow.operators.transits import filter_after_cursors, raw_rows
from tollflow.plans.csv_loading import REJECTED_LINES
from tollflow.plans.loading import minute_rewriter
from tollflow.session import materialize
from tollflow.sources.cursors import LoadCursors
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import Table
from tollflow.sources.warehouse import (
    HELD_MINUTES,
    QUARANTINED_MINUTES,
    ROUTE_MINUTES,
    TRANSITS,
    Warehouse,
)

_COMPACTED = "compacted"
_MERGED = "merged"


def compact_minutes(warehouse: Warehouse) -> None:
    """Compact the minute table to one row per route and minute, and quarantine invalid rows."""
    rewriter = minute_rewriter(warehouse)
    if days := _days_needing_rewrite(rewriter.table, _COMPACTED):
        with rewriter.rewrite(_COMPACTED, days) as (existing, load_id):
            rewriter.table.append(
                merge_minutes(existing.where(is_valid_minute())), load_id
            )
            warehouse.table(QUARANTINED_MINUTES).append(
                existing.where(~is_valid_minute()), load_id
            )


def compact_tables(warehouse: Warehouse, open_day: date | None = None) -> None:
    """Run :func:`compact_minutes`, then compact the raw, rejected and quarantine tables.

    The raw table is reduced to one load per day, without deduplication. Raw rows for ``open_day``,
    which a live load is still writing, are left for a later run.
    """
    compact_minutes(warehouse)
    for spec in (TRANSITS, REJECTED_LINES, QUARANTINED_MINUTES):
        rewriter = TableRewriter(warehouse, spec)
        partitions = rewriter.table.committed()
        rewriter.fold(
            [part for part in partitions if open_day is None or part.day != open_day]
        )


def merge_late_transits(
    log: DataFrame, warehouse: Warehouse, station: int | None = HOME_STATION
) -> None:
    """Merge transits not yet loaded into the raw and minute tables, with one minute row per key.

    The raw rows, minute rows, quarantined null-key rows and advanced cursors are committed
    atomically in a single rewrite. Transits with a null date are only quarantined.
    """
    rewriter = minute_rewriter(warehouse)
    cursors = LoadCursors(warehouse)
    late_transits = materialize(
        filter_after_cursors(log.where(is_eligible(station)), cursors.read())
    )
    if days := collect_distinct_dates(late_transits) | _days_needing_rewrite(
        rewriter.table, _COMPACTED, _MERGED
    ):
        with rewriter.rewrite(_MERGED, days) as (existing, load_id):
            combined = existing.select(*schemas.MINUTE.names).unionByName(
                roll_up_log(late_transits)
            )
            has_key = all_not_null(*MINUTE_KEY)
            rewriter.table.append(merge_minutes(combined.where(has_key)), load_id)
            warehouse.table(QUARANTINED_MINUTES).append(
                combined.where(~has_key), load_id
            )
            warehouse.table(TRANSITS).append(
                raw_rows(late_transits.where(all_not_null("transit_date"))), load_id
            )
            cursors.advance(late_transits, load_id)


def repair_travel(warehouse: Warehouse) -> DataFrame:
    """Recompute the raw table's travel times from its entry fields and rebuild the minute table.

    Returns an audit per station and date: counts of all rows, changed rows and rows with a positive
    travel time, plus the total travel time.
    """
    rewriter = TableRewriter(warehouse, TRANSITS)
    repaired_seconds = col("repaired")
    audit = materialize(
        rewriter.table.read()
        .withColumn("repaired", travel_seconds_from_text())
        .groupBy("station", "transit_date")
        .agg(
            count("*").alias("raw_rows"),
            count_if(~repaired_seconds.eqNullSafe(col("travel_seconds"))).alias(
                "changed_rows"
            ),
            count_if(repaired_seconds > 0).alias("timed_rows"),
            F.sum(repaired_seconds).alias("travel_total"),
        )
    )
    if days := collect_distinct_dates(audit.where(col("changed_rows") > 0)):
        with rewriter.rewrite("repaired", days) as (existing, load_id):
            repaired_transits = existing.withColumn(
                "travel_seconds", travel_seconds_from_text()
            )
            rewriter.table.append(repaired_transits, load_id, rebalance=False)
    build_minutes(rewriter.table.read(), warehouse)
    return audit


def build_minutes(raw: DataFrame, warehouse: Warehouse) -> None:
    """Replace the entire minute table, and any held buckets, with the rollup of ``raw``."""
    rewriter = minute_rewriter(warehouse)
    held_table = warehouse.table(HELD_MINUTES)
    with rewriter.change("rebuilt") as transaction:
        transaction.replace(rewriter.table, roll_up(raw))
        transaction.supersede(held_table, held_table.committed())


def _days_needing_rewrite(table: Table, *prefixes: str) -> set[date | None]:
    """Return days with multiple loads, or with a load whose ID matches none of ``prefixes``."""
    loads_by_day = defaultdict(list)
    for day, load_id in table.committed():
        loads_by_day[day].append(load_id)
    return {
        day
        for day, ids in loads_by_day.items()
        if len(ids) > 1 or not ids[0].startswith(prefixes)
    }
