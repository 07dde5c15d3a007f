"""Batch loader: replace, delete and export days of the raw and minute tables.

A load replaces its days atomically across all its tables, so a failure leaves either the old rows
or the new ones, and retrying is safe. The cursors for those days are set in the same transaction,
so a live load or late merge adds only rows that arrived afterwards.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tollflow import schemas
from tollflow.functions.days import Days, days_until_yesterday, build_date_filter
from tollflow.functions.transits import HOME_STATION, is_eligible
from tollflow.operators.late_rows import rebalance_late_rows
from tollflow.operators.rollup import roll_up, unbucketed_transits
from tollflow.operators.transits import raw_rows
from tollflow.schemas import require_schema
from tollflow.sources import csv_files
from tollflow.sources.cursors import LOAD_CURSORS, LoadCursors
from tollflow.sources.rewrites import RewriteTransaction, TableRewriter
from tollflow.sources.warehouse import (
    HELD_MINUTES,
    QUARANTINED_MINUTES,
    ROUTE_MINUTES,
    STATION_MINUTES,
    TRANSITS,
    UNBUCKETED_TRANSITS,
    Warehouse,
)

_DAILY_TABLES = (
    ROUTE_MINUTES,
    TRANSITS,
    HELD_MINUTES,
    STATION_MINUTES,
    UNBUCKETED_TRANSITS,
)


def minute_rewriter(warehouse: Warehouse) -> TableRewriter:
    """Return a rewriter for the minute table and all tables that must stay consistent with it."""
    return TableRewriter(warehouse, *_DAILY_TABLES, QUARANTINED_MINUTES, LOAD_CURSORS)


def reload_days(
    log: DataFrame, warehouse: Warehouse, days: Days, station: int | None = HOME_STATION
) -> None:
    """Overwrite ``days`` in the raw and minute tables with the station's transits from ``log``.

    A single job covers all days and reads the log once, after a preliminary scan of its dates if
    there are many days. Days without transits end up empty.
    """
    rewriter = minute_rewriter(warehouse)
    held_table = warehouse.table(HELD_MINUTES)
    with rewriter.change("reloaded") as transaction:
        loaded = _replace_raw(
            _filter_eligible_transits(log, days, station), warehouse, days, transaction
        )
        transaction.replace(rewriter.table, roll_up(loaded), days)
        transaction.supersede(held_table, held_table.committed(set(days) - {None}))


def reload_day(
    log: DataFrame, warehouse: Warehouse, day: date, station: int | None = HOME_STATION
) -> None:
    """Run :func:`reload_days` for a single day."""
    reload_days(log, warehouse, [day], station)


def backfill(
    log: DataFrame,
    warehouse: Warehouse,
    start: date,
    today: date,
    station: int | None = HOME_STATION,
) -> None:
    """Reload every day from ``start`` through yesterday. A start after yesterday is a no-op."""
    reload_days(log, warehouse, days_until_yesterday(start, today), station)


def load_network(
    log: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> None:
    """Load all stations' transits and per-station minute rollups for ``days`` (default: all)."""
    with minute_rewriter(warehouse).change("reloaded") as transaction:
        loaded = _replace_raw(
            _filter_eligible_transits(log, days, station=None),
            warehouse,
            days,
            transaction,
        )
        transaction.replace(
            warehouse.table(STATION_MINUTES), roll_up(loaded, "station"), days
        )
        transaction.replace(
            warehouse.table(UNBUCKETED_TRANSITS), unbucketed_transits(loaded), days
        )


def delete_day(warehouse: Warehouse, day: date) -> None:
    """Delete ``day``, if present, from every table that a load populates.

    The day's cursor is retained so that a late merge does not restore the deleted rows.
    """
    for spec in _DAILY_TABLES:
        warehouse.table(spec).delete_days([day])


def export_days(
    log: DataFrame,
    export_dir: str,
    days: Collection[date],
    station: int | None = HOME_STATION,
) -> None:
    """Export the transits that a reload of ``days`` would load as CSV to a new ``export_dir``."""
    csv_files.write_transits(_filter_eligible_transits(log, days, station), export_dir)


def _filter_eligible_transits(
    log: DataFrame, days: Days | None, station: int | None
) -> DataFrame:
    return require_schema(log, schemas.LOG).where(
        is_eligible(station) & build_date_filter(days)
    )


def _replace_raw(
    transits: DataFrame,
    warehouse: Warehouse,
    days: Days | None,
    transaction: RewriteTransaction,
) -> DataFrame:
    """Overwrite ``days`` in the raw table, reset their cursors and return the rows as written.

    Reading the rows back keeps the raw and minute tables consistent if the log grows mid-load.
    """
    table = warehouse.table(TRANSITS)
    transaction.replace(
        table, raw_rows(rebalance_late_rows(transits, days=days)), days, rebalance=False
    )
    loaded = table.read(loads=[transaction.load_id])
    LoadCursors(warehouse).restart(days, loaded, transaction)
    return loaded
