"""Default dates and seed tables for the built-in queries."""

from datetime import date

from tollflow.operators.late_rows import repartition_for_date_write
from tollflow.sources.dataset import Dataset
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS, Warehouse

TODAY = date(2018, 5, 23)
YESTERDAY = date(2018, 5, 22)
BACKFILL_START = date(2018, 5, 15)
# The earliest anchor date that a dashboard user can select.
FIRST_ANCHOR = date(2018, 5, 15)

# Maps each warehouse table to the input table that holds its previously loaded rows.
SOURCE_TABLE_NAMES = {
    TRANSITS.name: "stored_transits",
    ROUTE_MINUTES.name: "stored_minutes",
}


def create_seeded_warehouse(dataset: Dataset, *specs: TableSpec) -> Warehouse:
    """Create a scratch warehouse and seed ``specs`` (default: the raw and minute tables)."""
    warehouse = Warehouse.scratch(dataset.spark)
    for spec in specs or (TRANSITS, ROUTE_MINUTES):
        warehouse.table(spec).append(
            repartition_for_date_write(dataset.read(SOURCE_TABLE_NAMES[spec.name])),
            rebalance=False,
        )
    return warehouse
