"""Queries that create, read, delete from and maintain the raw and minute tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tollflow import schemas
from tollflow.functions.transits import total
from tollflow.operators import day_scans
from tollflow.operators.joins import union_all
from tollflow.operators.late_rows import repartition_for_date_write
from tollflow.plans import loading, maintenance
from tollflow.queries.defaults import (
    SOURCE_TABLE_NAMES,
    YESTERDAY,
    create_seeded_warehouse,
)
from tollflow.sources.cursors import LOAD_CURSORS
from tollflow.sources.dataset import Dataset
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS, Warehouse

# (label, table spec, travel time column) for each core table.
_CORE_TABLES = [
    ("raw", TRANSITS, "travel_seconds"),
    ("minutes", ROUTE_MINUTES, "min_travel_seconds"),
]


def create_and_append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate both tables, populate each with two appends, and aggregate them by date."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for _, spec, travel_col in _CORE_TABLES:
        df = data.read(SOURCE_TABLE_NAMES[spec.name])
        has_travel_time = (col(travel_col) > 0).eqNullSafe(True)
        warehouse.drop(spec)
        table = warehouse.table(spec)
        table.append(
            repartition_for_date_write(df.where(has_travel_time)), rebalance=False
        )
        table.create()
        table.append(
            repartition_for_date_write(df.where(~has_travel_time)), rebalance=False
        )
    return _aggregate_by_date(warehouse)


def delete_day(spark: SparkSession, data_dir: str, day: date = YESTERDAY) -> DataFrame:
    """Delete one day from both tables and aggregate the remaining rows by date."""
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir))
    loading.delete_day(warehouse, day)
    return _aggregate_by_date(warehouse)


def raw_day_scan(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY
) -> DataFrame:
    """Return one day of the raw table, ordered by time."""
    return day_scans.scan_raw_day(Dataset(spark, data_dir).read("stored_transits"), day)


def minute_day_scan(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY
) -> DataFrame:
    """Return one day of the minute table, ordered by time."""
    return day_scans.scan_minute_day(
        Dataset(spark, data_dir).read("stored_minutes"), day
    )


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute table from the stored transits, and return it."""
    warehouse = Warehouse.scratch(spark)
    maintenance.build_minutes(
        Dataset(spark, data_dir).read("stored_transits"), warehouse
    )
    return _minutes(warehouse)


def compact_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the minute table to one row per route and minute, and return it."""
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir), ROUTE_MINUTES)
    maintenance.compact_minutes(warehouse)
    return _minutes(warehouse)


def merge_late_transits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transits past the saved cursors into the minute table, and return it."""
    data = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(data, ROUTE_MINUTES)
    warehouse.table(LOAD_CURSORS).append(data.read("load_cursors"))
    maintenance.merge_late_transits(data.read("transit_log"), warehouse)
    return _minutes(warehouse)


def repair_stored_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw table's travel times and summarise the changes by station and date."""
    return maintenance.repair_travel(
        create_seeded_warehouse(Dataset(spark, data_dir), TRANSITS)
    )


def _minutes(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(ROUTE_MINUTES).read().select(*schemas.MINUTE.names)


def _aggregate_by_date(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.table(spec)
        .read()
        .groupBy(lit(label).alias("table_name"), "transit_date")
        .agg(count("*").alias("row_count"), total(travel_col).alias("travel_total"))
        for label, spec, travel_col in _CORE_TABLES
    )
