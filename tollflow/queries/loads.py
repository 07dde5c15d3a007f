"""Batch loads, extracts and exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tollflow import schemas
from tollflow.functions.transits import all_not_null, total
from tollflow.operators.transits import normalize_transits
from tollflow.plans import load_requests, loading
from tollflow.plans.csv_loading import REJECTED_LINES, load_csv
from tollflow.plans.extraction import EXTRACT_CURSORS, extract_new_transits
from tollflow.queries.defaults import (
    BACKFILL_START,
    TODAY,
    YESTERDAY,
    create_seeded_warehouse,
)
from tollflow.session import new_scratch_path
from tollflow.sources import csv_files
from tollflow.sources.dataset import Dataset
from tollflow.sources.landing import Landing
from tollflow.sources.warehouse import (
    ROUTE_MINUTES,
    STATION_MINUTES,
    TRANSITS,
    Warehouse,
)


def reload_day(spark: SparkSession, data_dir: str, day: date = YESTERDAY) -> DataFrame:
    """Overwrite one day in the raw and minute tables from the log, and return the raw table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    loading.reload_day(dataset.read_checked("transit_log"), warehouse, day)
    return warehouse.table(TRANSITS).read().select(*schemas.RAW.names)


def backfill_until_yesterday(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    today: date = TODAY,
) -> DataFrame:
    """Backfill every day from ``start`` through yesterday, and return the minute table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    loading.backfill(dataset.read_checked("transit_log"), warehouse, start, today)
    return warehouse.table(ROUTE_MINUTES).read().select(*schemas.MINUTE.names)


def backfill_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full log into empty tables, and return the minute aggregates for all stations."""
    warehouse = Warehouse.scratch(spark)
    loading.load_network(
        Dataset(spark, data_dir).read_checked("transit_log"), warehouse
    )
    return warehouse.table(STATION_MINUTES).read()


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates covered by each load request."""
    requests_df = Dataset(spark, data_dir).read("load_requests")
    return load_requests.covered_days(requests_df).select("run_id", "load_date")


def run_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests, and return request, row and vehicle counts per date."""
    dataset = Dataset(spark, data_dir)
    requests_df = dataset.read("load_requests")
    log_df = dataset.read_checked("transit_log")
    warehouse = create_seeded_warehouse(dataset)
    load_requests.run_load_requests(
        requests_df, log_df, warehouse, new_scratch_path(spark)
    )

    requested_days_df = load_requests.covered_days(requests_df).select(
        col("load_date").alias("transit_date"),
        when(col("only_print"), "exports").otherwise("reloads").alias("kind"),
    )
    raw_df = (
        warehouse.table(TRANSITS)
        .read()
        .select("transit_date", lit("raw_rows").alias("kind"))
    )
    minutes_df = (
        warehouse.table(ROUTE_MINUTES).read().withColumn("kind", lit("minute_rows"))
    )
    kinds = ["reloads", "exports", "raw_rows", "minute_rows"]
    return (
        minutes_df.unionByName(
            requested_days_df.unionByName(raw_df), allowMissingColumns=True
        )
        .where(all_not_null("transit_date"))
        .groupBy("transit_date")
        .agg(
            *[count_if(col("kind") == kind).alias(kind) for kind in kinds],
            total("vehicles").alias("vehicles"),
        )
    )


def extract_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transits after the saved cursors, advance the cursors, and return the landed rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing = Landing(spark, new_scratch_path(spark))
    warehouse.table(EXTRACT_CURSORS).append(dataset.read("load_cursors"))
    extract_new_transits(dataset.read("transit_log"), landing, warehouse)
    return normalize_transits(landing.read(schemas.LOG))


def export_day_csv(
    spark: SparkSession, data_dir: str, day: date = YESTERDAY
) -> DataFrame:
    """Export one day as CSV, and return the exported records as unparsed text."""
    export_dir = new_scratch_path(spark)
    loading.export_days(Dataset(spark, data_dir).read("transit_log"), export_dir, [day])
    return csv_files.read_lines(spark, export_dir).select("line_text")


def parse_transit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending CSV files into raw rows, and quarantine malformed lines."""
    lines_df = csv_files.read_lines(spark, _prepare_csv_folder(spark, data_dir))
    Warehouse.scratch(spark).table(REJECTED_LINES).append(csv_files.rejected(lines_df))
    return csv_files.parse_valid_lines(lines_df)


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending CSV files to the raw and minute tables, and return the minute table."""
    warehouse = create_seeded_warehouse(Dataset(spark, data_dir))
    load_csv(_prepare_csv_folder(spark, data_dir), warehouse)
    return warehouse.table(ROUTE_MINUTES).read().select(*schemas.MINUTE.names)


def _prepare_csv_folder(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_scratch_path(spark)
    csv_files.write_lines(Dataset(spark, data_dir).read("transit_lines"), csv_dir)
    return csv_dir
