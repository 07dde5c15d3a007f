"""Queries on individual transits and their minute buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollflow.functions.days import format_date
from tollflow.operators import rollup
from tollflow.operators.transits import (
    dated_transits,
    high_water_marks,
    raw_rows,
    with_timestamps,
)
from tollflow.sources.dataset import Dataset


def derive_travel_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised times and travel time for each log row."""
    return raw_rows(Dataset(spark, data_dir).read("transit_log")).select(
        "source_index",
        "transit_time",
        format_date(col("entry_date")).alias("entry_day"),
        "entry_time",
        "travel_seconds",
    )


def transit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit and entry timestamps and minute bucket for each stored transit."""
    return with_timestamps(Dataset(spark, data_dir).read("stored_transits")).select(
        "station",
        "lane",
        "message_no",
        "exit_at",
        "entry_at",
        "minute_of_day",
        "minute_label",
    )


def ingest_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark (the next load cursor) for each station and date."""
    transits = dated_transits(
        Dataset(spark, data_dir).read("transit_log"), station=None
    )
    return high_water_marks(transits, "station")


def active_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty minute buckets, flagging those a live load would still buffer."""
    return rollup.active_minutes(Dataset(spark, data_dir).read("stored_transits"))


def oldest_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-route totals for the earliest bucket, which is the next to be published."""
    return rollup.oldest_minute(Dataset(spark, data_dir).read("stored_transits"))
