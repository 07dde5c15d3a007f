"""Repartition a log for date-partitioned writes without a full shuffle.

The log is in arrival order, so each task holds mostly one or two dates, plus a few late or misdated
rows from other dates. Writing it as is would create a small file per task for each of those dates.
Only those rows are shuffled, unless tasks hold more dates than they can write concurrently.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from tollflow.functions.days import Days
from tollflow.operators import joins
from tollflow.session import MAX_CONCURRENT_WRITERS, materialize

# Up to this many tasks, writing small files is cheaper than extra passes over the log.
TASK_COUNT_THRESHOLD = 64
# A task with at least this many rows for a date writes them without rebalancing.
MIN_ROWS_PER_FILE = 50_000


def rebalance_late_rows(
    log: DataFrame,
    few_tasks: int = TASK_COUNT_THRESHOLD,
    rows_worth_a_file: int = MIN_ROWS_PER_FILE,
    days: Days | None = None,
) -> DataFrame:
    """Rebalance by date the rows that fall outside their date's ``source_index`` range.

    The ranges are materialized first, so each row is selected exactly once even if the log grows
    between passes. The remaining rows go through :func:`repartition_for_date_write`.
    """
    if log.rdd.getNumPartitions() <= few_tasks:
        return repartition_for_date_write(log, days)
    index_ranges = broadcast(materialize(_index_ranges_by_date(log, rows_worth_a_file)))
    joined = log.join(index_ranges, "transit_date", "left")
    in_range = expr("(source_index BETWEEN first_index AND last_index) IS TRUE")
    on_time, late = (
        joined.where(cond).select(*log.columns) for cond in (in_range, ~in_range)
    )
    return repartition_for_date_write(on_time, days).union(
        late.hint("rebalance", "transit_date")
    )


def repartition_for_date_write(df: DataFrame, days: Days | None = None) -> DataFrame:
    """Repartition if needed to bound the rows each task sorts during a date-partitioned write.

    A task that reaches the concurrent writer limit sorts all its remaining rows. If too many rows
    are affected, they are range-partitioned by date, with large dates split across tasks. The check
    scans the date column, and is skipped if the data is known to cover only a few ``days``.
    """
    if days is not None and len(days) < MAX_CONCURRENT_WRITERS:
        return df
    row_count, rows_to_sort = (
        df.select("transit_date", spark_partition_id().alias("task"))
        .groupBy("task", "transit_date")
        .count()
        .groupBy("task")
        .agg(F.sum("count").alias("rows"), count("*").alias("dates"))
        .agg(
            F.sum("rows"),
            F.sum(when(col("dates") >= MAX_CONCURRENT_WRITERS, col("rows"))),
        )
        .first()
    )
    if (rows_to_sort or 0) <= joins.HELD_ROWS:
        return df
    num_partitions = max(
        ceil(row_count / joins.HELD_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(num_partitions, "transit_date", xxhash64(*df.columns))


def _index_ranges_by_date(log: DataFrame, min_rows: int) -> DataFrame:
    """Return each date's index range across tasks with at least ``min_rows`` rows of that date."""
    index = col("source_index")
    return (
        log.withColumn("task", spark_partition_id())
        .groupBy("task", "transit_date")
        .agg(
            count("*").alias("rows"),
            F.min(index).alias("low"),
            F.max(index).alias("high"),
        )
        .where(col("rows") >= min_rows)
        .groupBy("transit_date")
        .agg(F.min("low").alias("first_index"), F.max("high").alias("last_index"))
    )
