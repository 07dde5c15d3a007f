"""Traffic distribution across a station's lanes, and lane outage detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct

from tollflow.functions.clock import wrap_seconds
from tollflow.functions.transits import all_not_null
from tollflow.operators.joins import aggregate_high_cardinality, repartition_by_size
from tollflow.operators.transits import dated_transits

_STATION_DAY_KEYS = ["station", "transit_date"]


def lane_payment_mix(log: DataFrame) -> DataFrame:
    """Count each lane's daily transits by payment method, with shares of lane and station totals."""
    counts = (
        dated_transits(log, station=None)
        .groupBy(*_STATION_DAY_KEYS, "lane", "payment")
        .agg(count("*").alias("transits"))
    )
    lane_window = Window.partitionBy(*_STATION_DAY_KEYS).orderBy("lane")
    station_window = lane_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lane_total = F.sum("transits").over(
        lane_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    station_total = F.sum("transits").over(station_window)
    return counts.withColumns(
        {
            "payment_share": col("transits") / lane_total,
            "lane_share": lane_total / station_total,
        }
    )


def lane_outages(
    log: DataFrame, min_seconds: int = 1800, min_other_transits: int = 10
) -> DataFrame:
    """Find long gaps between a lane's transits while the station's other lanes had traffic.

    Traffic during a gap is a difference of the station's running count, so no range join is
    needed. Rows are pre-aggregated per lane and second, which bounds each station-day partition.
    """
    exits = dated_transits(
        log.where(all_not_null("transit_secs")), station=None
    ).select(*_STATION_DAY_KEYS, "lane", wrap_seconds("transit_secs").alias("end_secs"))
    counts = aggregate_high_cardinality(exits, exits.columns, count("*").alias("count"))
    station_window = Window.partitionBy(*_STATION_DAY_KEYS)
    time_window = station_window.orderBy("end_secs")
    running_counts = repartition_by_size(
        counts, *_STATION_DAY_KEYS, size=exits.count()
    ).withColumns(
        {
            "before": F.sum("count").over(
                time_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "through": F.sum("count").over(time_window),
        }
    )
    previous = lag(struct("lane", "end_secs", "through"))
    gaps = (
        running_counts.withColumn(
            "previous", previous.over(station_window.orderBy("lane", "end_secs"))
        )
        .where(col("previous.lane") == col("lane"))
        .select(
            *_STATION_DAY_KEYS,
            "lane",
            col("previous.end_secs").alias("start_secs"),
            "end_secs",
            (col("before") - col("previous.through")).alias("other_transits"),
        )
    )
    is_long_gap = col("end_secs") - col("start_secs") >= min_seconds
    return gaps.where(is_long_gap & (col("other_transits") >= min_other_transits))
