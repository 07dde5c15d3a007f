"""Statistics over the full log, computed from fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tollflow.functions.days import Days
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import is_transit, all_not_null, total
from tollflow.operators.transits import timed_trips
from tollflow.schemas import BIGINT, DATE, build_schema
from tollflow.session import materialize
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import Warehouse

TRAVEL_SKETCHES = TableSpec(
    "travel_sketches",
    build_schema(
        origin=BIGINT,
        destination=BIGINT,
        transit_date=DATE,
        trips=BIGINT,
        sketch=BinaryType(),
    ),
)

# A KLL sketch of this size takes under 20 KB and has a rank error of about 0.35%.
_KLL_SIZE = 800
# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
_HLL_BITS = 14
_ROUTE_COUNTERS = 1 << 14


def store_travel_sketches(
    log: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> None:
    """Write a KLL sketch of travel times per route and date, for ``days`` or the full log."""
    sketches = (
        timed_trips(log.where(is_transit() & all_not_null(*ROUTE)))
        .groupBy(*ROUTE, "transit_date")
        .agg(
            count("*").alias("trips"),
            kll_sketch_agg_bigint("travel_seconds", _KLL_SIZE).alias("sketch"),
        )
    )
    TableRewriter(warehouse, TRAVEL_SKETCHES).replace(sketches, days)


def estimate_travel_percentiles(
    warehouse: Warehouse,
    days: Days | None = None,
    percentiles: tuple[int, ...] = (50, 85, 95),
) -> DataFrame:
    """Estimate each route's travel-time percentiles over ``days`` from the stored sketches."""
    merged_sketches = (
        warehouse.table(TRAVEL_SKETCHES)
        .read(days)
        .groupBy(*ROUTE)
        .agg(
            F.sum("trips").alias("trips"),
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        .cast("double")
        .alias(f"p{percentile}_seconds")
        for percentile in percentiles
    ]
    return merged_sketches.select(*ROUTE, "trips", *estimates)


def estimate_daily_distinct_counts(log: DataFrame) -> DataFrame:
    """Return each date's row count and approximate distinct counts of messages and work keys."""

    def approx_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _HLL_BITS))

    message_key = ["station", "lane", "message_no"]
    work_key = col("work_key")
    return (
        log.where(all_not_null("transit_date"))
        .groupBy("transit_date")
        .agg(
            count("*").alias("row_count"),
            approx_distinct(
                when(all_not_null(*message_key), xxhash64(*message_key))
            ).alias("distinct_messages"),
            approx_distinct(when(work_key != "", xxhash64(work_key))).alias(
                "distinct_work_keys"
            ),
        )
    )


def find_busiest_routes(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the routes with at least ``min_share`` of all transits, without counting every route.

    The first pass hashes routes into a fixed number of buckets. A heavy hitter's bucket always
    meets the threshold, and at most ``1 / min_share`` buckets can, so the second pass counts only
    the routes in those buckets. There are no false negatives, and the returned counts are exact.
    """
    bucket = pmod(xxhash64(*ROUTE), lit(_ROUTE_COUNTERS)).alias("counter")
    transits = log.where(is_transit() & all_not_null(*ROUTE)).select(*ROUTE, bucket)
    bucket_counts = materialize(transits.groupBy("counter").count())
    (total_transits,) = bucket_counts.agg(total("count")).first()
    meets_threshold = try_divide("count", lit(total_transits)) >= min_share
    return (
        transits.join(
            broadcast(bucket_counts.where(meets_threshold)), "counter", "left_semi"
        )
        .groupBy(*ROUTE)
        .count()
        .where(meets_threshold)
        .select(
            *ROUTE,
            col("count").alias("estimated_transits"),
            lit(total_transits).cast("long").alias("total_transits"),
        )
    )
