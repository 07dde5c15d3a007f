"""Data quality checks on the log: missing or duplicate messages, unlisted routes and clock skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    element_at,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tollflow.functions.clock import hour_of_day
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import (
    MAX_TRIP_SECONDS,
    is_transit,
    all_not_null,
    travel_seconds,
)
from tollflow.operators.joins import lookup_join
from tollflow.operators.quantiles import histogram_quantiles, with_median
from tollflow.operators.running import integer_blocks, with_preceding_aggregates
from tollflow.operators.topology import Topology
from tollflow.operators.transits import timed_trips
from tollflow.schemas import MESSAGE_COLUMNS
from tollflow.session import materialize

# Message numbers are grouped into pages of 2**12 consecutive values.
_PAGE_BITS = 12


def log_quality_report(log: DataFrame) -> DataFrame:
    """Count rows per station and date by the first travel time check they fail, if any."""
    outcome = (
        when(~is_transit().eqNullSafe(True), "filtered")
        .when(~all_not_null("transit_date", "transit_secs"), "no_exit_time")
        .when(~all_not_null(*ROUTE), "no_route")
        .when(~all_not_null("message_no"), "no_message_no")
        .when(col("obu_payment") == 0, "no_transponder")
        .when(~col("entry_status").eqNullSafe(0), "bad_entry")
        .when(~all_not_null("entry_date", "entry_secs"), "no_entry_time")
        .when(travel_seconds() <= 0, "not_positive")
        .otherwise("timed")
    )
    counts = log.groupBy("station", "transit_date", outcome.alias("outcome")).agg(
        count("*").alias("row_count")
    )
    station_day_window = Window.partitionBy("station", "transit_date")
    return counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(station_day_window)
    )


def find_duplicate_messages(log: DataFrame) -> DataFrame:
    """Return each duplicate message with its occurrence number and the first occurrence's index.

    Nearly all messages are unique, so counting hashes first leaves few rows to compare in full.
    Numbering stays parallel under skew, such as a lane that keeps resending one message.
    """
    hashed = log.withColumn("digest", xxhash64(*MESSAGE_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = lookup_join(hashed, duplicate_hashes, ["digest"], "left_semi").select(
        struct(*MESSAGE_COLUMNS).alias("message"),
        "source_index",
        lit(1).cast("long").alias("one"),
    )
    numbered = with_preceding_aggregates(
        materialize(candidates),
        ["message"],
        "source_index",
        integer_blocks("source_index"),
        first_index=(F.min, "source_index"),
        earlier=(F.sum, "one"),
    )
    return numbered.where(all_not_null("earlier")).select(
        "source_index",
        "first_index",
        (col("earlier") + 1).alias("copy_no"),
        "message.station",
        "message.lane",
        "message.transit_date",
    )


def find_message_number_gaps(log: DataFrame) -> DataFrame:
    """Find gaps in each lane's daily message number sequence, a sign of lost transits.

    Numbers are shuffled as sorted pages of bounded size, and a running maximum over the preceding
    pages gives the last number before each page.
    """
    sequence_keys = ["station", "lane", "transit_date"]
    pages = (
        log.where(all_not_null(*sequence_keys, "message_no"))
        .groupBy(*sequence_keys, shiftright("message_no", _PAGE_BITS).alias("page"))
        .agg(sort_array(collect_set("message_no")).alias("numbers"))
        .withColumn("greatest", element_at("numbers", -1))
    )
    blocks = integer_blocks("page")
    with_prev_max = with_preceding_aggregates(
        pages, sequence_keys, "page", blocks, last=(F.max, "greatest")
    )
    adjacent_pairs = with_prev_max.withColumn(
        "previous", concat(array("last"), "numbers")
    ).select(
        *sequence_keys,
        inline(arrays_zip("previous", "numbers")).alias("below", "above"),
    )
    prev_number = col("below")
    next_number = col("above")
    return adjacent_pairs.where(prev_number + 1 < next_number).select(
        *sequence_keys,
        (prev_number + 1).alias("first_missing"),
        (next_number - 1).alias("last_missing"),
        try_subtract(next_number - 1, prev_number).alias("missing_count"),
    )


def find_unlisted_routes(log: DataFrame, topology: Topology) -> DataFrame:
    """Find routes observed at a plaza but missing from its topology, and so from its reports."""
    observed_routes = materialize(
        log.where(is_transit() & all_not_null("station", *ROUTE))
        .groupBy("station", *ROUTE)
        .agg(
            count("*").alias("transits"),
            F.min("transit_date").alias("first_date"),
            F.max("transit_date").alias("last_date"),
        )
    )
    plaza_totals = (
        observed_routes.groupBy("station")
        .agg(F.sum("transits").alias("station_transits"))
        .join(topology.plazas, "station", "left_semi")
    )
    unlisted_routes = observed_routes.join(
        topology.routes(), ["station", *ROUTE], "left_anti"
    )
    return lookup_join(unlisted_routes, plaza_totals, ["station"]).select(
        "station",
        *ROUTE,
        "transits",
        (col("transits") / col("station_transits")).alias("share"),
        "first_date",
        "last_date",
    )


def estimate_entry_clock_offsets(log: DataFrame) -> DataFrame:
    """Estimate how many seconds each entry lane's clock lags the other lanes at its station.

    Each trip is compared with the median of all trips between the same two stations in the same
    hour, which controls for congestion. Each group is a histogram of at most 14,400 travel times
    per entry lane, regardless of traffic volume.
    """
    baseline_keys = ["station", "entry_station", "transit_date", "hour_of_day"]
    entry_keys = ["entry_station", "entry_lane"]
    histogram = (
        timed_trips(log.where(all_not_null("station", *entry_keys)), MAX_TRIP_SECONDS)
        .withColumn("hour_of_day", hour_of_day("transit_secs"))
        .groupBy(*baseline_keys, "entry_lane", "travel_seconds")
        .count()
    )
    residuals = (
        with_median(histogram, baseline_keys, "travel_seconds", "usual")
        .groupBy(*entry_keys, (col("travel_seconds") - col("usual")).alias("residual"))
        .agg(F.sum("count").alias("count"))
    )
    offsets = histogram_quantiles(residuals, entry_keys, "residual", offset_seconds=50)
    return offsets.withColumnRenamed("count", "trips")
