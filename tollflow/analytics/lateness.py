"""Analysis of late-arriving transits, used to choose how long a live load should wait for them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tollflow.functions.clock import to_wall_seconds, floor_div
from tollflow.functions.scopes import ROUTE
from tollflow.functions.transits import is_eligible, all_not_null
from tollflow.operators.joins import lookup_join, union_all
from tollflow.operators.rollup import (
    DEVIATIONS_AHEAD,
    HOLD_BACK_BUCKETS,
    MIN_ARRIVALS,
    RECENT_ARRIVALS,
    SECONDS_AHEAD,
)
from tollflow.operators.running import (
    integer_blocks,
    smallest_elements,
    with_preceding_aggregates,
)
from tollflow.session import materialize

CANDIDATE_WAITS = (1, 2, 5, 10, 30, 60)

# A station's arrivals are partitioned into blocks of 2**_BLOCK_BITS that overlap by a few rows.
_BLOCK_BITS = 10


def with_lateness(log: DataFrame) -> DataFrame:
    """Compute ``late_minutes`` for each row that has a station and an exit time.

    Lateness is how far the row's minute lags the latest one received from its station so far.
    """
    arrivals = log.where(
        all_not_null("station", "transit_date", "transit_secs")
    ).select(
        "station",
        "transit_date",
        "source_index",
        floor_div(to_wall_seconds("transit_date", "transit_secs"), 60).alias("minute"),
    )
    blocks = integer_blocks("source_index")
    with_latest = with_preceding_aggregates(
        arrivals, ["station"], "source_index", blocks, newest=(F.max, "minute")
    )
    lateness = greatest("newest", "minute") - col("minute")
    return with_latest.select("station", "transit_date", lateness.alias("late_minutes"))


def late_arrival_profile(
    log: DataFrame, very_late_minutes: int = HOLD_BACK_BUCKETS
) -> DataFrame:
    """Return late and very late row counts and the maximum lateness per station and date."""
    lateness = col("late_minutes")
    return (
        with_lateness(log)
        .groupBy("station", "transit_date")
        .agg(
            count("*").alias("row_count"),
            count_if(lateness > 0).alias("late_rows"),
            count_if(lateness >= very_late_minutes).alias("very_late_rows"),
            F.max(lateness).alias("max_late_minutes"),
        )
    )


def wait_tradeoff(log: DataFrame, waits: Sequence[int] = CANDIDATE_WAITS) -> DataFrame:
    """Count transits that would miss their minute bucket, per station, ``policy`` and ``wait``.

    ``hold_back`` waits for that many newer non-empty buckets, and a late transit adds another
    minute row. ``deadline`` waits that many minutes of event time, and a late transit is rejected.
    The counts assume a load that fetches row by row, so they are an upper bound for larger batches.
    """
    event_seconds = to_wall_seconds("transit_date", "transit_secs")
    arrivals = materialize(
        log.where(
            is_eligible(None) & all_not_null("transit_date", "transit_secs")
        ).select(
            "station",
            "source_index",
            event_seconds.alias("second"),
            floor_div(event_seconds, 60).alias("minute"),
            all_not_null(*ROUTE).alias("routed"),
        )
    )
    lateness_by_policy = union_all(
        df.select("station", lit(policy).alias("policy"), "lead")
        for policy, df in [
            ("hold_back", _count_newer_buckets(arrivals, max(waits))),
            ("deadline", _compute_minutes_since_bucket_end(arrivals.where("routed"))),
        ]
    )
    missed_counts = [
        struct(
            lit(wait).alias("wait"), count_if(col("lead") >= wait).alias("missed_rows")
        )
        for wait in waits
    ]
    return (
        lateness_by_policy.groupBy("station", "policy")
        .agg(count("*").alias("row_count"), array(*missed_counts).alias("outcomes"))
        .select("station", "policy", inline("outcomes"), "row_count")
        .withColumn("missed_share", col("missed_rows") / col("row_count"))
    )


def _count_newer_buckets(arrivals: DataFrame, max_wait: int) -> DataFrame:
    """Count the newer buckets opened before each routed transit arrived, capped at ``max_wait``.

    Each bucket needs only the smallest first indexes of newer buckets, which a prefix scan finds.
    """
    buckets = arrivals.groupBy("station", "minute").agg(
        array(F.min("source_index")).alias("opening"), (-col("minute")).alias("age")
    )
    blocks = [shiftright("age", bits) for bits in (15, 10, 5)]
    earliest_agg = smallest_elements(max_wait), "opening"
    scanned = with_preceding_aggregates(
        buckets, ["station"], "age", blocks, openings=earliest_agg
    )
    newer_count = size(
        F.filter("openings", lambda first_index: first_index < col("source_index"))
    )
    joined = lookup_join(
        arrivals.where("routed"), materialize(scanned), ["station", "minute"]
    )
    return joined.withColumn("lead", newer_count)


def _compute_minutes_since_bucket_end(arrivals: DataFrame) -> DataFrame:
    """Compute whole minutes from the end of each transit's bucket to the latest plausible exit.

    As in the deadline rollup, an outlier far ahead of recent arrivals does not advance event time.
    """
    blocks = integer_blocks("source_index")
    with_ones = arrivals.withColumn("one", lit(1))
    numbered = with_preceding_aggregates(
        with_ones, ["station"], "source_index", blocks, place=(F.sum, "one")
    )
    row_index = coalesce("place", lit(0))
    current_block, overlap_block = (
        shiftright(row_index + offset, _BLOCK_BITS) for offset in (0, RECENT_ARRIVALS)
    )
    recent_window = (
        Window.partitionBy("station", "stretch")
        .orderBy("source_index")
        .rowsBetween(1 - RECENT_ARRIVALS, 0)
    )
    median_abs_deviation = _lower_median(
        transform("recent", lambda ts: F.abs(ts - col("middle")))
    )
    upper_bound = (
        col("middle") + DEVIATIONS_AHEAD * median_abs_deviation + SECONDS_AHEAD
    )
    latest_valid_time = array_max(F.filter("recent", lambda ts: ts <= col("limit")))
    # Wrapping the bound in a generator evaluates it once per row, not once per recent arrival.
    event_times = materialize(
        numbered.withColumn("stretch", explode(sequence(current_block, overlap_block)))
        .withColumn("recent", collect_list("second").over(recent_window))
        .where(col("stretch") == current_block)
        .withColumn("middle", _lower_median(col("recent")))
        .withColumn("limit", explode(array(upper_bound)))
        .withColumn("clock", when(size("recent") >= MIN_ARRIVALS, latest_valid_time))
        .select("station", "source_index", "minute", "clock")
    )
    with_latest = with_preceding_aggregates(
        event_times, ["station"], "source_index", blocks, newest=(F.max, "clock")
    )
    return with_latest.withColumn(
        "lead", floor_div(col("newest"), 60) - col("minute") - 1
    )


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))
