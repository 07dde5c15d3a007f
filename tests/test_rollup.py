import pytest

from tests.building import (
    DAY,
    DAY_BEFORE,
    to_multiset,
    minute,
    make_minutes_df,
    make_raw_df,
    stored,
)
from tollflow.operators import day_scans, rollup


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark,
        stored("00:00:00", 14, transit_date=DAY_BEFORE),
        stored("00:00:00", 16),
        stored("00:00:00", 10, destination=5),
        stored("00:00:59", 16, destination=5),
        stored("00:01:00", 0),
        stored("00:01:30", 16),
        stored("00:02:00", 0),
        stored("00:02:00", -3),
    )


OLDER_ROWS = [
    (13, 1, DAY_BEFORE, 0, 1, 14),
    (13, 5, DAY, 0, 2, 10),
    (13, 1, DAY, 0, 1, 16),
    (13, 1, DAY, 1, 2, 16),
]
LATEST_ROWS = [(13, 1, DAY, 2, 2, 0)]


def test_rollup_computes_count_and_min_positive_travel_time_per_minute(raw):
    assert to_multiset(rollup.roll_up(raw)) == to_multiset(OLDER_ROWS + LATEST_ROWS)


def test_merged_partial_rollups_match_full_rollup(raw):
    timed_df = raw.where("travel_seconds > 0")
    untimed_df = raw.where("travel_seconds <= 0")
    partial_rollups_df = rollup.roll_up(timed_df).union(rollup.roll_up(untimed_df))
    assert to_multiset(rollup.merge_minutes(partial_rollups_df)) == to_multiset(
        OLDER_ROWS + LATEST_ROWS
    )


@pytest.mark.parametrize(
    "hold_back, held", [(0, []), (1, LATEST_ROWS), (5, OLDER_ROWS + LATEST_ROWS)]
)
def test_latest_buckets_are_held_back(raw, hold_back, held):
    ready_df, held_df = rollup.split_newest(rollup.roll_up(raw), hold_back)
    assert to_multiset(held_df) == to_multiset(held)
    assert to_multiset(ready_df) == to_multiset(OLDER_ROWS + LATEST_ROWS) - to_multiset(
        held
    )


def test_transit_with_null_message_number_affects_travel_time_but_not_count(spark):
    rollup_df = rollup.roll_up(make_raw_df(spark, stored(travel=9, message_no=None)))
    assert to_multiset(rollup_df) == to_multiset([(13, 1, DAY, 600, 0, 9)])


def test_every_transit_is_bucketed_or_has_rejection_reason(spark):
    raw_df = make_raw_df(
        spark, stored(), stored("10:00"), stored(transit_date=None), stored(origin=None)
    )
    assert to_multiset(rollup.roll_up(raw_df), "vehicles") == to_multiset([1])
    assert to_multiset(rollup.unbucketed_transits(raw_df), "reason") == to_multiset(
        ["no_exit_time", "no_date", "no_route"]
    )


def test_oldest_minute_is_empty_when_earliest_bucket_has_no_route(spark, raw):
    assert to_multiset(rollup.oldest_minute(raw)) == to_multiset(OLDER_ROWS[:1])
    assert rollup.oldest_minute(
        make_raw_df(spark, stored("9:00:00", origin=None), stored())
    ).isEmpty()


def test_day_scans_sort_and_rank_rows_by_time(spark):
    times = ["9:00:00", "10:00:00", None, "10:00:00", "", "é", "10:00:00 "]
    raw_df = make_raw_df(spark, *map(stored, times), stored(transit_date=DAY_BEFORE))
    rows = day_scans.scan_raw_day(raw_df, DAY).collect()
    assert [row.transit_time for row in rows] == [None] + sorted(
        t for t in times if t is not None
    )
    assert [row.time_rank for row in rows] == [1, 2, 3, 3, 5, 6, 7]

    minutes_df = make_minutes_df(spark, *map(minute, [70_000, 5, None, -1, 5]))
    rows = day_scans.scan_minute_day(minutes_df, DAY).collect()
    ranked = [(row.time_rank, row.minute_of_day) for row in rows]
    assert ranked == [(1, None), (2, -1), (3, 5), (3, 5), (5, 70_000)]
