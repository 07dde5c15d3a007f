"""Audit tests using small datasets with known faults and hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from tests.building import (
    DAY,
    DAY_AFTER,
    to_multiset,
    make_log_df,
    make_log_row,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
)
from tests.feeding import RestartingStreamJob
from tollflow.analytics import lanes, lateness, load_checks, quality
from tollflow.sources.warehouse import ROUTE_MINUTES, Warehouse
from tollflow.streaming import rollups
from tollflow.streaming.hold_back import MinutePublisher
from tollflow.streaming.online_load import start_online_load


def _make_busy_day_rows(day):
    """Return twelve rows per hour from 08:00 to 10:00, plus one row at 20:00."""
    return [
        minute(minute_of_day, transit_date=day)
        for minute_of_day in [*range(480, 600, 5), 1200]
    ]


def test_reports_long_gap_duplicated_hour_and_clock_reset(spark):
    days = [date(2018, 1, 1) + timedelta(days=offset) for offset in (0, 1, 42, 43)]
    rows = [row for day in days for row in _make_busy_day_rows(day)]
    rows += _make_busy_day_rows(days[0])[12:24] + [
        minute(70, transit_date=date(2000, 1, 1))
    ]
    suspect_loads_df = load_checks.find_suspect_loads(
        make_minutes_df(spark, *rows), make_single_plaza_topology(spark)
    )
    assert to_multiset(suspect_loads_df) == to_multiset(
        [
            (6, "repeated", datetime(2018, 1, 1, 9), datetime(2018, 1, 1, 10), 1),
            (6, "missing", datetime(2018, 1, 3, 8), datetime(2018, 2, 11, 10), 80),
            (6, "stray_date", datetime(2000, 1, 1, 1), datetime(2000, 1, 1, 2), 1),
        ]
    )


def test_predicted_missed_rows_match_streaming_jobs(spark, warehouse, tmp_path):
    rows = [
        make_log_row(0, minute_of_day)
        for minute_of_day in (600, 602, 600, 603, 600, 607, 603, 603)
    ]
    rows = [
        make_log_row(0, 604, lane=20),
        *rows,
        make_log_row(0, day=DAY_AFTER),
        make_log_row(0, 607),
    ]
    rows = [row | {"source_index": index} for index, row in enumerate(rows, 1)]
    predicted_df = lateness.wait_tradeoff(make_log_df(spark, *rows), waits=[2])
    assert to_multiset(
        predicted_df, "policy", "missed_rows", "row_count"
    ) == to_multiset([("hold_back", 1, 10), ("deadline", 2, 10)])

    deadline_warehouse = Warehouse.scratch(spark)
    hold_back_job = RestartingStreamJob(
        warehouse, tmp_path / "holding", start_online_load, hold_back=2
    )
    deadline_job = RestartingStreamJob(
        deadline_warehouse,
        tmp_path / "closing",
        rollups.start_deadline_rollup,
        deadline_minutes=2,
    )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda job: [job.feed(row) for row in rows],
                [hold_back_job, deadline_job],
            )
        )
    MinutePublisher(warehouse).flush()
    published_counts = to_multiset(
        warehouse.table(ROUTE_MINUTES).read(), "transit_date", "minute_of_day"
    )
    assert published_counts.total() - len(published_counts) == 1
    assert to_multiset(
        deadline_warehouse.table(rollups.REJECTED_TRANSITS).read(), "reason"
    ) == {"late": 2, "ahead": 1}


def test_lane_outage_requires_traffic_on_other_lanes(spark):
    idle_lane_rows = [
        make_log_row(0, minute_of_day, lane=1) for minute_of_day in (600, 629, 659, 700)
    ]
    active_lane_rows = [
        make_log_row(0, minute_of_day)
        for minute_of_day in [*range(601, 629), *range(630, 640), *range(660, 669)]
    ]
    columns = "lane", "start_secs", "end_secs", "other_transits"
    outages_df = lanes.lane_outages(
        make_log_df(spark, *idle_lane_rows, *active_lane_rows)
    )
    assert to_multiset(outages_df, *columns) == to_multiset(
        [(1, 629 * 60, 659 * 60, 10)]
    )


def test_detects_entry_clock_offset_across_hours(spark):
    deltas_by_lane = {1: (0, 10, -10, 0), 2: (120, 130, 110)}
    rows = [
        make_log_row(0, minute_of_day, baseline_seconds + delta, entry_lane=lane)
        for minute_of_day, baseline_seconds in [(480, 900), (780, 500)]
        for lane, deltas in deltas_by_lane.items()
        for delta in deltas
    ]
    offsets_df = quality.estimate_entry_clock_offsets(make_log_df(spark, *rows))
    assert to_multiset(
        offsets_df, "entry_lane", "trips", "offset_seconds"
    ) == to_multiset([(1, 8, -10), (2, 6, 110)])


def test_missing_message_numbers_are_grouped_into_ranges(spark):
    rows = [make_log_row(0, message_no=number) for number in (1, 2, 2, 5, 6, 9000)]
    gaps_df = quality.find_message_number_gaps(
        make_log_df(spark, *rows, make_log_row(0, lane=3, message_no=3))
    )
    assert to_multiset(gaps_df) == to_multiset(
        [(6, 2, DAY, 3, 4, 2), (6, 2, DAY, 7, 8999, 8993)]
    )
