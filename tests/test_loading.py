from datetime import date
from itertools import count

import pytest

from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    to_multiset,
    frame,
    make_log_df,
    make_log_row,
    minute,
    make_minutes_df,
    make_raw_df,
    stored,
)
from tests.stopping import Stopped, run_with_injected_failure
from tollflow import folders, schemas
from tollflow.plans import load_requests, loading
from tollflow.plans.extraction import EXTRACT_CURSORS, extract_new_transits
from tollflow.sources import csv_files
from tollflow.sources.dataset import Dataset
from tollflow.sources.landing import Landing
from tollflow.sources.tables import Table
from tollflow.sources.warehouse import ROUTE_MINUTES, STATION_MINUTES, TRANSITS

OLD_TRAVEL_SECONDS = 111
NEW_TRAVEL_SECONDS = 300


@pytest.fixture
def stocked(spark, warehouse):
    """Seed the transit and route-minute tables with one row each for two days and a null date."""
    days = [DAY_BEFORE, DAY, None]
    raw_df = make_raw_df(
        spark, *[stored(travel=OLD_TRAVEL_SECONDS, transit_date=day) for day in days]
    )
    minutes_df = make_minutes_df(
        spark, *[minute(5, travel=OLD_TRAVEL_SECONDS, transit_date=day) for day in days]
    )
    warehouse.table(TRANSITS).append(raw_df)
    warehouse.table(ROUTE_MINUTES).append(minutes_df)
    return warehouse


@pytest.fixture
def log(spark):
    """Return a log with one valid station 6 transit and rows that its load must filter out."""
    excluded_cases = [{"station": 7}, {"lane": 20}, {"advance_flag": 1}, {"lane": None}]
    return make_log_df(
        spark,
        *[
            make_log_row(n, travel=NEW_TRAVEL_SECONDS, **overrides)
            for n, overrides in enumerate([*excluded_cases, {}], 1)
        ]
    )


def assert_both_tables_match(warehouse, *expected_rows):
    raw_df = warehouse.table(TRANSITS).read()
    minutes_df = warehouse.table(ROUTE_MINUTES).read()
    assert to_multiset(raw_df, "transit_date", "travel_seconds") == to_multiset(
        expected_rows
    )
    assert to_multiset(minutes_df, "transit_date", "min_travel_seconds") == to_multiset(
        expected_rows
    )


def test_reload_is_idempotent_after_failure_at_any_step(stocked, log):
    for changes in count(1):
        failed = run_with_injected_failure(
            changes, lambda: loading.reload_day(log, stocked, DAY)
        )
        loading.reload_day(log, stocked, DAY)
        assert_both_tables_match(
            stocked,
            (DAY_BEFORE, OLD_TRAVEL_SECONDS),
            (DAY, NEW_TRAVEL_SECONDS),
            (None, OLD_TRAVEL_SECONDS),
        )
        if not failed:
            break
    assert changes > 4


@pytest.mark.parametrize("changes", range(1, 8))
def test_reload_is_atomic_across_both_tables(stocked, log, changes):
    assert run_with_injected_failure(
        changes, lambda: loading.reload_day(log, stocked, DAY)
    )
    visible_travel_seconds = stocked.table(TRANSITS).read([DAY]).first().travel_seconds
    assert_both_tables_match(
        stocked,
        (DAY_BEFORE, OLD_TRAVEL_SECONDS),
        (DAY, visible_travel_seconds),
        (None, OLD_TRAVEL_SECONDS),
    )


def test_backfill_clears_days_without_transits(stocked, log):
    loading.backfill(log, stocked, start=DAY_AFTER, today=DAY_AFTER)
    assert_both_tables_match(
        stocked,
        (DAY_BEFORE, OLD_TRAVEL_SECONDS),
        (DAY, OLD_TRAVEL_SECONDS),
        (None, OLD_TRAVEL_SECONDS),
    )
    loading.backfill(log, stocked, start=date(2000, 1, 1), today=DAY_AFTER)
    assert_both_tables_match(
        stocked, (DAY, NEW_TRAVEL_SECONDS), (None, OLD_TRAVEL_SECONDS)
    )


def test_delete_day_is_idempotent(stocked):
    loading.delete_day(stocked, DAY)
    loading.delete_day(stocked, DAY)
    assert_both_tables_match(
        stocked, (DAY_BEFORE, OLD_TRAVEL_SECONDS), (None, OLD_TRAVEL_SECONDS)
    )


def test_delete_day_also_deletes_from_network_tables(spark, warehouse):
    log_df = make_log_df(
        spark,
        make_log_row(1, day=DAY_BEFORE),
        make_log_row(2),
        make_log_row(3, origin=None),
    )
    loading.load_network(log_df, warehouse)
    loading.delete_day(warehouse, DAY)
    assert to_multiset(
        warehouse.table(STATION_MINUTES).read(), "transit_date"
    ) == to_multiset([DAY_BEFORE])
    assert warehouse.table(loading.UNBUCKETED_TRANSITS).read().isEmpty()


def test_log_with_schema_mismatch_is_rejected(spark, stocked, log, tmp_path):
    renamed_df = log.withColumnRenamed("lane", "booth")
    with pytest.raises(ValueError, match="lane should be bigint but is missing"):
        loading.load_network(renamed_df, stocked)
    assert_both_tables_match(
        stocked,
        (DAY_BEFORE, OLD_TRAVEL_SECONDS),
        (DAY, OLD_TRAVEL_SECONDS),
        (None, OLD_TRAVEL_SECONDS),
    )
    renamed_df.write.parquet(str(tmp_path / "transit_log.parquet"))
    with pytest.raises(ValueError, match="lane"):
        Dataset(spark, str(tmp_path)).read_checked("transit_log")


def test_load_network_overwrites_only_selected_dates(spark, warehouse):
    initial_rows = [
        make_log_row(1, day=DAY_BEFORE),
        make_log_row(2, origin=None),
        make_log_row(3, transit_date=None),
    ]
    loading.load_network(make_log_df(spark, *initial_rows), warehouse)
    loading.load_network(
        make_log_df(spark, make_log_row(4), make_log_row(5, station=7)),
        warehouse,
        [DAY],
    )

    minutes_df = warehouse.table(STATION_MINUTES).read()
    assert to_multiset(minutes_df, "station", "transit_date") == to_multiset(
        [(6, DAY_BEFORE), (6, DAY), (7, DAY)]
    )
    assert to_multiset(warehouse.table(TRANSITS).read(), "source_index") == to_multiset(
        [1, 3, 4, 5]
    )
    unbucketed_df = warehouse.table(loading.UNBUCKETED_TRANSITS).read()
    assert to_multiset(unbucketed_df, "source_index", "reason") == to_multiset(
        [(3, "no_date")]
    )


def test_print_only_request_does_not_delete_data(spark, stocked, log, tmp_path):
    requests = [
        (1, DAY_AFTER, "2018-5-22", False, True),
        (2, DAY, "2018-05-21", True, None),
        (3, DAY, "2018-05-22", True, False),
        (4, DAY, "yesterday", False, False),
    ]
    export_dir = str(tmp_path / "export")
    load_requests.run_load_requests(
        frame(spark, schemas.LOAD_REQUEST, requests), log, stocked, export_dir
    )

    assert_both_tables_match(
        stocked, (DAY, OLD_TRAVEL_SECONDS), (None, OLD_TRAVEL_SECONDS)
    )
    assert to_multiset(
        csv_files.read_lines(spark, export_dir), "file_name"
    ) == to_multiset(["transits_2018-05-22.csv"])
    rejected_df = stocked.table(load_requests.REJECTED_REQUESTS).read()
    assert to_multiset(rejected_df, "run_id", "reason") == to_multiset(
        [(3, "starts_after_yesterday"), (4, "bad_start_day")]
    )


def test_extract_reads_only_rows_after_per_date_cursor(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path))
    cursor_table = warehouse.table(EXTRACT_CURSORS)
    cursor_table.append(
        frame(spark, schemas.CURSOR, [(DAY, 3), (DAY, 2), (DAY, None), (None, 9)])
    )
    log_df = make_log_df(
        spark, make_log_row(1, day=DAY_BEFORE), make_log_row(3), make_log_row(4)
    )

    fetch_ids = [extract_new_transits(log_df, landing, warehouse) for _ in range(2)]

    assert (fetch_ids, landing.fetches()) == ([0, None], [0])
    assert to_multiset(landing.read(schemas.LOG, 0), "source_index") == to_multiset(
        [1, 4]
    )
    assert to_multiset(cursor_table.read()) == to_multiset([(DAY_BEFORE, 1), (DAY, 4)])


@pytest.mark.parametrize(
    "owner, step", [(folders, "publish"), (Table, "append"), (Table, "keep_only")]
)
def test_extract_retry_lands_each_row_exactly_once(
    spark, warehouse, tmp_path, owner, step
):
    def inject_failure(*_args, **_kwargs):
        raise Stopped

    landing = Landing(spark, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, inject_failure)
        extract_new_transits(make_log_df(spark, make_log_row(1)), landing, warehouse)
    extract_new_transits(
        make_log_df(spark, make_log_row(1), make_log_row(2)), landing, warehouse
    )
    assert to_multiset(
        spark.read.parquet(landing.folder), "source_index"
    ) == to_multiset([1, 2])
