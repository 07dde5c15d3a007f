import pytest

from tests.building import (
    DAY,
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
from tollflow import schemas
from tollflow.operators.transits import latest_cursors
from tollflow.plans import maintenance
from tollflow.sources.cursors import LOAD_CURSORS
from tollflow.sources.rewrites import TableRewriter
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS

MEASURES = ["transit_date", "minute_of_day", "vehicles", "min_travel_seconds"]


@pytest.fixture
def minutes(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    rows = [minute(600, 2, 0), minute(600, None, 500), minute(600, origin=None)]
    table.append(
        make_minutes_df(spark, *rows, minute(7, 3, -1, transit_date=DAY_BEFORE))
    )
    return table


@pytest.mark.parametrize("changes", range(1, 7))
def test_compaction_recovers_from_failure_at_any_step(warehouse, minutes, changes):
    assert run_with_injected_failure(
        changes, lambda: maintenance.compact_minutes(warehouse)
    )
    maintenance.compact_minutes(warehouse)
    assert to_multiset(minutes.read(), *MEASURES) == to_multiset(
        [(DAY, 600, 2, 500), (DAY_BEFORE, 7, 3, 0)]
    )
    assert to_multiset(
        warehouse.table(maintenance.QUARANTINED_MINUTES).read(), "origin"
    ) == to_multiset([None])


def test_compaction_rewrites_only_days_with_new_loads(spark, warehouse, minutes):
    maintenance.compact_minutes(warehouse)
    compacted_partitions = minutes.partitions([DAY_BEFORE])
    minutes.append(make_minutes_df(spark, minute(600, 1, 400), minute(1440)))
    maintenance.compact_minutes(warehouse)
    assert to_multiset(minutes.read([DAY]), *MEASURES) == to_multiset(
        [(DAY, 600, 3, 400)]
    )
    assert minutes.partitions([DAY_BEFORE]) == compacted_partitions


def test_compaction_merges_loads_per_closed_day_and_preserves_duplicates(
    spark, warehouse
):
    raw_table = warehouse.table(TRANSITS)
    raw_df = make_raw_df(spark, stored(), stored(transit_date=DAY_BEFORE))
    for _ in range(5):
        raw_table.append(raw_df, rebalance=False)
    rows_before = to_multiset(raw_table.read())
    maintenance.compact_tables(warehouse, open_day=DAY)
    assert to_multiset(raw_table.read()) == rows_before and set(
        rows_before.values()
    ) == {5}
    assert to_multiset(day for day, _ in raw_table.partitions()) == {
        DAY_BEFORE: 1,
        DAY: 5,
    }


@pytest.mark.parametrize("changes", range(1, 9))
def test_merge_is_idempotent_after_failure_at_any_step(
    spark, warehouse, minutes, changes
):
    cursor_table = warehouse.table(LOAD_CURSORS)
    cursor_table.append(frame(spark, schemas.CURSOR, [(DAY, 1)]))
    log_df = make_log_df(
        spark,
        make_log_row(1),
        make_log_row(2, travel=450),
        make_log_row(3, 601),
        make_log_row(4, origin=None),
    )

    assert run_with_injected_failure(
        changes, lambda: maintenance.merge_late_transits(log_df, warehouse)
    )
    maintenance.merge_late_transits(log_df, warehouse)

    expected = [(DAY, 600, 3, 450), (DAY, 601, 1, 0), (DAY_BEFORE, 7, 3, 0)]
    assert to_multiset(minutes.read(), *MEASURES) == to_multiset(expected)
    assert warehouse.table(maintenance.QUARANTINED_MINUTES).read().count() == 2
    assert to_multiset(latest_cursors(cursor_table.read())) == to_multiset([(DAY, 4)])
    assert to_multiset(warehouse.table(TRANSITS).read(), "source_index") == to_multiset(
        [2, 3, 4]
    )


def test_transit_with_null_date_is_quarantined_once(spark, warehouse):
    log_df = make_log_df(spark, make_log_row(1), make_log_row(2, transit_date=None))
    for _ in range(2):
        maintenance.merge_late_transits(log_df, warehouse)
    quarantined_df = warehouse.table(maintenance.QUARANTINED_MINUTES).read()
    assert to_multiset(quarantined_df, *MEASURES) == to_multiset([(None, 600, 1, 0)])
    assert to_multiset(warehouse.table(ROUTE_MINUTES).read(), *MEASURES) == to_multiset(
        [(DAY, 600, 1, 0)]
    )


def test_rewrite_preserves_concurrent_append(spark, warehouse, minutes):
    with TableRewriter(warehouse, ROUTE_MINUTES).rewrite("copied", [DAY]) as (
        snapshot_df,
        load_id,
    ):
        minutes.append(make_minutes_df(spark, minute(700)))
        minutes.append(snapshot_df, load_id)
    assert to_multiset(minutes.read(), "minute_of_day") == {600: 3, 7: 1, 700: 1}


def test_failed_rewrite_rolls_back_immediately(warehouse, minutes):
    partitions_before = minutes.partitions()
    with pytest.raises(Stopped):
        with TableRewriter(warehouse, ROUTE_MINUTES).rewrite("copied") as (
            snapshot_df,
            load_id,
        ):
            minutes.append(snapshot_df, load_id)
            raise Stopped
    assert minutes.partitions() == partitions_before


def test_repair_travel_is_idempotent(spark, warehouse, minutes):
    raw_table = warehouse.table(TRANSITS)
    raw_table.append(
        make_raw_df(spark, stored(travel=None), stored(travel=600), stored("10:01", 5))
    )

    summary_columns = ["raw_rows", "changed_rows", "timed_rows", "travel_total"]
    assert to_multiset(
        maintenance.repair_travel(warehouse), *summary_columns
    ) == to_multiset([(3, 2, 2, 1200)])
    assert to_multiset(
        maintenance.repair_travel(warehouse), *summary_columns
    ) == to_multiset([(3, 0, 2, 1200)])
    expected = {("10:00:00", 600): 2, ("10:01", 0): 1}
    assert to_multiset(raw_table.read(), "transit_time", "travel_seconds") == expected
    assert to_multiset(minutes.read(), *MEASURES) == to_multiset([(DAY, 600, 2, 600)])
