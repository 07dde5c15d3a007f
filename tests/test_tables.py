import pytest
from pyspark.sql.functions import date_from_unix_date, explode, lit

from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    to_multiset,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
    make_raw_df,
    stored,
)
from tests.stopping import run_with_injected_failure
from tollflow import schemas
from tollflow.functions.days import collect_distinct_dates
from tollflow.functions.scopes import ScopeLevel
from tollflow.operators.rollup import merge_minutes
from tollflow.operators.series import Metric, day_series
from tollflow.sources.rewrites import ConcurrentRewriteError, TableRewriter
from tollflow.sources.tables import Table, TableSpec
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS, Warehouse


def test_append_preserves_all_rows(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        stored(travel=14),
        stored(travel=14),
        stored(None, None, transit_date=None),
    )
    minutes_df = make_minutes_df(spark, minute(0, 1, 2), minute(0, 6, 7))
    for spec, df in [(TRANSITS, raw_df), (ROUTE_MINUTES, minutes_df)]:
        warehouse.table(spec).append(df)
        warehouse.table(spec).append(df)
        assert to_multiset(warehouse.table(spec).read(), *df.columns) == to_multiset(
            df.union(df)
        )


def test_reopen_preserves_rows_and_drop_removes_them(spark, warehouse):
    warehouse.drop(ROUTE_MINUTES)
    warehouse.table(ROUTE_MINUTES).append(make_minutes_df(spark, minute(1)))
    reopened = Warehouse.open(spark, warehouse.database)
    assert reopened.table(ROUTE_MINUTES).read().count() == 1
    reopened.drop(ROUTE_MINUTES)
    assert reopened.table(ROUTE_MINUTES).read().isEmpty()


def test_append_with_same_load_id_overwrites_previous_attempt(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    for load_id, minute_of_day in [("first", 1), ("second", 2), ("second", 3)]:
        table.append(make_minutes_df(spark, minute(minute_of_day)), load_id)
    assert to_multiset(table.read(), "minute_of_day") == to_multiset([1, 3])


def test_replace_leaves_other_days_unchanged(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    days = [DAY_BEFORE, DAY, DAY_AFTER, None]
    table.append(make_minutes_df(spark, *[minute(1, transit_date=day) for day in days]))
    untouched_partitions = table.partitions([DAY_BEFORE])

    replacement_df = make_minutes_df(
        spark, minute(2), minute(2, transit_date=DAY_BEFORE)
    )
    TableRewriter(warehouse, ROUTE_MINUTES).replace(replacement_df, days[1:])

    assert to_multiset(table.read(), "transit_date", "minute_of_day") == to_multiset(
        [(DAY_BEFORE, 1), (DAY, 2)]
    )
    assert table.partitions([DAY_BEFORE]) == untouched_partitions


def test_replace_preserves_existing_rows_when_source_fails(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    table.append(make_minutes_df(spark, minute(1)))
    failing_df = table.read().selectExpr(
        "* EXCEPT (vehicles)", "vehicles div 0 AS vehicles"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        TableRewriter(warehouse, ROUTE_MINUTES).replace(failing_df, [DAY])
    assert table.read().count() == 1


def test_conflicting_rewrite_fails_without_applying_changes(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    table.append(make_minutes_df(spark, minute(1)))
    with pytest.raises(ConcurrentRewriteError), TableRewriter(
        warehouse, ROUTE_MINUTES
    ).change("slow") as change:
        change.replace(table, make_minutes_df(spark, minute(2)), [DAY])
        other_day_df = make_minutes_df(spark, minute(3, transit_date=DAY_AFTER))
        TableRewriter(warehouse, ROUTE_MINUTES).replace(other_day_df, [DAY_AFTER])
    assert to_multiset(table.read(), "minute_of_day") == to_multiset([1, 3])


@pytest.mark.parametrize("changes", range(1, 8))
def test_readers_see_each_key_once_after_interrupted_compaction(
    spark, warehouse, changes
):
    table = warehouse.table(TableSpec("totals", schemas.MINUTE, merge=merge_minutes))
    minutes_df = make_minutes_df(spark, minute(1), minute(1, transit_date=None))
    table.append(minutes_df)
    table.append(minutes_df)

    def compact():
        TableRewriter(warehouse, table.spec).fold(table.committed())

    assert run_with_injected_failure(changes, compact)
    assert to_multiset(table.read(), "transit_date", "vehicles") == to_multiset(
        [(DAY, 2), (None, 2)]
    )
    compact()
    assert to_multiset(table.read(), "transit_date", "vehicles") == to_multiset(
        [(DAY, 2), (None, 2)]
    )
    assert len(table.partitions()) == 2


def test_read_tolerates_rewrite_finishing_during_journal_lookup(
    spark, warehouse, monkeypatch
):
    def list_loads_then_finish_rewrite(journal):
        monkeypatch.undo()
        loads = journal.loads()
        TableRewriter(warehouse, ROUTE_MINUTES)
        return loads

    table = warehouse.table(ROUTE_MINUTES)
    for minute_of_day in (1, 2):
        table.append(make_minutes_df(spark, minute(minute_of_day)))
    assert run_with_injected_failure(
        2, lambda: TableRewriter(warehouse, ROUTE_MINUTES).fold(table.committed())
    )
    monkeypatch.setattr(Table, "loads", list_loads_then_finish_rewrite)
    assert to_multiset(table.read(), "minute_of_day") == to_multiset([1, 2])


def test_supports_dates_outside_python_date_range(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    epoch_days = explode(lit([-800_000, -719_163, 2_932_897])).alias("number")
    minutes_df = make_minutes_df(spark, minute(600)).select("*", epoch_days)
    table.append(minutes_df.withColumn("transit_date", date_from_unix_date("number")))
    days = collect_distinct_dates(table.read())
    assert table.days() == days and len(days) == 3

    scopes = make_single_plaza_topology(spark).scopes(ScopeLevel.PLAZA)
    assert (
        day_series(table.read(), scopes, Metric.INTENSITY).where("value = 6").count()
        == 30
    )
    table.delete_days(days)
    assert table.read().isEmpty()


def test_rejects_invalid_names_and_column_types(spark, warehouse):
    table = warehouse.table(ROUTE_MINUTES)
    df = make_minutes_df(spark, minute(1))
    with pytest.raises(ValueError, match="load id"):
        table.append(df, "../elsewhere")
    with pytest.raises(ValueError, match="database name"):
        Warehouse.open(spark, "two words")
    with pytest.raises(ValueError, match="origin should be bigint but is string"):
        table.append(df.withColumn("origin", df.origin.cast(schemas.STRING)))
