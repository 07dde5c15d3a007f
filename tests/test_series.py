import random
from datetime import timedelta
from itertools import groupby

import pandas as pd
import pytest

from tests.building import (
    DAY,
    DAY_AFTER,
    DAY_BEFORE,
    frame,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
)
from tollflow.functions.scopes import ScopeLevel, scope_label
from tollflow.operators import series
from tollflow.operators.series import Metric
from tollflow.operators.steps import StepBuilder, expand_to_minute_grid
from tollflow.schemas import BIGINT, build_schema

MINUTE_GRID = range(11, 1440)


def changes(df, *value_columns: str) -> dict:
    """Return each scope's change points as a mapping from minute to new value."""
    rows = (
        df.withColumn("scope", scope_label())
        .orderBy("scope", "minute_of_day")
        .collect()
    )
    change_points = {}
    for scope, points in groupby(rows, key=lambda row: row.scope):
        points = list(points)
        assert [point.minute_of_day for point in points] == list(MINUTE_GRID)
        runs = groupby(
            points, lambda row: tuple(row[name] for name in value_columns) or row.value
        )
        change_points[scope] = {next(run).minute_of_day: value for value, run in runs}
    return change_points


def test_intensity_counts_listed_routes_from_minute_eleven(spark):
    minutes_df = make_minutes_df(
        spark,
        minute(10, 99),
        minute(11, 2),
        minute(15, 3),
        minute(15, 1, origin=12),
        minute(15, 50, origin=9),
    )
    scopes = make_single_plaza_topology(spark).scopes(*ScopeLevel)
    actual = changes(series.day_series(minutes_df, scopes, Metric.INTENSITY))
    assert actual["all"] == actual["to 1"] == {11: None, 20: 36, 21: 24, 25: 0}
    assert (
        actual["from 13"] == actual["from 13 to 1"] == {11: None, 20: 30, 21: 18, 25: 0}
    )
    assert actual["from 8 to 5"] == {11: None, 20: 0}
    assert len(actual) == 1 + 3 + 2 + 6


def test_unknown_travel_time_masks_known_time_unless_nullified(spark):
    minutes_df = make_minutes_df(
        spark,
        minute(10, travel=60),
        minute(12, travel=600),
        minute(14, travel=0),
        minute(18, travel=900),
        minute(18, travel=0, destination=5),
    )
    scopes = make_single_plaza_topology(spark).scopes(
        ScopeLevel.ORIGIN, ScopeLevel.ROUTE
    )
    actual = changes(series.day_series(minutes_df, scopes, Metric.TRAVEL))
    assert actual["from 13 to 1"] == {11: None, 16: 10.0, 22: 15.0}
    assert actual["from 13"] == {11: None, 16: 10.0}
    assert actual["from 8"] == {11: None}
    nullified_df = series.nullify_unknown_times(minutes_df)
    unmasked = changes(series.day_series(nullified_df, scopes, Metric.TRAVEL))
    assert unmasked["from 13"] == actual["from 13 to 1"]


@pytest.mark.parametrize(
    "metric, expected",
    [(Metric.INTENSITY, {11: None, 20: 0}), (Metric.TRAVEL, {11: None})],
)
def test_empty_day_is_not_filled_from_other_days(spark, metric, expected):
    other_day_rows = [
        minute(1439, 5, 600, transit_date=day) for day in (DAY_BEFORE, DAY_AFTER, None)
    ]
    scopes = make_single_plaza_topology(spark).main_route_scopes()
    series_df = series.day_series(
        make_minutes_df(spark, *other_day_rows), scopes, metric, [DAY]
    )
    assert changes(series_df) == {"from 13 to 1": expected}


def test_weekly_series_has_one_column_per_week(spark):
    minutes_df = make_minutes_df(
        spark, minute(100), minute(105, 2, transit_date=DAY - timedelta(weeks=2))
    )
    scopes = make_single_plaza_topology(spark).scopes(ScopeLevel.PLAZA)
    weekly_df = series.weekly_series(minutes_df, scopes, Metric.INTENSITY, [DAY])
    assert changes(weekly_df, *series.WEEK_COLUMNS)["all"] == {
        11: (None, None, None),
        20: (0, 0, 0),
        100: (6, 0, 0),
        105: (6, 0, 12),
        110: (0, 0, 12),
        115: (0, 0, 0),
    }


@pytest.mark.parametrize("span", [1, 2, 5, 10])
def test_steps_match_pandas_rolling_window_on_full_grid(spark, span):
    rng = random.Random(span)
    sizes = [0, 1, 30, 700, len(MINUTE_GRID)]
    travel_times = [0, None] * 56 + list(range(-5, 51))
    rows = [
        minute(minute_of_day, rng.randint(-2, 9), rng.choice(travel_times), origin=n)
        for n in sizes + [7]
        for minute_of_day in rng.sample(MINUTE_GRID, n)
    ]
    builder = StepBuilder(
        make_minutes_df(spark, *rows),
        frame(spark, build_schema(origin=BIGINT), zip(sizes)),
    )

    def pivot_to_grid(points_pdf: pd.DataFrame, value_column: str) -> pd.DataFrame:
        wide_pdf = points_pdf.pivot(
            index="minute_of_day", columns="origin", values=value_column
        )
        return wide_pdf.reindex(index=MINUTE_GRID).astype(float)

    vehicles = (
        pivot_to_grid(pd.DataFrame(rows), "vehicles").reindex(columns=sizes).fillna(0)
    )
    seconds = pivot_to_grid(pd.DataFrame(rows), "min_travel_seconds").reindex(
        columns=sizes
    )
    for steps_df, expected in [
        (builder.vehicles_per_hour(span), vehicles.rolling(span).mean() * 60),
        (
            builder.travel_minutes(span),
            seconds.where(seconds != 0).ffill().rolling(span).min() / 60,
        ),
    ]:
        pd.testing.assert_frame_equal(
            pivot_to_grid(expand_to_minute_grid(steps_df).toPandas(), "value"), expected
        )
