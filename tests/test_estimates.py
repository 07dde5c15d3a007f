"""Test approximate aggregates against exact results, and models on holdout or synthetic data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward import write_edge_case_tables
from tests.building import (
    DAY,
    DAY_BEFORE,
    to_multiset,
    make_log_df,
    make_log_row,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
)
from tests.comparing import run_sql
from tollflow.analytics import day_profiles, forecasting, incidents, travel_model
from tollflow.queries import estimates
from tollflow.queries.common_sql import ALL_TRANSITS, HAS_ROUTE
from tollflow.queries.traffic_sql import HOURLY_VEHICLES

ROUTE_DAY_KEYS = ["origin", "destination", "transit_date"]


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def any_tables(request, data_root, tmp_path_factory) -> str:
    if request.param != "awkward":
        return str(data_root / request.param)
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_root) -> str:
    return str(data_root / request.param)


def test_approx_percentiles_are_within_two_percent_rank_error(spark, any_tables):
    actual = estimates.approx_travel_percentiles(spark, any_tables).collect()
    sql = f"""SELECT origin, destination, list(travel_seconds) AS times FROM {ALL_TRANSITS}
              WHERE {HAS_ROUTE} AND travel_seconds > 0 GROUP BY ALL"""
    exact = (
        run_sql(sql, any_tables).to_pandas().set_index(["origin", "destination"]).times
    )
    assert len(actual) == len(exact)
    for origin, destination, trip_count, *percentiles in actual:
        times = exact[origin, destination]
        assert trip_count == len(times) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.85, 0.95), percentiles):
            assert times.min() <= estimate <= times.max()
            assert (times < estimate).sum() <= (quantile + 0.02) * trip_count + 1
            assert (times <= estimate).sum() >= (quantile - 0.02) * trip_count - 1


def test_approx_distinct_counts_are_within_five_percent(spark, any_tables):
    actual = (
        estimates.approx_daily_distincts(spark, any_tables)
        .orderBy("transit_date")
        .toPandas()
    )
    sql = """SELECT transit_date, count(*) AS row_count,
                    count(DISTINCT station || ' ' || lane || ' ' || message_no)
                        AS distinct_messages,
                    count(DISTINCT nullif(work_key, '')) AS distinct_work_keys
             FROM transit_log WHERE transit_date IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    exact = run_sql(sql, any_tables).to_pandas()
    assert list(actual.row_count) == list(exact.row_count)
    for column in ("distinct_messages", "distinct_work_keys"):
        assert (
            abs(actual[column] - exact[column]) <= np.maximum(2, 0.05 * exact[column])
        ).all()


def test_approx_busiest_routes_match_exact_result(spark, any_tables):
    sql = f"""SELECT origin, destination, count(*) AS transits,
                     (sum(count(*)) OVER ())::BIGINT AS total
              FROM {ALL_TRANSITS} WHERE {HAS_ROUTE}
              GROUP BY origin, destination QUALIFY 100 * transits >= total"""
    exact = [tuple(row.values()) for row in run_sql(sql, any_tables).to_pylist()]
    assert to_multiset(
        estimates.approx_busiest_routes(spark, any_tables)
    ) == to_multiset(exact)


def test_forecast_halves_squared_error_of_mean_baseline(spark, sample):
    forecast = estimates.forecast_route_intensity(spark, sample).toArrow()
    sql = f"""SELECT f.*, flat, coalesce(vehicles, 0) AS counted
              FROM (SELECT origin, destination, avg(vehicles) AS flat FROM {HOURLY_VEHICLES}
                    WHERE transit_date < '{DAY}' GROUP BY ALL)
              LEFT JOIN found f USING (origin, destination)
              LEFT JOIN (SELECT *, slot AS hour_of_day FROM {HOURLY_VEHICLES}
                         WHERE transit_date = '{DAY}') USING (origin, destination, hour_of_day)"""
    hourly = run_sql(sql, sample, found=forecast).to_pandas()
    assert (
        len(hourly) == forecast.num_rows
        and (hourly.actual_vehicles == hourly.counted).all()
    )
    assert (hourly.forecast_vehicles >= 0).all()
    forecast_error = ((hourly.forecast_vehicles - hourly.counted) ** 2).sum()
    baseline_error = ((hourly.flat - hourly.counted) ** 2).sum()
    assert forecast_error <= 0.5 * baseline_error


def test_forecast_ignores_holidays_and_future_data(spark):
    history_days = [DAY - timedelta(days=days_back) for days_back in range(1, 22)]
    days_off = {day for day in history_days if day.weekday() >= 5} | {
        DAY - timedelta(weeks=1)
    }
    rows = [
        minute(
            *((12 * 60, 200) if day in days_off else (8 * 60, 1000)), transit_date=day
        )
        for day in history_days
    ]
    forecast_df = forecasting.forecast_hourly(
        make_minutes_df(spark, *rows, minute(3 * 60, 10**6)), DAY
    )
    hourly = dict(forecast_df.select("hour_of_day", "forecast_vehicles").collect())
    assert hourly == pytest.approx(dict.fromkeys(range(24), 0) | {8: 1000}, abs=5)


def test_travel_time_prediction_beats_median_baseline(spark, sample):
    result = (
        estimates.predict_travel_seconds(spark, sample)
        .toPandas()
        .set_index("source_index")
    )
    sql = f"""SELECT source_index, transit_date >= '{DAY}' AS held_out,
                     if(travel_seconds BETWEEN 1 AND 14400, travel_seconds, NULL) AS label
              FROM {ALL_TRANSITS}
              WHERE {HAS_ROUTE} AND station IS NOT NULL AND exit_at IS NOT NULL"""
    rows = run_sql(sql, sample).to_pandas().set_index("source_index").sort_index()
    labels = rows.label[rows.held_out]
    train_median = rows.label[~rows.held_out].median()
    assert result.actual_seconds.sort_index().equals(labels)
    assert (result.predicted_seconds > 0).all()
    assert (
        abs(result.predicted_seconds - labels).mean()
        <= 0.7 * abs(train_median - labels).mean()
    )


def test_unseen_routes_fall_back_to_coarser_estimate(spark):
    trips = [(13, 900)] * 30 + [(12, 300)] * 31
    train_rows = [
        make_log_row(0, 600, travel_seconds, DAY_BEFORE, origin=origin)
        for origin, travel_seconds in trips
    ]
    holdout_rows = [
        make_log_row(100, travel=5),
        make_log_row(101, destination=77),
        make_log_row(102, station=9, origin=9),
    ]
    result_df = travel_model.backtest_travel(
        make_log_df(spark, *train_rows, *holdout_rows), DAY
    )
    predicted = dict(result_df.select("source_index", "predicted_seconds").collect())
    assert predicted == pytest.approx({100: 900, 101: 900, 102: 300}, rel=0.01)
    assert (
        travel_model.backtest_travel(make_log_df(spark, holdout_rows[0]), DAY)
        .first()
        .predicted_seconds
        > 5
    )


def test_day_clusters_reduce_variance_and_report_exact_centroid_distances(
    spark, sample
):
    result = (
        estimates.cluster_day_profiles(spark, sample)
        .orderBy(*ROUTE_DAY_KEYS)
        .toPandas()
    )
    sql = f"""SELECT {", ".join(ROUTE_DAY_KEYS)}, list(vehicles ORDER BY slot) AS hourly
              FROM {HOURLY_VEHICLES} GROUP BY ALL ORDER BY ALL"""
    hourly = np.stack(run_sql(sql, sample).to_pandas().hourly)
    profiles = hourly / hourly.sum(axis=1, keepdims=True)
    assert list(result.day_vehicles) == list(hourly.sum(axis=1))
    assert set(result.cluster_no) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[result.cluster_no == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[result.index, result.cluster_no], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.95 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_empty_and_single_day_input(spark):
    assert day_profiles.cluster_day_profiles(make_minutes_df(spark)).isEmpty()
    single_day_df = day_profiles.cluster_day_profiles(
        make_minutes_df(spark, minute(5, 3))
    )
    assert to_multiset(single_day_df) == to_multiset([(13, 1, DAY, 3, 0, 0.0)])


@pytest.mark.parametrize("slowdown", [2, 25])
def test_detects_only_injected_incidents(spark, slowdown):
    """Find two incidents in four weeks with rush hours, a holiday, missing and duplicate loads."""
    rng = random.Random(11)
    holiday, partial_day, missing_day, duplicated_day = (
        date(2018, 5, day) for day in (17, 9, 10, 11)
    )
    injected_incidents = {
        date(2018, 5, 3): range(840, 885),
        date(2018, 5, 22): range(480, 540),
    }
    rows = []
    for day in (date(2018, 5, day_of_month) for day_of_month in range(1, 29)):
        peak_hours = (
            (11, 12, 13) if day.weekday() >= 5 or day == holiday else (7, 8, 17, 18)
        )
        for minute_of_day in range(
            0, {partial_day: 720, missing_day: 0}.get(day, 1440), 3
        ):
            vehicles, travel_seconds = (
                (30, 1100) if minute_of_day // 60 in peak_hours else (6, 600)
            )
            if minute_of_day in injected_incidents.get(day, ()):
                vehicles = vehicles // 2
                travel_seconds = travel_seconds * slowdown
            is_outlier = rng.random() < 0.01
            travel_seconds *= rng.lognormvariate(0, 0.08) * (6 if is_outlier else 1)
            row = minute(
                minute_of_day,
                vehicles + rng.randint(-2, 2),
                int(travel_seconds),
                transit_date=day,
            )
            rows += [row] * (2 if day == duplicated_day else 1)

    detected = incidents.detect_incidents(
        make_minutes_df(spark, *rows), make_single_plaza_topology(spark)
    ).collect()

    intervals = to_multiset(
        (row.transit_date, range(row.start_minute, row.end_minute + 1))
        for row in detected
    )
    assert intervals == to_multiset(injected_incidents.items())
    assert all(0.9 < row.slowdown / slowdown < 1.2 for row in detected)
    assert all(row.vehicles < row.normal_vehicles for row in detected)
