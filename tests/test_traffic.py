"""Tests for the traffic analytics, using small inputs and hand-calculated expected results."""

from datetime import timedelta

import pytest

from tests.building import (
    DAY,
    to_multiset,
    frame,
    make_log_df,
    make_log_row,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
)
from tollflow import schemas
from tollflow.analytics import route_matrix, travel_times, volumes
from tollflow.analytics.incident_impact import incident_impact


def test_transits_missing_one_endpoint_are_imputed_proportionally(spark):
    endpoints = [(13, 1)] * 3 + [(13, 5)] + [(13, None)] * 8 + [(12, 7), (None, 7)]
    endpoints += [(None, None), (99, None)]
    log_df = make_log_df(
        spark,
        *[
            make_log_row(0, origin=origin, destination=dest)
            for origin, dest in endpoints
        ]
    )
    rows = route_matrix.impute_route_matrix(log_df).collect()
    estimates = {(row.origin, row.destination): row.estimated_transits for row in rows}
    assert estimates == pytest.approx({(13, 1): 9, (13, 5): 3, (12, 7): 2})


def test_congestion_starts_when_window_contains_only_slow_trips(spark):
    travel_by_minute = {
        11: 600,
        480: 1000,
        500: 1200,
        520: 600,
        700: 2000,
        713: 600,
        900: 900,
        990: 600,
    }
    minutes_df = make_minutes_df(
        spark, *[minute(m, 1, seconds) for m, seconds in travel_by_minute.items()]
    )
    episodes_df = travel_times.congestion_episodes(
        minutes_df, make_single_plaza_topology(spark)
    )
    assert to_multiset(episodes_df) == to_multiset(
        [(6, 13, 1, DAY, 484, 519, 1200, 600)]
    )


def test_peak_hour_breaks_ties_by_earliest_start(spark):
    rows = [minute(480, 5), minute(539, 5, origin=12), minute(540, 4), minute(1000, 10)]
    rows += [minute(500, 50, origin=99), minute(501, -3), minute(5, 1)]
    peak_hour_df = volumes.plaza_peak_hour(
        make_minutes_df(spark, *rows), make_single_plaza_topology(spark)
    )
    assert to_multiset(peak_hour_df) == to_multiset([(6, DAY, 480, 10, 25, 0.4)])


def test_incident_impact_uses_loaded_weeks_as_baseline(spark):
    one_week_ago, two_weeks_ago = (
        DAY - timedelta(weeks=weeks_back) for weeks_back in (1, 2)
    )
    rows = [minute(600, 4, 1500), minute(601, 5, 2400), minute(602, 50, 9000)]
    rows += [
        minute(600, 12, 700, transit_date=one_week_ago),
        minute(30, 3, 5, transit_date=two_weeks_ago),
    ]
    reports = [(1, 6, DAY, 600, 601, "crash"), (2, 6, DAY, 601, 600, None)]
    impact_df = incident_impact(
        frame(spark, schemas.INCIDENT_REPORT, reports),
        make_minutes_df(spark, *rows),
        make_single_plaza_topology(spark),
    )
    assert to_multiset(impact_df.drop("origin", "destination")) == {
        (1, 9, 1500, 2, 6.0, 700, 2.0): 1,
        (1, 0, None, 0, None, None, None): 5,
    }
