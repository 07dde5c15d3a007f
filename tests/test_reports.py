import json

import pytest

from tests.building import (
    DAY,
    DAY_BEFORE,
    to_multiset,
    frame,
    minute,
    make_minutes_df,
    make_single_plaza_topology,
)
from tests.stopping import run_with_injected_failure
from tollflow import schemas
from tollflow.operators import reports
from tollflow.operators.series import Metric
from tollflow.plans import reporting
from tollflow.plans.topology import NODES, load_topology, read_configs, stored_topology

POINTS_PER_CHART = 3 * 1429


def test_report_filters_select_matching_charts(spark):
    report_args = (
        make_minutes_df(spark, minute(600, 2, 300)),
        make_single_plaza_topology(spark),
        DAY,
    )
    for report_df, titles in [
        (
            reports.route_report(*report_args, 13, 5),
            ["AHT from 13 to 5", "Time from 13 to 5"],
        ),
        (
            reports.route_report(*report_args, 8, only=Metric.TRAVEL),
            ["Time from 8 to 1", "Time from 8 to 5"],
        ),
        (
            reports.route_report(*report_args, 12, 1, Metric.INTENSITY),
            ["AHT from 12 to 1"],
        ),
        (reports.origin_report(*report_args, 12), ["AHT from 12", "Time from 12"]),
        (reports.destination_report(*report_args, 5), ["AHT to 5"]),
    ]:
        assert to_multiset(report_df, "title") == dict.fromkeys(
            titles, POINTS_PER_CHART
        )


def test_report_write_overwrites_only_its_anchor_date(spark, warehouse):
    for anchor_date, vehicles in [(DAY_BEFORE, 1), (DAY, 1), (DAY, 7)]:
        minutes_df = make_minutes_df(spark, minute(600, vehicles))
        written_df = reporting.write_destination_report(
            minutes_df, make_single_plaza_topology(spark), warehouse, anchor_date
        )
    assert set(to_multiset(written_df, "value")) == {None, 0, 42}
    stored_df = warehouse.table(reporting.DESTINATION_REPORT).read()
    assert to_multiset(stored_df, "anchor_date") == dict.fromkeys(
        [DAY_BEFORE, DAY], 2 * POINTS_PER_CHART
    )


def test_duplicate_requests_store_report_once(spark, warehouse):
    front_page_requests = [
        (request_id, 6, DAY, [None, "Plaza Six"][request_id % 2])
        for request_id in range(50)
    ]
    other_requests = [(50, 6, DAY, "Place 5"), (51, 6, DAY, "place 5")]
    other_requests += [(52, 6, None, None), (53, 7, DAY, None)]
    requests_df = frame(
        spark, schemas.REPORT_REQUEST, front_page_requests + other_requests
    )
    minutes_df = make_minutes_df(spark, minute(600, 2, 300))

    responses_df = reporting.serve_requests(
        requests_df, minutes_df, make_single_plaza_topology(spark), warehouse
    )

    assert to_multiset(
        responses_df.where("weeks_back = 0"), "title", "known_points", "peak_value"
    ) == {
        ("TOLL AHT", 1420, 12.0): 50,
        ("Time from 13 to 1", 836, 5.0): 50,
        ("AHT to 5", 1420, 0.0): 1,
    }
    assert (
        warehouse.table(reporting.REQUESTED_SERIES).read().count()
        == 3 * POINTS_PER_CHART
    )
    unanswered_df = warehouse.table(reporting.UNANSWERED_REQUESTS).read()
    assert to_multiset(unanswered_df, "request_id", "reason") == to_multiset(
        [(51, "nothing_found"), (52, "no_date"), (53, "nothing_found")]
    )


def test_filtered_report_overwrites_only_matching_charts(spark, warehouse):
    def write_report(vehicles, **filters):
        rows = [minute(600, vehicles, 300, origin=origin) for origin in (13, 12)]
        minutes_df = make_minutes_df(spark, *rows)
        return reporting.write_route_report(
            minutes_df, make_single_plaza_topology(spark), warehouse, DAY, **filters
        )

    write_report(1)
    filtered_df = write_report(5, origin=13, destination=1, only=Metric.INTENSITY)
    assert set(to_multiset(filtered_df, "title")) == {"AHT from 13 to 1"}
    stored_df = warehouse.table(reporting.ROUTE_REPORT).read()
    assert stored_df.count() == 12 * POINTS_PER_CHART
    peaks = dict(stored_df.groupBy("title").max("value").collect())
    assert (peaks["AHT from 13 to 1"], peaks["AHT from 12 to 1"]) == (30, 6)


def test_load_topology_fully_replaces_only_configured_stations(spark, warehouse):
    def make_config_df(station, *origins):
        origin_nodes = [{"node_id": node_id} for node_id in origins]
        row = (station, "Plaza", None, None, None, None, origin_nodes, [{"node_id": 1}])
        return frame(spark, schemas.PLAZA_CONFIG, [row])

    load_topology(make_config_df(6, 13, 12).union(make_config_df(7, 20)), warehouse)
    assert run_with_injected_failure(
        1, lambda: load_topology(make_config_df(6, 11), warehouse)
    )
    load_topology(make_config_df(6, 11), warehouse)
    load_topology(make_config_df(6, 11), warehouse)

    assert to_multiset(stored_topology(warehouse).routes()) == to_multiset(
        [(6, 11, 1), (7, 20, 1)]
    )
    assert warehouse.table(NODES).read().count() == 6


def test_json_config_requires_unique_non_null_stations(spark, warehouse, tmp_path):
    def load_json_config(file_name, *plazas):
        (tmp_path / file_name).write_text(json.dumps(plazas, indent=2))
        load_topology(read_configs(spark, str(tmp_path / file_name)), warehouse)

    plaza = {
        "station": 6,
        "origins": [{"node_id": 13}],
        "destinations": [{"node_id": 1}],
    }
    load_json_config("good.json", plaza)
    for file_name, plazas in {
        "twice.json": [plaza, plaza],
        "unnamed.json": [{"Station": 6}],
    }.items():
        with pytest.raises(ValueError, match="station"):
            load_json_config(file_name, *plazas)
    assert to_multiset(stored_topology(warehouse).routes()) == to_multiset([(6, 13, 1)])
