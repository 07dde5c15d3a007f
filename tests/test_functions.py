import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.building import to_multiset, frame, make_raw_df, stored
from tollflow.functions import clock, days
from tollflow.functions.geo import great_circle_km
from tollflow.functions.transits import travel_seconds_from_text
from tollflow.operators.transits import with_timestamps
from tollflow.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema

NEW_YEAR = date(2018, 1, 1)
DST_START_DATE = date(2018, 3, 25)
DST_TRANSITION_FIELDS = {"entry_date": DST_START_DATE, "transit_date": DST_START_DATE}


def apply_to_values(spark, column_fn, data_type, values) -> dict:
    df = frame(spark, build_schema(value=data_type), [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_clock_text_wraps_around_midnight(spark):
    cases = {
        3723: "01:02:03",
        90_000: "01:00:00",
        -1: "23:59:59",
        0: "00:00:00",
        None: None,
    }
    assert apply_to_values(spark, clock.clock_text, BIGINT, cases) == cases


def test_clock_text_round_trips_every_second_of_day(spark):
    round_trips = clock.clock_seconds(clock.clock_text("id")).eqNullSafe(col("id"))
    assert spark.range(clock.SECONDS_PER_DAY).where(~round_trips).isEmpty()


def test_clock_seconds_returns_null_for_invalid_times(spark):
    invalid = [
        "09:05",
        "09:05:03.5",
        "24:00:00",
        "09:60:00",
        "09:05:60",
        "9:5:3 ",
        "9:5:3\n",
        "",
    ]
    cases = {"9:5:3": 32_703} | dict.fromkeys(invalid)
    assert apply_to_values(spark, clock.clock_seconds, STRING, cases) == cases


def test_parse_date_returns_null_for_invalid_dates(spark):
    invalid = [
        "2018-02-30",
        "03/05/2018",
        "2018-05",
        "0000-00-00",
        "2018-05-03 ",
        "2018-05-03T10",
    ]
    cases = {
        "2018-5-3": date(2018, 5, 3),
        "2016-02-29": date(2016, 2, 29),
    } | dict.fromkeys(invalid)
    assert apply_to_values(spark, days.parse_date, STRING, cases) == cases


@pytest.mark.parametrize(
    "entry_time, exit_time, fields, expected",
    [
        ("00:05:00", "01:00:02", {"obu_payment": 5}, 3302),
        ("00:01:00", "01:00:00", {"obu_payment": 0}, 0),
        ("00:02:00", "01:00:01", {"entry_status": 1}, 0),
        ("09:50:00", "10:00:00", {"obu_payment": None}, 600),
        ("09:50:00", "10:00:00", {"entry_status": None}, 0),
        ("10:01:00", "10:00:00", {}, -60),
        ("00:00:00", "10:00:00", {"entry_date": None}, 0),
        ("09:50:00.5", "10:00:00", {}, 0),
        (
            "23:50:00",
            "00:05:00",
            {"entry_date": NEW_YEAR, "transit_date": date(2018, 1, 2)},
            900,
        ),
        ("01:50:00", "03:10:00", DST_TRANSITION_FIELDS, 4800),
    ],
)
def test_travel_time_requires_valid_entry(
    spark, entry_time, exit_time, fields, expected
):
    raw_df = make_raw_df(spark, stored(exit_time, entry_time=entry_time, **fields))
    assert raw_df.select(travel_seconds_from_text()).first()[0] == expected


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    row = with_timestamps(
        make_raw_df(spark, stored("2:30:7", transit_date=DST_START_DATE))
    ).first()
    assert row.exit_at == datetime(2018, 3, 25, 2, 30, 7)
    assert (row.minute_of_day, row.minute_label) == (150, "02:30")


def test_backfill_date_range_ends_yesterday():
    today = date(2018, 5, 23)
    assert [day.day for day in days.days_until_yesterday(date(2018, 5, 20), today)] == [
        20,
        21,
        22,
    ]
    assert days.days_until_yesterday(today, today) == []
    assert days.days_until_yesterday(date(2018, 6, 1), today) == []


def test_date_filter_matches_exactly_the_selected_dates(spark):
    dates = [NEW_YEAR + timedelta(days=n) for n in range(100)] + [None]
    df = frame(spark, build_schema(transit_date=DATE), [(day,) for day in dates])
    for selected in ([], [None], dates[5:40] + dates[41:44] + dates[50:], dates[::2]):
        assert to_multiset(df.where(days.build_date_filter(selected))) == to_multiset(
            selected
        )


def test_great_circle_distance_requires_finite_coordinates(spark):
    def distance_from_equator(lat):
        return great_circle_km(lit(0.0), lit(0.0), lat, lit(0.0))

    quarter_circumference_km = pytest.approx(6371 * math.pi / 2)
    cases = {90.0: quarter_circumference_km, 0.0: 0.0, math.inf: None, None: None}
    assert apply_to_values(spark, distance_from_equator, DOUBLE, cases) == cases
