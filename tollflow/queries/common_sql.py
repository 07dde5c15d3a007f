"""Shared DuckDB SQL fragments for the reference queries.

The queries in the ``*_sql`` modules are deliberately naive, using dense grids, full-table
windows and range joins, so that they validate the Spark jobs independently of their design.
"""

TRANSIT_COLUMNS = """
    message_no, station, lane, transit_date, transit_time, work_key, origin, destination, payment,
    entry_status, obu_payment, entry_station, entry_date, entry_time, entry_lane"""

MINUTE_KEY = "origin, destination, transit_date, minute_of_day"
HAS_ROUTE = "origin IS NOT NULL AND destination IS NOT NULL"
HAS_BUCKET = "transit_date IS NOT NULL AND minute_of_day IS NOT NULL"
VALID_MINUTE = f"{HAS_ROUTE} AND {HAS_BUCKET} AND minute_of_day BETWEEN 0 AND 1439"

MINUTE_MEASURES = """
    count(message_no) AS vehicles,
    coalesce(min(travel_seconds) FILTER (travel_seconds > 0), 0) AS min_travel_seconds"""

TRAVEL = """coalesce(CASE WHEN entry_status = 0 AND (obu_payment IS NULL OR obu_payment <> 0)
                          THEN date_diff('second', entry_at, exit_at) END, 0)"""

# All log rows, with times of day (modulo 24 hours), timestamps, time buckets and travel time.
LOGGED = f"""(
    SELECT *, {TRAVEL} AS travel_seconds
    FROM (
        SELECT *,
               transit_date + to_seconds(exit_second) AS exit_at,
               entry_date + to_seconds(entry_second) AS entry_at,
               (TIME '00:00:00' + to_seconds(exit_second))::VARCHAR AS transit_time,
               (TIME '00:00:00' + to_seconds(entry_second))::VARCHAR AS entry_time,
               (exit_second // 60)::INTEGER AS minute_of_day,
               (exit_second // 3600)::INTEGER AS hour_of_day
        FROM (
            SELECT *,
                   (transit_secs % 86400 + 86400) % 86400 AS exit_second,
                   (entry_secs % 86400 + 86400) % 86400 AS entry_second
            FROM transit_log
        )
    )
)"""
ALL_TRANSITS = f"(SELECT * FROM {LOGGED} WHERE lane < 20 AND advance_flag = 0)"
HOME_TRANSITS = (
    f"(SELECT * FROM {ALL_TRANSITS} WHERE station = 6 AND transit_date IS NOT NULL)"
)
TRANSITS_AFTER_CURSOR = f"""(
    SELECT * FROM {HOME_TRANSITS} t
    WHERE source_index > coalesce(
        (SELECT max(last_index) FROM load_cursors c WHERE c.transit_date = t.transit_date), 0)
)"""

ORIGINS = """(
    SELECT DISTINCT station, node_id AS origin FROM plaza_points
    WHERE node_role = 'origin' AND node_id IS NOT NULL
)"""
DESTINATIONS = """(
    SELECT DISTINCT station, node_id AS destination FROM plaza_points
    WHERE node_role = 'destination' AND node_id IS NOT NULL
)"""
ROUTES = f"(SELECT * FROM {ORIGINS} o JOIN {DESTINATIONS} d USING (station))"


def with_timestamps_sql(relation: str) -> str:
    """Build SQL that derives ``exit_at``, ``entry_at`` and ``minute_of_day`` from time strings."""

    def timestamp_sql(date_col: str, time_col: str) -> str:
        hour, minute, second = (
            f"try_cast(split_part({time_col}, ':', {n}) AS INT)" for n in (1, 2, 3)
        )
        return f"""
            CASE WHEN regexp_full_match({time_col}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                      AND {hour} < 24 AND {minute} < 60 AND {second} < 60
                 THEN {date_col} + to_seconds({hour} * 3600 + {minute} * 60 + {second}) END"""

    return f"""(
        SELECT *, (hour(exit_at) * 60 + minute(exit_at))::INTEGER AS minute_of_day
        FROM (
            SELECT *, {timestamp_sql("transit_date", "transit_time")} AS exit_at,
                      {timestamp_sql("entry_date", "entry_time")} AS entry_at
            FROM {relation}
        )
    )"""


STORED_TRANSITS = with_timestamps_sql("stored_transits")


def rollup_sql(transits: str, group_keys: str = MINUTE_KEY) -> str:
    """Build per-minute rollup SQL; ``transits`` needs ``minute_of_day`` and ``travel_seconds``."""
    return f"""(
        SELECT {group_keys}, {MINUTE_MEASURES} FROM {transits}
        WHERE {HAS_ROUTE} AND {HAS_BUCKET} GROUP BY ALL
    )"""


def lower_median(expr: str) -> str:
    """Build a SQL median aggregate that takes the lower middle value when the count is even."""
    return f"list({expr} ORDER BY {expr})[(count({expr}) + 1) // 2]"
