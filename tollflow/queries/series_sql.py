"""DuckDB reference SQL for :mod:`tollflow.queries.series`."""

from tollflow.queries.common_sql import DESTINATIONS, ORIGINS, ROUTES
from tollflow.queries.defaults import FIRST_ANCHOR

# Explodes a route into its four scope labels: plaza, origin, destination and route.
SCOPES_OF_ROUTE = """unnest(
    ['all', 'from ' || origin, 'to ' || destination, 'from ' || origin || ' to ' || destination])"""

PLAZA_SCOPES = "SELECT station, 'all' AS scope FROM plazas"
ORIGIN_SCOPES = f"SELECT *, 'from ' || origin AS scope FROM {ORIGINS}"
DESTINATION_SCOPES = f"SELECT *, 'to ' || destination AS scope FROM {DESTINATIONS}"
ROUTE_SCOPES = (
    f"SELECT *, 'from ' || origin || ' to ' || destination AS scope FROM {ROUTES}"
)
SCOPES_BELOW_PLAZA = " UNION ALL BY NAME ".join(
    [ORIGIN_SCOPES, DESTINATION_SCOPES, ROUTE_SCOPES]
)

# Stored minute rows, repeated for each station that has their route configured.
CONFIGURED_ROUTE_MINUTES = (
    f"(SELECT * FROM stored_minutes JOIN {ROUTES} r USING (origin, destination))"
)

_LOADED_DAYS = (
    "SELECT DISTINCT transit_date FROM stored_minutes WHERE transit_date IS NOT NULL"
)


def _scope_totals_sql(minutes: str = CONFIGURED_ROUTE_MINUTES) -> str:
    return f"""(
        SELECT station, scope, transit_date, minute_of_day,
               coalesce(sum(vehicles), 0)::BIGINT AS vehicles,
               min(min_travel_seconds) FILTER (scope <> 'all') AS min_travel_seconds
        FROM (SELECT *, {SCOPES_OF_ROUTE} AS scope FROM {minutes})
        WHERE transit_date IS NOT NULL AND minute_of_day BETWEEN 11 AND 1439
        GROUP BY ALL
    )"""


def full_series_sql(
    scopes: str, days: str = _LOADED_DAYS, minutes: str = CONFIGURED_ROUTE_MINUTES
) -> str:
    """Build SQL for both metrics and their intermediate columns on a dense scope/day/minute grid."""
    return f"""(
        SELECT *,
               CASE WHEN minute_of_day >= 20 THEN (6 * sum(vehicles) OVER ten)::DOUBLE END
                   AS vehicles_per_hour,
               CASE WHEN count(travel_seconds) OVER five = 5 THEN min(travel_seconds) OVER five END
                   AS fastest_seconds,
               fastest_seconds / 60 AS travel_minutes
        FROM (
            SELECT grid.*, coalesce(vehicles, 0) AS vehicles,
                   last_value(nullif(min_travel_seconds, 0) IGNORE NULLS) OVER so_far
                       AS travel_seconds,
                   max(minute_of_day) FILTER (min_travel_seconds <> 0) OVER so_far AS reading_minute
            FROM (
                SELECT s.*, d.transit_date, m.range::INTEGER AS minute_of_day
                FROM ({scopes}) s, ({days}) d, range(11, 1440) m
            ) grid
            LEFT JOIN {_scope_totals_sql(minutes)} t USING (station, scope, transit_date, minute_of_day)
            WINDOW so_far AS (PARTITION BY station, scope, transit_date ORDER BY minute_of_day)
        )
        WINDOW
            ten AS (PARTITION BY station, scope, transit_date
                    ORDER BY minute_of_day ROWS 9 PRECEDING),
            five AS (PARTITION BY station, scope, transit_date
                     ORDER BY minute_of_day ROWS 4 PRECEDING)
    )"""


def _daily_series_sql(
    scopes: str, key_cols: str, value_cols: str, minutes: str = CONFIGURED_ROUTE_MINUTES
) -> str:
    series_sql = full_series_sql(scopes, minutes=minutes)
    return f"SELECT {key_cols}, transit_date, minute_of_day, {value_cols} FROM {series_sql}"


def _weekly_series_sql(scopes: str, key_cols: str, value_col: str) -> str:
    return f"""
        WITH weeks AS (
            SELECT transit_date AS anchor_date, back, transit_date - 7 * back AS shown
            FROM ({_LOADED_DAYS}), (VALUES (0), (1), (2)) w(back)
            WHERE transit_date >= DATE '{FIRST_ANCHOR}'
        )
        SELECT {key_cols}, anchor_date, minute_of_day,
               max({value_col}) FILTER (back = 0) AS same_day,
               max({value_col}) FILTER (back = 1) AS week_before,
               max({value_col}) FILTER (back = 2) AS two_weeks_before
        FROM {full_series_sql(scopes, "SELECT DISTINCT shown AS transit_date FROM weeks")} s
        JOIN weeks ON s.transit_date = weeks.shown
        GROUP BY ALL"""


SERIES_INPUT_SCAN = f"""
SELECT * FROM stored_minutes SEMI JOIN {ROUTES} r USING (origin, destination)
WHERE transit_date IS NOT NULL AND minute_of_day > 10
"""

SCOPE_MINUTE_TOTALS = f"SELECT * FROM {_scope_totals_sql()}"

ZERO_FILLED_COUNTS = _daily_series_sql(
    ROUTE_SCOPES, "DISTINCT origin, destination", "vehicles"
)
FORWARD_FILLED_TRAVEL = _daily_series_sql(
    ROUTE_SCOPES, "DISTINCT origin, destination", "travel_seconds, reading_minute"
)

INTENSITY_TOTAL = _daily_series_sql(PLAZA_SCOPES, "station", "vehicles_per_hour")
INTENSITY_BY_ORIGIN = _daily_series_sql(
    ORIGIN_SCOPES, "station, origin", "vehicles_per_hour"
)
INTENSITY_BY_DESTINATION = _daily_series_sql(
    DESTINATION_SCOPES, "station, destination", "vehicles_per_hour"
)
INTENSITY_BY_ROUTE = _daily_series_sql(
    ROUTE_SCOPES, "station, origin, destination", "vehicles_per_hour"
)

TRAVEL_BY_ORIGIN = _daily_series_sql(ORIGIN_SCOPES, "station, origin", "travel_minutes")
TRAVEL_BY_DESTINATION = _daily_series_sql(
    DESTINATION_SCOPES, "station, destination", "travel_minutes"
)
TRAVEL_BY_ROUTE = _daily_series_sql(
    ROUTE_SCOPES, "station, origin, destination", "travel_minutes"
)
TRAVEL_BY_ORIGIN_SKIP_UNKNOWN = _daily_series_sql(
    ORIGIN_SCOPES,
    "station, origin",
    "travel_minutes",
    f"(SELECT * FROM {CONFIGURED_ROUTE_MINUTES} WHERE min_travel_seconds <> 0)",
)

WEEKLY_INTENSITY_TOTAL = _weekly_series_sql(
    PLAZA_SCOPES, "station", "vehicles_per_hour"
)
WEEKLY_INTENSITY_SCOPED = _weekly_series_sql(
    SCOPES_BELOW_PLAZA, "station, scope", "vehicles_per_hour"
)
WEEKLY_TRAVEL_SCOPED = _weekly_series_sql(
    SCOPES_BELOW_PLAZA, "station, scope", "travel_minutes"
)
