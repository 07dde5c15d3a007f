"""DuckDB reference SQL for :mod:`tollflow.queries.reports`."""

from tollflow.queries.common_sql import ROUTES
from tollflow.queries.defaults import YESTERDAY
from tollflow.queries.loads_sql import BACKFILL_ALL_STATIONS
from tollflow.queries.series_sql import (
    DESTINATION_SCOPES,
    CONFIGURED_ROUTE_MINUTES,
    ORIGIN_SCOPES,
    PLAZA_SCOPES,
    ROUTE_SCOPES,
    full_series_sql,
)

_ANCHOR = f"SELECT DATE '{YESTERDAY}' AS anchor_date"
_MAIN_SCOPES = """
    SELECT station, 'from ' || main_origin || ' to ' || main_destination AS scope FROM plazas
    WHERE main_origin IS NOT NULL AND main_destination IS NOT NULL"""
_TITLES_AND_VALUES = {
    "intensity": (
        "if(scope = 'all', 'TOLL AHT', 'AHT ' || scope)",
        "vehicles_per_hour",
    ),
    "travel": ("'Time ' || scope", "travel_minutes"),
}


def _charts(
    scopes: str,
    metric: str,
    anchors: str = _ANCHOR,
    minutes: str = CONFIGURED_ROUTE_MINUTES,
) -> str:
    title_expr, value_col = _TITLES_AND_VALUES[metric]
    weeks_sql = f"""(
        SELECT anchor_date, weeks_back, anchor_date - 7 * weeks_back AS transit_date
        FROM ({anchors}), (VALUES (0), (1), (2)) w(weeks_back) WHERE anchor_date IS NOT NULL
    )"""
    return f"""
        SELECT station, anchor_date, weeks_back, transit_date, '{metric}' AS metric,
               {title_expr} AS title, minute_of_day, {value_col} AS value
        FROM {full_series_sql(scopes, f"SELECT DISTINCT transit_date FROM {weeks_sql}", minutes)} s
        JOIN {weeks_sql} w USING (transit_date)"""


def _both_charts(scopes: str, anchors: str = _ANCHOR) -> str:
    return " UNION ALL ".join(
        _charts(scopes, metric, anchors) for metric in _TITLES_AND_VALUES
    )


def front_pages(anchors: str = _ANCHOR, minutes: str = CONFIGURED_ROUTE_MINUTES) -> str:
    """Build the plaza report SQL for each ``anchor_date`` in ``anchors``."""
    return f"""{_charts(PLAZA_SCOPES, "intensity", anchors, minutes)}
        UNION ALL {_charts(_MAIN_SCOPES, "travel", anchors, minutes)}"""


def node_charts(anchors: str) -> str:
    """Build the origin and destination report SQL for each ``anchor_date`` in ``anchors``."""
    return f"""{_both_charts(ORIGIN_SCOPES, anchors)}
        UNION ALL {_charts(DESTINATION_SCOPES, "intensity", anchors)}"""


def _listed_points(role: str) -> str:
    return f"""
        SELECT station, '{role}' AS node_role,
               (generate_subscripts({role}s, 1) - 1)::INTEGER AS node_rank,
               unnest({role}s, recursive := true)
        FROM plaza_configs"""


LOAD_TOPOLOGY = f"""
SELECT station, 'plaza' AS node_role, 0 AS node_rank, NULL::BIGINT AS node_id,
       plaza_name AS node_name, lat, lon, main_origin, main_destination
FROM (
    SELECT * FROM plazas ANTI JOIN plaza_configs USING (station)
    UNION ALL
    SELECT * EXCLUDE (origins, destinations) FROM plaza_configs
)
UNION ALL BY NAME SELECT * FROM plaza_points ANTI JOIN plaza_configs USING (station)
UNION ALL BY NAME {_listed_points("origin")}
UNION ALL BY NAME {_listed_points("destination")}
"""

ROUTE_CATALOG = f"""
SELECT r.*, coalesce(origin = main_origin AND destination = main_destination, false) AS is_main
FROM {ROUTES} r LEFT JOIN plazas USING (station)
"""

PLAZA_SEGMENTS = """
SELECT station, if(node_role = 'origin', 'inbound', 'outbound') AS direction, node_rank,
       plaza_name, p.lat AS plaza_lat, p.lon AS plaza_lon,
       node_id, node_name, n.lat AS node_lat, n.lon AS node_lon
FROM plaza_points n JOIN plazas p USING (station)
WHERE node_role IN ('origin', 'destination')
"""

PLAZA_REPORT = front_pages()
ORIGIN_REPORT = _both_charts(ORIGIN_SCOPES)
DESTINATION_REPORT = _charts(DESTINATION_SCOPES, "intensity")
ROUTE_REPORT = _both_charts(ROUTE_SCOPES)

LOG_TO_PLAZA_REPORT = front_pages(minutes=f"""(
        SELECT * FROM ({BACKFILL_ALL_STATIONS}) m
        JOIN {ROUTES} r USING (station, origin, destination)
    )""")

RESOLVE_REPORT_REQUESTS = """
SELECT request_id, node_role, node_id
FROM report_requests
LEFT JOIN (
    SELECT * FROM (
        SELECT request_id, 'plaza' AS node_role, NULL::BIGINT AS node_id, 0 AS node_rank
        FROM report_requests JOIN plazas USING (station)
        WHERE element_name IS NULL OR element_name = plaza_name
        UNION ALL
        SELECT request_id, node_role, node_id, node_rank
        FROM report_requests JOIN plazas USING (station) JOIN plaza_points USING (station)
        WHERE element_name = node_name AND node_role IN ('origin', 'destination')
    )
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY node_role <> 'plaza', node_role <> 'origin', node_rank) = 1
) USING (request_id)
"""

_REQUESTED_ANCHORS = "SELECT DISTINCT anchor_date FROM report_requests"
SERVE_REPORT_REQUESTS = f"""
WITH figures AS (
    SELECT node_role, station, anchor_date, title, weeks_back, transit_date,
           count(value) AS known_points, max(value) AS peak_value, avg(value) AS mean_value
    FROM (
        SELECT 'plaza' AS node_role, * FROM ({front_pages(_REQUESTED_ANCHORS)})
        UNION ALL SELECT 'origin', * FROM ({_both_charts(ORIGIN_SCOPES, _REQUESTED_ANCHORS)})
        UNION ALL SELECT 'destination', * FROM ({_charts(DESTINATION_SCOPES, "intensity", _REQUESTED_ANCHORS)})
    )
    GROUP BY ALL
)
SELECT request_id, title, weeks_back, transit_date, known_points, peak_value, mean_value
FROM report_requests
JOIN ({RESOLVE_REPORT_REQUESTS}) USING (request_id)
JOIN figures USING (node_role, station, anchor_date)
WHERE node_role = 'plaza' OR ends_with(title, ' ' || node_id)
"""
