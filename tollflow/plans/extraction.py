"""Incremental extraction: write transits logged since the last fetch to the landing zone."""

from pyspark.sql import DataFrame

from tollflow import schemas
from tollflow.functions.transits import HOME_STATION
from tollflow.operators.transits import (
    advance_cursors,
    dated_transits,
    filter_after_cursors,
)
from tollflow.sources.landing import Landing
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import Warehouse

EXTRACT_CURSORS = TableSpec("extract_cursors", schemas.CURSOR, day_column=None)


def extract_new_transits(
    log: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    station: int | None = HOME_STATION,
) -> int | None:
    """Write eligible log rows past each date's cursor to the landing zone as a single fetch.

    Returns the fetch number, or None without landing anything if there are no new rows. Assumes
    that rows become visible in the log in index order.
    """
    transits = dated_transits(schemas.require_schema(log, schemas.LOG), station)
    new_transits = filter_after_cursors(transits, update_cursors(landing, warehouse))
    if new_transits.isEmpty():
        return None
    fetch_id = landing.land(new_transits)
    update_cursors(landing, warehouse)
    return fetch_id


def update_cursors(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Advance the saved cursors to the latest fetch in the landing zone and return them.

    Cursors advance only after rows have landed, so a failure before the write skips no rows and a
    failure just after it causes no duplicates.
    """
    table = warehouse.table(EXTRACT_CURSORS)
    for fetch_id in landing.fetches()[-1:]:
        load_id = f"fetch-{fetch_id}"
        if load_id not in (saved_loads := table.loads()):
            cursors = advance_cursors(
                table.read(loads=saved_loads), landing.read(schemas.LOG, fetch_id)
            )
            table.keep_only(table.append(cursors, load_id, rebalance=False))
    return table.read()
