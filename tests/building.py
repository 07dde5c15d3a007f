"""Builders for synthetic test data, with defaults so tests only set the fields they need."""

from collections import Counter
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollflow import schemas
from tollflow.operators.topology import Topology

DAY = date(2018, 5, 22)
DAY_BEFORE = date(2018, 5, 21)
DAY_AFTER = date(2018, 5, 23)

_DEFAULT_TRANSIT = {
    "message_no": 1,
    "station": 6,
    "lane": 2,
    "transit_date": DAY,
    "work_key": "0000601",
    "origin": 13,
    "destination": 1,
    "payment": 8,
    "entry_status": 0,
    "obu_payment": 1,
    "entry_station": 13,
    "entry_date": DAY,
    "entry_lane": 1,
}


def make_log_row(
    index: int, exit_minute: int = 600, travel: int = 0, day: date = DAY, **fields
) -> dict:
    """Build a log row for a trip of ``travel`` seconds ending at ``exit_minute`` on ``day``."""
    times = {"transit_secs": exit_minute * 60, "entry_secs": exit_minute * 60 - travel}
    dates = {"transit_date": day, "entry_date": day}
    return (
        _DEFAULT_TRANSIT
        | {"source_index": index, "advance_flag": 0}
        | times
        | dates
        | fields
    )


def stored(time: str | None = "10:00:00", travel: int | None = 0, **fields) -> dict:
    """Build a row for the raw table."""
    times = {"transit_time": time, "entry_time": "09:50:00", "travel_seconds": travel}
    return _DEFAULT_TRANSIT | times | fields


def minute(
    at: int | None, vehicles: int | None = 1, travel: int | None = 0, **fields
) -> dict:
    """Build a row for the per-minute aggregate table."""
    measures = {"minute_of_day": at, "vehicles": vehicles, "min_travel_seconds": travel}
    return {"origin": 13, "destination": 1, "transit_date": DAY} | measures | fields


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_log_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.LOG, rows)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.RAW, rows)


def make_minutes_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.MINUTE, rows)


def make_single_plaza_topology(spark: SparkSession) -> Topology:
    """Build station 6 with origins 13, 12 and 8, destinations 1 and 5, and main route 13 to 1."""
    node_ids_by_role = {"origin": [13, 12, 8], "destination": [1, 5]}
    points = [
        (6, role, rank, node_id, f"Place {node_id}", 1.0 + node_id, 2.0)
        for role, node_ids in node_ids_by_role.items()
        for rank, node_id in enumerate(node_ids)
    ]
    plazas = frame(spark, schemas.PLAZA, [(6, "Plaza Six", 1.0, 2.0, 13, 1)])
    return Topology(plazas, frame(spark, schemas.POINT, points))


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return a multiset of rows: tuples, or scalars if a single column is selected."""
    if not isinstance(rows, DataFrame):
        return Counter(rows)
    collected = (rows.select(*columns) if columns else rows).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected)
