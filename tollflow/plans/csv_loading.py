"""CSV loader: append transits from CSV files to the raw and minute tables."""

from pyspark.sql import DataFrame

from tollflow.operators.joins import union_all
from tollflow.operators.rollup import roll_up
from tollflow.schemas import STRING, build_schema
from tollflow.sources import csv_files
from tollflow.sources.tables import TableSpec, new_load_id, stream_of
from tollflow.sources.warehouse import ROUTE_MINUTES, TRANSITS, Warehouse

REJECTED_LINES = TableSpec(
    "rejected_lines",
    build_schema(file_name=STRING, line_text=STRING, reason=STRING),
    day_column=None,
)


def load_csv(path: str, warehouse: Warehouse, load_id: str | None = None) -> str:
    """Load a file, or all files in a directory, and return the load ID.

    Nothing is filtered, deleted or merged, so loading a file twice double-counts it. To retry a
    failed load, use the same ``load_id`` for both attempts. Files skipped because their names mark
    them as hidden are recorded in the rejected lines table.
    """
    spark = warehouse.spark
    load_id = load_id or new_load_id("csv")
    if stream_of(load_id):
        raise ValueError(
            f"load ids like {load_id!r} are kept for the batches of streams"
        )
    lines = csv_files.read_lines(spark, path)
    load_lines(lines, warehouse, load_id, csv_files.list_skipped_files(spark, path))
    return load_id


def load_lines(
    lines: DataFrame, warehouse: Warehouse, load_id: str, *skipped_files: DataFrame
) -> None:
    """Parse ``lines`` and append the transits, per-file minute rollups and rejected lines."""
    raw_table = warehouse.table(TRANSITS)
    raw_table.append(csv_files.parse_valid_lines(lines), load_id, rebalance=False)
    warehouse.table(ROUTE_MINUTES).append(
        roll_up(raw_table.read(loads=[load_id]), "file_name"), load_id
    )
    rejected = union_all([csv_files.rejected(lines), *skipped_files])
    warehouse.table(REJECTED_LINES).append(rejected, load_id)
