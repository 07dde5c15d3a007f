"""Append-only ingestion streams for log rows, CSV files and deduplicated log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    every,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tollflow import schemas
from tollflow.functions.clock import minute_of_day
from tollflow.functions.days import collect_distinct_dates
from tollflow.functions.transits import HOME_STATION, all_not_null
from tollflow.operators.joins import fits_broadcast, aggregate_high_cardinality
from tollflow.operators.late_rows import repartition_for_date_write
from tollflow.operators.transits import dated_transits, raw_rows
from tollflow.plans.csv_loading import load_lines
from tollflow.schemas import BIGINT, DATE, INT, MESSAGE_COLUMNS, build_schema
from tollflow.sources import csv_files
from tollflow.sources.tables import TableSpec
from tollflow.sources.warehouse import TRANSITS, Warehouse
from tollflow.streaming.batches import DEFAULT_INTERVAL, Batch, start_stream

# The deduplicated log. Each message keeps the source index of its first occurrence. Duplicates
# share the same digest and minute; the minute is -1 if the message has no time.
UNIQUE_MESSAGES = TableSpec(
    "unique_messages",
    build_schema(schemas.LOG, minute_of_day=INT, digest=BIGINT),
    sorted_by=("minute_of_day",),
)
# The number of duplicates dropped by each batch.
DROPPED_DUPLICATES = TableSpec(
    "dropped_copies",
    build_schema(station=BIGINT, transit_date=DATE, dropped_rows=BIGINT),
    day_column=None,
)


def start_raw_ingest(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    station: int | None = HOME_STATION,
) -> StreamingQuery:
    """Append eligible transits from a log stream to the raw table, however late they arrive."""
    table = warehouse.table(TRANSITS)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(
            repartition_for_date_write(batch_df), batch.load_id, rebalance=False
        )

    raw_df = raw_rows(dated_transits(log, station))
    return start_stream(raw_df, append_batch, warehouse, checkpoint, interval)


def start_csv_ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Load each file from :func:`tollflow.sources.csv_files.stream_lines` exactly once.

    Files must be moved into the watched folder when they are complete, not written in place.
    """

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        load_lines(csv_files.assemble_records(batch_df), warehouse, batch.load_id)

    return start_stream(lines, load_batch, warehouse, checkpoint, interval)


def start_resent_filter(
    log: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Deduplicate messages, regardless of how far apart the duplicates arrive.

    ``dropDuplicates`` would keep every message ever seen in the state store. Duplicates share an
    event time, so each batch instead checks the output table, reading only the matching minutes.
    """
    unique_table = warehouse.table(UNIQUE_MESSAGES)
    dropped_table = warehouse.table(DROPPED_DUPLICATES)

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing_df = unique_table.read(collect_distinct_dates(batch_df)).where(
            _build_minute_pushdown_filter(batch_df)
        )
        unique_table.append(_deduplicate_messages(batch_df, existing_df), batch.load_id)
        received_df = batch_df.selectExpr("station", "transit_date", "1 AS sign")
        written_df = unique_table.read(loads=[batch.load_id]).selectExpr(
            "station", "transit_date", "-1"
        )
        dropped_rows = F.sum("sign").alias("dropped_rows")
        counts_df = (
            received_df.union(written_df)
            .groupBy("station", "transit_date")
            .agg(dropped_rows)
        )
        dropped_table.append(counts_df, batch.load_id, rebalance=False)

    minute = coalesce(minute_of_day("transit_secs"), lit(-1))
    messages = log.withColumns(
        {"minute_of_day": minute, "digest": xxhash64(*MESSAGE_COLUMNS)}
    )
    owned_tables = [UNIQUE_MESSAGES, DROPPED_DUPLICATES]
    return start_stream(
        messages, deduplicate_batch, warehouse, checkpoint, interval, owned_tables
    )


def _build_minute_pushdown_filter(batch_df: DataFrame) -> Column:
    """Build an IN filter of the batch's minutes (at most a day's worth) for Parquet pushdown."""
    (minutes,) = batch_df.agg(collect_set("minute_of_day")).first()
    return expr(f"minute_of_day IN ({', '.join(map(str, minutes)) or 'NULL'})")


def _deduplicate_messages(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each new message, using a null index to mark existing rows."""
    candidates_df = _filter_duplicate_candidates(existing_df, batch_df).drop(
        "source_index"
    )
    return aggregate_high_cardinality(
        batch_df.unionByName(candidates_df, allowMissingColumns=True),
        candidates_df.columns,
        F.min("source_index").alias("source_index"),
        every(all_not_null("source_index")).alias("is_new"),
    ).where("is_new")


def _filter_duplicate_candidates(
    existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Semi-join ``existing_df`` to the batch's digests, if broadcastable, to reduce the shuffle."""
    digests = batch_df.select("digest")
    if not fits_broadcast(digests):
        return existing_df
    return existing_df.join(broadcast(digests), "digest", "left_semi")
