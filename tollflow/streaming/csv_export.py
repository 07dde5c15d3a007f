"""Export-only mode of the live load: write each new transit to CSV once, without changing tables.

Each fetch is published atomically as a folder named after its maximum source index. The output
folder therefore tracks the export's progress, and reprocessing a fetch is a no-op.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tollflow.functions.transits import HOME_STATION
from tollflow.operators.transits import dated_transits
from tollflow.sources import csv_files
from tollflow.sources.landing import Landing
from tollflow.streaming.batches import (
    DEFAULT_INTERVAL,
    for_each_batch,
    create_heartbeat_stream,
)
from tollflow.streaming.online_load import LogSource, poll_transits


class _CsvExporter:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._landing = Landing(spark, folder)
        self.cursor = max(self._landing.fetches(), default=None)

    def write(self, transits: DataFrame) -> None:
        if self.cursor is not None:
            transits = transits.where(col("source_index") > self.cursor)
        (last_index,) = transits.agg(F.max("source_index")).first()
        if last_index is not None:
            self._landing.publish(
                last_index, partial(csv_files.write_transits, transits)
            )
            self.cursor = last_index


def start_csv_export(
    log: DataFrame,
    folder: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    station: int | None = HOME_STATION,
) -> StreamingQuery:
    """Export transits from a log stream to CSV. Fetches must arrive in source index order."""
    exporter = _CsvExporter(log.sparkSession, folder)
    transits = dated_transits(log, station)
    return for_each_batch(
        transits, lambda batch_df, _: exporter.write(batch_df), checkpoint, interval
    )


def start_polled_export(
    spark: SparkSession,
    source: LogSource,
    folder: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    station: int | None = HOME_STATION,
    first_day: date | None = None,
) -> StreamingQuery:
    """Poll ``source`` every ``interval`` and export new transits to CSV."""
    exporter = _CsvExporter(spark, folder)

    def poll_and_export(*_) -> None:
        transits, _ = poll_transits(source, exporter.cursor, station, first_day)
        exporter.write(transits)

    return for_each_batch(
        create_heartbeat_stream(spark), poll_and_export, checkpoint, interval
    )
