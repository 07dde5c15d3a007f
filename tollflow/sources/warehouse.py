"""The warehouse database and the core table definitions shared across jobs."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tollflow import schemas
from tollflow.schemas import BIGINT, DATE, STRING, build_schema
from tollflow.session import new_scratch_path
from tollflow.sources.tables import JOURNAL, Table, TableSpec, stream_of

# Raw table: one row per loaded transit, with its source log index or file name.
TRANSITS = TableSpec(
    "transits",
    build_schema(schemas.RAW, source_index=BIGINT, file_name=STRING),
    optional=("source_index", "file_name"),
)

# Per-minute aggregates. A route and minute has multiple rows if its transits span multiple loads.
ROUTE_MINUTES = TableSpec(
    "route_minutes",
    build_schema(schemas.MINUTE, file_name=STRING),
    optional=("file_name",),
)

# Network-wide per-minute aggregates, with traffic counted separately for each station.
STATION_MINUTES = TableSpec(
    "station_minutes", build_schema(build_schema(station=BIGINT), schemas.MINUTE)
)

# Minute buckets still open in the live load. Rows without a route also keep a bucket open.
HELD_MINUTES = TableSpec("held_minutes", schemas.MINUTE)

# Loaded transits that were not assigned to a minute bucket, with the reason.
UNBUCKETED_TRANSITS = TableSpec(
    "unbucketed_transits",
    build_schema(source_index=BIGINT, station=BIGINT, transit_date=DATE, reason=STRING),
)

# Per-minute rows with an invalid key.
QUARANTINED_MINUTES = TableSpec("quarantined_minutes", schemas.MINUTE, day_column=None)


@dataclass(frozen=True)
class Warehouse:
    """A database of :class:`Table` objects, with the same lifetime as the session's catalog."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Warehouse":
        """Open ``database``, creating it (at ``location``, if given) if it does not exist."""
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        statement = f"CREATE DATABASE IF NOT EXISTS {database}"
        if location:
            escaped = location.replace("\\", "\\\\").replace("'", "\\'")
            statement += f" LOCATION '{escaped}'"
        spark.sql(statement)
        Table(spark, database, JOURNAL).create()
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in the shared directory."""
        return cls.open(spark, f"tollflow_{uuid.uuid4().hex}", new_scratch_path(spark))

    @property
    def journal(self) -> Table:
        return Table(self.spark, self.database, JOURNAL)

    def finish_batch(self, load_id: str) -> None:
        """Atomically commit a stream's writes to all tables, up to and including ``load_id``."""
        self.journal.register(load_id)
        self.journal.drop_partitions(
            p
            for p in self.journal.partitions()
            if stream_of(load_id) < p.load_id < load_id
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it if it does not exist."""
        table = Table(self.spark, self.database, spec)
        table.create()
        return table

    def drop(self, spec: TableSpec) -> None:
        """Drop the table for ``spec`` if it exists."""
        Table(self.spark, self.database, spec).drop()
