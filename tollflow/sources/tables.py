"""Parquet tables in the Spark catalog, partitioned by day and load ID.

Parquet has no ``UPDATE`` or ``DELETE``, so every change uses two operations: overwriting a load's
partitions and dropping partitions. Writing again with the same load ID overwrites the previous
attempt, which makes retries and replayed micro-batches idempotent.

A multi-statement load, such as a micro-batch or a rewrite, is invisible to readers and other jobs
until it is committed in the database's journal.

All tables are managed: the catalog owns their files, and this module never accesses them by path.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, datediff, lit
from pyspark.sql.types import StructType

from tollflow.functions.days import Days, date_literal, day_from_iso, build_date_filter
from tollflow.schemas import STRING, require_schema, build_schema
from tollflow.session import unsorted_writes

LOAD_ID = "load_id"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500
# For up to this many days, query the catalog per day instead of listing all partitions.
_MAX_DAYS_LISTED_INDIVIDUALLY = 31
_BATCH_PREFIX = "stream-"


def new_load_id(kind: str) -> str:
    """Generate a unique load ID, prefixed with the ``kind`` of job writing the rows."""
    return f"{kind}-{uuid.uuid4().hex[:16]}"


def batch_load_id(stream_id: str, batch_id: int) -> str:
    """Return the load ID for a micro-batch. Load IDs from one stream sort in batch order."""
    return f"{_BATCH_PREFIX}{stream_id}.{batch_id:09d}"


def stream_of(load_id: str) -> str | None:
    """Return the stream prefix of ``load_id``, or None for a non-streaming load."""
    return load_id.partition(".")[0] if load_id.startswith(_BATCH_PREFIX) else None


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[a-z0-9][a-z0-9_.-]*", load_id):
        raise ValueError(
            f"a load id is made of a-z, 0-9, '_', '.' and '-', unlike {load_id!r}"
        )
    return load_id


class Partition(NamedTuple):
    """A table partition, identified by its day (which may be None) and load ID."""

    day: date | None
    load_id: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, schema and optional date partition column.

    ``optional`` columns record row provenance and default to null if a writer omits them.
    Files are sorted on the ``sorted_by`` columns so that filters on them skip most Parquet pages.

    If ``merge`` is set, the table is merge-on-read: loads hold changes, which are merged into one
    row per key and then filtered by the SQL predicate ``shown``.
    """

    name: str
    schema: StructType
    day_column: str | None = "transit_date"
    optional: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    shown: str = "true"

    @property
    def partition_columns(self) -> list[str]:
        return [self.day_column, LOAD_ID] if self.day_column else [LOAD_ID]


# Commit log of each stream's last committed batch and each in-progress rewrite. A fully written
# rewrite also has one row per table, listing the partitions it replaces.
JOURNAL = TableSpec(
    "journal", build_schema(table_name=STRING, replaced=STRING), day_column=None
)


@dataclass(frozen=True)
class Commits:
    """A snapshot of the commit state recorded in the journal."""

    last_batches: dict[str, str]
    unfinished_rewrites: set[str]
    replaced: dict[str, set[Partition]]

    @classmethod
    def of(cls, journal: "Table") -> "Commits":
        load_ids = sorted(journal.loads())
        pending_rewrites = {load_id for load_id in load_ids if not stream_of(load_id)}
        replaced = {}
        for load_id in sorted(pending_rewrites):
            for entry in journal.read(loads=[load_id]).collect():
                pending_rewrites.discard(load_id)
                replaced.setdefault(entry.table_name, set()).update(
                    Partition(day and day_from_iso(day), old_load_id)
                    for day, old_load_id in json.loads(entry.replaced)
                )
        if pending_rewrites:
            # A rewrite with no commit record may have finished since it was listed.
            pending_rewrites &= journal.loads()
        last_batches = {
            stream_of(load_id): load_id for load_id in filter(stream_of, load_ids)
        }
        return cls(last_batches, pending_rewrites, replaced)

    def is_finished(self, load_id: str) -> bool:
        if stream_prefix := stream_of(load_id):
            return load_id <= self.last_batches.get(stream_prefix, "")
        return load_id not in self.unfinished_rewrites

    def finished(self) -> Column:
        """Return a partition filter equivalent to :meth:`is_finished`."""
        load = col(LOAD_ID)
        is_committed = ~load.startswith(_BATCH_PREFIX) & ~load.isin(
            sorted(self.unfinished_rewrites)
        )
        for stream_prefix, last_load_id in self.last_batches.items():
            is_committed |= load.between(stream_prefix, last_load_id)
        return is_committed


@dataclass(frozen=True)
class Table:
    """A managed table in ``database``, defined by ``spec``."""

    spark: SparkSession
    database: str
    spec: TableSpec

    @property
    def name(self) -> str:
        return f"{self.database}.{self.spec.name}"

    def create(self) -> None:
        """Create the table if it does not exist."""
        columns = build_schema(self.spec.schema, load_id=STRING).toDDL()
        # Other jobs may delete their journal entries while the journal is being read.
        ignore_missing = self.spec is JOURNAL
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', ignoreMissingFiles '{ignore_missing}') "
            f"PARTITIONED BY ({', '.join(self.spec.partition_columns)})"
        )

    def drop(self) -> None:
        """Drop the table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def read(
        self,
        days: Days | None = None,
        loads: Collection[str] | None = None,
        including: str | None = None,
    ) -> DataFrame:
        """Read committed rows plus the uncommitted load ``including``, optionally for ``days``.

        If ``loads`` is given, read only those loads as written, regardless of commit state.
        """
        if loads is not None:
            return self._scan(days, col(LOAD_ID).isin(sorted(loads)))
        commits = self.commits()
        is_visible = commits.finished() | col(LOAD_ID).isin(
            [including] if including else []
        )
        df = self._scan(
            days, is_visible & ~self._among(commits.replaced.get(self.spec.name, ()))
        )
        if self.spec.merge:
            df = self.spec.merge(df).where(self.spec.shown)
        return df.select(*self.spec.schema.names)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions as written, without merging."""
        days = (
            {partition.day for partition in partitions}
            if self.spec.day_column
            else None
        )
        return self._scan(days, self._among(partitions))

    def commits(self) -> Commits:
        """Return a snapshot of the journal in this table's database."""
        return Commits.of(Table(self.spark, self.database, JOURNAL))

    def partitions(
        self, days: Days | None = None, load_id: str | None = None
    ) -> list[Partition]:
        """List the partitions in the catalog, optionally filtered by ``days`` and ``load_id``."""
        load_filter = [f"{LOAD_ID} = '{_validate_load_id(load_id)}'"] if load_id else []
        if days is None:
            return self._listed(load_filter)
        day_set = set(days)
        if len(day_set) > _MAX_DAYS_LISTED_INDIVIDUALLY:
            return [part for part in self._listed(load_filter) if part.day in day_set]
        return [
            part
            for day in day_set
            for part in self._listed([self._day_is(day), *load_filter])
        ]

    def committed(self, days: Days | None = None) -> list[Partition]:
        """List the committed :meth:`partitions` that have not been replaced."""
        commits = self.commits()
        replaced = commits.replaced.get(self.spec.name, ())
        committed = (
            part for part in self.partitions(days) if commits.is_finished(part.load_id)
        )
        return [partition for partition in committed if partition not in replaced]

    def days(self, load_id: str | None = None) -> set[date | None]:
        """Return the days that have a partition, optionally filtered by ``load_id``."""
        return {partition.day for partition in self.partitions(load_id=load_id)}

    def loads(self) -> set[str]:
        """Return the IDs of all loads that have a partition."""
        return {partition.load_id for partition in self.partitions()}

    def append(
        self, df: DataFrame, load_id: str | None = None, rebalance: bool = True
    ) -> str:
        """Append ``df`` as a single load, without merging, and return the load ID.

        Rebalancing produces evenly sized files: one for a low-volume day, and many, written in
        parallel, for a high-volume day. It requires a shuffle, so disable it when each partition
        of ``df`` already covers only a few days, as with a log in arrival order.
        """
        load_id = _validate_load_id(load_id or new_load_id("append"))
        df = self._conform(df)
        day_cols = self.spec.partition_columns[:-1]
        if rebalance:
            df = df.hint("rebalance", *day_cols)
        if self.spec.sorted_by:
            df = df.sortWithinPartitions(*day_cols, *self.spec.sorted_by)
        data_cols = [name for name in df.columns if name not in day_cols]
        with unsorted_writes(df.sparkSession):
            df.select(*data_cols, *day_cols, lit(load_id)).write.insertInto(
                self.name, overwrite=True
            )
        return load_id

    def register(self, load_id: str) -> None:
        """Register a load in the catalog as a partition with no day, even if it has no rows."""
        clause = self._clause(Partition(None, load_id))
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clause}")

    def delete_days(self, days: Days) -> None:
        """Delete the rows for ``days``. Days with no rows are ignored."""
        self.drop_partitions(self.partitions(days))

    def delete_load(self, load_id: str) -> None:
        """Delete the rows written by ``load_id``."""
        self.drop_partitions(self.partitions(load_id=load_id))

    def keep_only(self, load_id: str) -> None:
        """Delete all loads except ``load_id``."""
        self.drop_partitions(
            part for part in self.partitions() if part.load_id != load_id
        )

    def drop_replaced(self) -> None:
        """Drop replaced partitions left behind by an interrupted rewrite."""
        self.drop_partitions(self.commits().replaced.get(self.spec.name, ()))

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop ``partitions``, ignoring any that do not exist."""
        clauses = [self._clause(partition) for partition in partitions]
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            chunk = ", ".join(clauses[start : start + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {chunk}")

    def _conform(self, df: DataFrame) -> DataFrame:
        for name in set(self.spec.optional) - set(df.columns):
            df = df.withColumn(name, lit(None).cast(self.spec.schema[name].dataType))
        return require_schema(df, self.spec.schema)

    def _scan(self, days: Days | None, predicate: Column) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name).where(
            build_date_filter(days, self.spec.day_column) & predicate
        )
        return df.select(*self.spec.schema.names)

    def _among(self, partitions: Collection[Partition]) -> Column:
        if not partitions or not self.spec.day_column:
            return col(LOAD_ID).isin(sorted(load_id for _, load_id in partitions))
        ordinal = datediff(self.spec.day_column, date_literal(date.min)) + 1
        keys = (
            f"{load_id}/{day.toordinal()}" if day else load_id
            for day, load_id in partitions
        )
        return concat_ws("/", LOAD_ID, ordinal.cast("string")).isin(sorted(keys))

    def _listed(self, conditions: list[str]) -> list[Partition]:
        clause = f" PARTITION ({', '.join(conditions)})" if conditions else ""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name}{clause}"
        ).collect()
        return [self._parse(path) for (path,) in partition_rows]

    def _day_is(self, day: date | None) -> str:
        return f"{self.spec.day_column} = " + (
            f"'{day.isoformat()}'" if day else "NULL"
        )

    def _clause(self, partition: Partition) -> str:
        load_sql = f"{LOAD_ID} = '{_validate_load_id(partition.load_id)}'"
        day_sql = f"{self._day_is(partition.day)}, " if self.spec.day_column else ""
        return f"PARTITION ({day_sql}{load_sql})"

    def _parse(self, path: str) -> Partition:
        values = dict(segment.split("=", 1) for segment in path.split("/"))
        day = values.get(self.spec.day_column, _NULL_PARTITION)
        return Partition(
            None if day == _NULL_PARTITION else day_from_iso(day), values[LOAD_ID]
        )
