"""Atomic rewrites of one or more tables, with no data loss or duplicates after a crash.

Writing new rows and dropping old ones takes several statements, between which a reader or another
job would see both. A rewrite therefore registers its load in the journal and commits it once fully
written. At that point, readers of all affected tables switch from the old rows to the new ones.
The next run rolls back any uncommitted load and completes any committed one.
"""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tollflow.functions.days import Days, build_date_filter
from tollflow.sources.tables import Partition, Table, TableSpec, new_load_id
from tollflow.sources.warehouse import Warehouse

# For up to this many days, writing one file per task per day is cheaper than shuffling by day.
_FEW_DAYS = 3


class ConcurrentRewriteError(RuntimeError):
    """Raised when a rewrite is rolled back because another rewrite of the same table started."""


@dataclass(frozen=True)
class RewriteTransaction:
    """An in-progress rewrite, tracking its load ID and the partitions it has ``replaced``."""

    load_id: str
    replaced: dict[Table, list[Partition]] = field(default_factory=dict)

    def supersede(self, table: Table, partitions: list[Partition]) -> None:
        """Mark committed ``partitions`` to be dropped when this transaction commits."""
        if partitions:
            self.replaced.setdefault(table, []).extend(partitions)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        days: Days | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``days`` (the whole table if None) with ``df``, even if it is empty."""
        if days is not None:
            df = df.where(build_date_filter(days, table.spec.day_column))
            rebalance = rebalance and len(days) > _FEW_DAYS
        table.append(df, self.load_id, rebalance)
        self.supersede(table, table.committed(days))


class TableRewriter:
    """Rewrites the table defined by ``spec``, first recovering any interrupted rewrite.

    Changes to the ``related_specs`` tables commit or roll back in the same transaction. Only one
    rewrite of a table may run at a time: a second treats the first as interrupted, causing the
    first to fail. Other uncommitted loads are left untouched.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, *related_specs: TableSpec
    ) -> None:
        self.table = warehouse.table(spec)
        self._warehouse = warehouse
        self._outputs = (spec, *related_specs)
        self._journal = warehouse.journal
        self._suffix = f".{spec.name}"
        self._settle()

    @contextmanager
    def change(self, kind: str) -> Iterator[RewriteTransaction]:
        """Yield a transaction that commits atomically on exit or rolls back on error."""
        txn = RewriteTransaction(new_load_id(kind) + self._suffix)
        self._journal.register(txn.load_id)
        try:
            yield txn
            if txn.load_id not in self._journal.loads():
                raise ConcurrentRewriteError(
                    f"another job is rewriting {self.table.name}"
                )
        except Exception:
            self._undo(txn.load_id)
            raise
        if txn.replaced:
            self._confirm(txn)
        for table, partitions in txn.replaced.items():
            table.drop_partitions(partitions)
        self._journal.delete_load(txn.load_id)

    def replace(
        self, df: DataFrame, days: Days | None = None, rebalance: bool = True
    ) -> str:
        """Run :meth:`RewriteTransaction.replace` in a new transaction and return its load ID."""
        with self.change("replaced") as txn:
            txn.replace(self.table, df, days, rebalance)
        return txn.load_id

    @contextmanager
    def rewrite(
        self, kind: str, days: Days | None = None
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the rows for ``days`` and the load ID under which to append their replacement.

        Concurrently appended loads are preserved.
        """
        partitions = self.table.committed(days)
        with self.change(kind) as txn:
            txn.supersede(self.table, partitions)
            yield self.table.read_partitions(partitions), txn.load_id

    def fold(self, partitions: list[Partition]) -> None:
        """Compact ``partitions`` that share a day into one load, without changing query results."""
        day_counts = Counter(partition.day for partition in partitions)
        if to_compact := [
            partition for partition in partitions if day_counts[partition.day] > 1
        ]:
            df = self.table.read_partitions(to_compact)
            merge_fn = self.table.spec.merge
            with self.change("folded") as txn:
                txn.supersede(self.table, to_compact)
                self.table.append(merge_fn(df) if merge_fn else df, txn.load_id)

    def _confirm(self, txn: RewriteTransaction) -> None:
        entries = [
            struct(
                lit(table.spec.name).alias("table_name"),
                lit(json.dumps(replaced, default=lambda day: day.isoformat())).alias(
                    "replaced"
                ),
            )
            for table, replaced in txn.replaced.items()
        ]
        entries_df = self.table.spark.range(1, numPartitions=1).select(
            inline(array(*entries))
        )
        self._journal.append(entries_df, txn.load_id, rebalance=False)

    def _undo(self, load_id: str) -> None:
        for table in map(self._warehouse.table, self._outputs):
            table.delete_load(load_id)
        self._journal.delete_load(load_id)

    def _settle(self) -> None:
        for load_id in (
            load for load in self._journal.loads() if load.endswith(self._suffix)
        ):
            if self.table.commits().is_finished(load_id):
                for table in map(self._warehouse.table, self._outputs):
                    table.drop_replaced()
                self._journal.delete_load(load_id)
            else:
                self._undo(load_id)
