"""Per-date high-water marks for the transit log, shared by all jobs that load a warehouse."""

from pyspark.sql import DataFrame

from tollflow import schemas
from tollflow.functions.days import Days, build_date_filter
from tollflow.operators.transits import high_water_marks, latest_cursors
from tollflow.sources.rewrites import RewriteTransaction
from tollflow.sources.tables import Partition, TableSpec
from tollflow.sources.warehouse import Warehouse

# A date's cursor is the maximum index across its rows, so duplicate rows are harmless.
LOAD_CURSORS = TableSpec(
    "load_cursors", schemas.CURSOR, day_column=None, merge=latest_cursors
)


class LoadCursors:
    """Per-date cursors shared by reloads, the live load and late-data merges."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(LOAD_CURSORS)

    def read(self) -> DataFrame:
        """Return the last committed source index for each date."""
        return self.table.read()

    def advance(self, loaded_df: DataFrame, load_id: str) -> None:
        """Advance the cursors past the rows in ``loaded_df``, effective when the load commits."""
        self.table.append(
            high_water_marks(loaded_df).coalesce(1), load_id, rebalance=False
        )

    def restart(
        self, days: Days | None, loaded_df: DataFrame, txn: RewriteTransaction
    ) -> None:
        """Reset the cursors for ``days`` (all if None) from ``loaded_df``, as part of ``txn``."""
        partitions = self.table.committed()
        cursors_df = loaded_df.selectExpr("transit_date", "source_index AS last_index")
        self._save(
            self._apart_from(days, partitions).unionByName(cursors_df), txn.load_id
        )
        txn.supersede(self.table, partitions)

    def forget(self, days: Days) -> None:
        """Delete the cursors for ``days`` so that all their rows are treated as new."""
        partitions = self.table.committed()
        self._save(self._apart_from(days, partitions))
        self.table.drop_partitions(partitions)

    def tidy(self) -> None:
        """Compact the committed cursors into a single load."""
        self.forget([])

    def _apart_from(self, days: Days | None, partitions: list[Partition]) -> DataFrame:
        return self.table.read_partitions(partitions).where(
            ~build_date_filter(days).eqNullSafe(True)
        )

    def _save(self, cursors_df: DataFrame, load_id: str | None = None) -> None:
        self.table.append(
            latest_cursors(cursors_df).coalesce(1), load_id, rebalance=False
        )
