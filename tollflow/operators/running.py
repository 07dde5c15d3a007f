"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    shiftright,
    sort_array,
)

_BLOCK_BITS = 22


def integer_blocks(column: str) -> list[Column]:
    """Return nested block IDs for a 64-bit position, with at most 2**22 children per block."""
    return [shiftright(column, 2 * _BLOCK_BITS), shiftright(column, _BLOCK_BITS)]


@dataclass(frozen=True)
class _SmallestElements:
    """A bottom-k aggregate over arrays, usable like a built-in in ``agg`` or over a window."""

    count: int
    column: str

    def alias(self, name: str) -> Column:
        return self._least(collect_list(self.column)).alias(name)

    def over(self, window: WindowSpec) -> Column:
        return self._least(collect_list(self.column).over(window))

    def _least(self, arrays: Column) -> Column:
        return F.slice(sort_array(flatten(arrays)), 1, self.count)


def smallest_elements(count: int) -> Callable[[str], _SmallestElements]:
    """Build an aggregate that returns the ``count`` smallest elements across arrays.

    Intended for :func:`with_preceding_aggregates` with small blocks.
    """
    return partial(_SmallestElements, count)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    blocks: Sequence[Column],
    **outputs: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add a column per output that aggregates the preceding rows with the same ``keys``.

    Equivalent to a window from the start of the group to the previous row, but computed as a
    parallel prefix scan. Each block is scanned independently, seeded with the aggregate of the
    preceding blocks, so no window partition holds more than one block of a group.

    ``blocks`` are listed from coarsest to finest. Rows are ordered by block and then by
    ``position``, which must be unique within a block. Each output is ``name=(aggregate, column)``,
    where the aggregate must be able to merge partial results, like sum, min or max. The output is
    null for a group's first row.
    """
    levels = {f"_block{depth}": block for depth, block in enumerate(blocks)}
    values = {name: col(column) for name, (_, column) in outputs.items()}
    aggregates = {name: aggregate for name, (aggregate, _) in outputs.items()}
    scanned = _scan(
        df.withColumns(levels | values), list(keys), [*levels, position], aggregates
    )
    return scanned.drop(*levels)


def _scan(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    aggregates: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each value with the aggregate of the preceding values, ordered by ``order_cols``."""
    *block_cols, position = order_cols
    scan_input = df.withColumn("_member", lit(True))
    if block_cols:
        totals = df.groupBy(*keys, *block_cols).agg(
            *[aggregate(name).alias(name) for name, aggregate in aggregates.items()]
        )
        seed_rows = _scan(totals, keys, block_cols, aggregates).withColumn(
            "_member", lit(False)
        )
        scan_input = scan_input.unionByName(seed_rows, allowMissingColumns=True)
    window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy("_member", position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {
        name: aggregate(name).over(window) for name, aggregate in aggregates.items()
    }
    return scan_input.withColumns(running_cols).where("_member").drop("_member")
