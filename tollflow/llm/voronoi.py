"""Jaccard similarity join within a single task, using recursive Voronoi partitioning.

Jaccard distance (one minus the similarity) is a metric. Pivots partition a region into Voronoi
cells. If two sets at most ``radius`` apart fall into different cells, then by the triangle
inequality neither is more than ``2 * radius`` further from the other's pivot than from its own.
Only these boundary sets are replicated into the *window* between the two cells. Every matching pair
(*link*) therefore lies in exactly one cell or window, each of which is itself a region (Jacox and
Samet, "Metric space similarity joins", 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import combinations, permutations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tollflow.llm.ragged import RaggedArray

NUM_PIVOTS = 8
# In a cell all sets have side ANY. In a window, LEFT sets are compared only with RIGHT sets.
ANY, LEFT, RIGHT = 0, 1, 2
# A split must leave at most this fraction of the candidate pairs. Otherwise the sets are roughly
# equidistant and are compared by brute force, in tiles.
MAX_SPLIT_COST_RATIO = 0.9

_BRUTE_FORCE_PAIRS = 300
_TILE_ROWS = 512
_MATRIX_CELLS = 4_000_000
_EPSILON = 1e-9


@dataclass(frozen=True)
class Region:
    """A group of sets that are candidate matches for each other.

    ``shingles`` may omit elements unique to one set; ``size`` still counts them. Two sets that
    share an element of ``earlier`` are compared in another region and skipped here. ``node`` is the
    caller's ID for a set, and ``copies`` is the number of documents with that set.
    """

    node: np.ndarray
    side: np.ndarray
    size: np.ndarray
    copies: np.ndarray
    shingles: RaggedArray
    earlier: RaggedArray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        """Build a region from a record batch, using row indices as node IDs."""
        numeric_columns = (
            batch[name].to_numpy() for name in ("side", "size", "copies")
        )
        list_columns = (
            RaggedArray.of_lists(batch[name]) for name in ("shingles", "earlier")
        )
        return cls(np.arange(batch.num_rows), *numeric_columns, *list_columns)

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(*(column.take(rows) for column in vars(self).values()))


class Subregion(NamedTuple):
    """A cell or window: row indices into the parent region, and each row's join side."""

    name: str
    rows: np.ndarray
    side: np.ndarray


class RegionSplit(NamedTuple):
    """The subregions of a split, and the rows that were linked directly to their pivot."""

    parts: list[Subregion]
    linked_rows: np.ndarray
    pivot_nodes: np.ndarray


def count_candidate_pairs(side: np.ndarray) -> int:
    """Return the number of pairwise comparisons needed for sets with the given join sides."""
    num_any, num_left, num_right = np.bincount(side, minlength=3).tolist()
    return num_any * (num_any - 1) // 2 + num_left * num_right


@dataclass(frozen=True)
class MetricJoin:
    """Similarity join that links sets whose Jaccard similarity is at least ``threshold``.

    Unless ``count_links`` is set, sets linked to the same pivot are not compared with each other.
    They are already connected, so a dense cluster of near-duplicates takes only linear time.
    """

    threshold: Fraction
    count_links: bool

    def join(self, region: Region) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's component label (the minimum row index) and linked document count."""
        labels = np.arange(len(region.node))
        link_counts = np.zeros(len(region.node), np.int64)
        stack = [region]
        while stack:
            current = stack.pop()
            if split := self._useful_division(current):
                _merge_components(
                    labels, current.node[split.linked_rows], split.pivot_nodes
                )
                stack += [
                    replace(current.take(p.rows), side=p.side) for p in split.parts
                ]
                continue
            for src, dst in self._links(current):
                _merge_components(labels, src, dst)
                np.add.at(link_counts, src, region.copies[dst])
                np.add.at(link_counts, dst, region.copies[src])
        return labels, link_counts

    def divide(self, region: Region, candidates: Region) -> RegionSplit:
        """Split ``region``, using as pivots the ``candidates`` not linked to an earlier candidate.

        A row's assignment depends only on the row and the pivots, so several tasks can each split
        part of one region. The *core* of a cell holds sets that need no comparison with each other.
        """
        is_linked = self._are_linked(candidates, candidates)
        pivots = candidates.take(np.flatnonzero(~np.tril(is_linked, -1).any(axis=1)))
        overlap = _intersection_sizes(region.shingles, pivots.shingles)
        # Any set is a valid pivot, and dropping its unique elements moves it closer to its neighbours.
        distance = 1 - overlap / (
            region.size[:, None] + pivots.shingles.lengths - overlap
        )
        cell_ids = distance.argmin(axis=1)
        window_width = 2 * float(1 - self.threshold) + _EPSILON
        near_pivot = distance - distance.min(axis=1, keepdims=True) <= window_width
        if self.count_links:
            first_earlier_keys = pivots.earlier.where(pivots.earlier.positions == 0)
            core_eligible = _intersection_sizes(region.earlier, first_earlier_keys) > 0
        else:
            core_eligible = self._reach_threshold(overlap, region, pivots)
        in_core = core_eligible[np.arange(len(cell_ids)), cell_ids]
        linked_rows = np.flatnonzero(in_core & (not self.count_links))
        subregions = list(_iter_subregions(region.side, cell_ids, near_pivot, in_core))
        return RegionSplit(subregions, linked_rows, pivots.node[cell_ids[linked_rows]])

    def _useful_division(self, region: Region) -> RegionSplit | None:
        num_pairs = count_candidate_pairs(region.side)
        if num_pairs <= _BRUTE_FORCE_PAIRS:
            return None
        candidates = np.random.default_rng(num_pairs).choice(
            len(region.node), NUM_PIVOTS, replace=False
        )
        split = self.divide(region, region.take(candidates))
        subregions = [part for part in split.parts if count_candidate_pairs(part.side)]
        reduces_cost = (
            sum(count_candidate_pairs(part.side) for part in subregions)
            <= MAX_SPLIT_COST_RATIO * num_pairs
        )
        return split._replace(parts=subregions) if reduces_cost else None

    def _links(self, region: Region) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare the sets exactly, tile by tile, and yield the node IDs of the linked pairs."""

        def build_tiles(side: int) -> list[Region]:
            rows = np.flatnonzero(region.side == side)
            return [
                region.take(rows[start:][:_TILE_ROWS])
                for start in range(0, len(rows), _TILE_ROWS)
            ]

        self_join_tiles = build_tiles(ANY)
        right_tiles = build_tiles(RIGHT)
        for i, left in enumerate(self_join_tiles or build_tiles(LEFT)):
            for right in self_join_tiles[i:] or right_tiles:
                is_linked = self._are_linked(left, right)
                if len(left.earlier.values) and len(right.earlier.values):
                    is_linked &= _intersection_sizes(left.earlier, right.earlier) == 0
                rows, columns = np.nonzero(
                    np.triu(is_linked, 1) if left is right else is_linked
                )
                yield left.node[rows], right.node[columns]

    def _are_linked(self, left: Region, right: Region) -> np.ndarray:
        return self._reach_threshold(
            _intersection_sizes(left.shingles, right.shingles), left, right
        )

    def _reach_threshold(
        self, overlap: np.ndarray, left: Region, right: Region
    ) -> np.ndarray:
        union = left.size[:, None] + right.size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def _iter_subregions(
    side: np.ndarray, cell_ids: np.ndarray, near_pivot: np.ndarray, in_core: np.ndarray
) -> Iterator[Subregion]:
    """Yield cells and windows covering each candidate pair once, except pairs within a core."""

    def build_window(name: str, left: np.ndarray, right: np.ndarray) -> Subregion:
        left = left & (side != RIGHT)
        right = right & (side != LEFT)
        rows = np.flatnonzero(left | right)
        return Subregion(name, rows, np.where(left[rows], LEFT, RIGHT))

    is_window = (side != ANY).any()
    cells = [cell_ids == pivot for pivot in range(near_pivot.shape[1])]
    for pivot, in_cell in enumerate(cells):
        non_core_rows = np.flatnonzero(in_cell & ~in_core)
        yield Subregion(f"{pivot}", non_core_rows, side[non_core_rows])
        yield build_window(f"{pivot}<", in_cell & in_core, in_cell & ~in_core)
        if is_window:
            yield build_window(f"{pivot}>", in_cell & ~in_core, in_cell & in_core)
    for i, j in (permutations if is_window else combinations)(range(len(cells)), 2):
        yield build_window(
            f"{i}-{j}", cells[i] & near_pivot[:, j], cells[j] & near_pivot[:, i]
        )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left row and each right row."""
    codes = (
        pa.array(np.concatenate([right.values, left.values]))
        .dictionary_encode()
        .indices
    )
    right_codes, left_codes = np.split(codes.to_numpy(), [len(right.values)])
    num_elements = right_codes.max(initial=-1) + 1
    chunk_size = max(1, min(num_elements, _MATRIX_CELLS // (len(left) + len(right))))

    def build_incidence(rows: RaggedArray, columns: np.ndarray) -> np.ndarray:
        in_chunk = (columns >= 0) & (columns < chunk_size)
        matrix = np.zeros((len(rows), chunk_size), np.float32)
        matrix[rows.owners[in_chunk], columns[in_chunk]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_elements, chunk_size):
        product = (
            build_incidence(left, left_codes - start)
            @ build_incidence(right, right_codes - start).T
        )
        sizes += product.astype(np.int64)
    return sizes


def _merge_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components at both ends of each edge, updating the node ``labels`` in place."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels[:] = parent_labels
