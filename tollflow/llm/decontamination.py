"""Finding benchmark text in training documents by spaced seeds, with built-in functions only.

A seed is the hash of the words that a mask picks from some place on. Two passages that differ in a
few words still share a seed wherever a mask skips the differences. Seeds of documents and benchmark
items are joined, and the words around each hit are then compared one by one.

Words are runs of letters and digits, lower-cased, so punctuation and layout hide nothing.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tollflow.llm.corpus import prepare_texts, without, word_at, extract_words
from tollflow.session import materialize

# The benchmark's seeds are broadcast as a bitmap of at most this many 64-bit cells, so that only
# likely hits are shuffled. A larger benchmark fills more bits; it never enlarges the broadcast.
BITMAP_CELLS = 2**21

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive words of an item with at most ``substitutions`` changed.

    A shorter item must be there whole, with proportionally fewer changes. One of fewer than
    ``least_words`` could be there by chance, and is not looked for. The ``masks`` must leave no
    such overlap without a seed, which is checked.
    """

    window: int = 13
    substitutions: int = 2
    least_words: int = 8
    masks: tuple[str, ...] = ("1111101", "1011111", "11100111")

    def __post_init__(self) -> None:
        for width in range(self.least_words, self.window + 1):
            placed = [
                {start + offset for offset in offsets}
                for offsets in self.offsets
                for start in range(width - max(offsets))
            ]
            for changed in combinations(
                range(width), width * self.substitutions // self.window
            ):
                if not any(seed.isdisjoint(changed) for seed in placed):
                    raise ValueError(
                        f"no mask finds {width} words with changes at {changed}"
                    )

    @property
    def offsets(self) -> list[list[int]]:
        """The places that each mask picks."""
        return [
            [place for place, mark in enumerate(mask) if mark == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """How far before a seed a window that contains it can start."""
        return self.window - 1 - min(map(max, self.offsets))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per document, item of ``benchmark`` (``item_id``, ``text``) and alignment of the two.

    The overlap runs from the document's word ``start`` up to ``end``, and from the item's word
    ``item_start``; ``n_matched`` of those words are equal. Items without text match nothing, and
    repeated items count once. An item without an id is reported under a null one.
    """
    items = _generate_seeds(
        benchmark.select("item_id", "text").distinct(), "item_id", rule
    ).select(
        "item_id",
        "seed",
        col("position").alias("item_position"),
        size("words").alias("item_words"),
        _context_words(rule).alias("item_context"),
    )
    items = materialize(items)
    likely = _filter_by_bitmap(
        _generate_seeds(prepare_texts(docs), "doc_id", rule), items
    )
    hits = likely.select(
        "doc_id", "seed", "position", _context_words(rule).alias("context")
    ).join(items, "seed")
    matches = hits.withColumn("equal", _matching_offsets(rule)).select(
        "doc_id",
        "item_id",
        "position",
        (col("position") - col("item_position")).alias("diagonal"),
        explode_outer(_verified_offsets(rule)).alias("offset"),
    )
    return (
        matches.where(col("offset").isNotNull())
        .groupBy("doc_id", "item_id", "diagonal")
        .agg(collect_set(col("position") + col("offset")).alias("words"))
        .select(
            "doc_id",
            "item_id",
            array_min("words").alias("start"),
            (array_max("words") + 1).alias("end"),
            (array_min("words") - col("diagonal")).alias("item_start"),
            size("words").alias("n_matched"),
        )
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per document: whether it is ``contaminated``, by which ``item_ids``, and how much.

    ``n_matched`` counts the equal words of its largest overlap, and is 0 for a clean document.
    """
    found = materialize(find_overlaps(docs, benchmark, rule))
    documents = docs.select(col("doc_id").cast("bigint")).dropna()
    return (
        documents.unionByName(found, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("start") > 0).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            count("start").alias("n_overlaps"),
            coalesce(F.max("n_matched"), lit(0)).cast("bigint").alias("n_matched"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents without any overlap, with all their columns. Those without text stay."""
    return without(docs, find_overlaps(docs, benchmark, rule))


def _generate_seeds(rows: DataFrame, key: str, rule: OverlapRule) -> DataFrame:
    """A ``seed`` for each mask at each ``position`` of the ``words`` at which the mask fits."""
    seeds = [
        when(
            word_at(max(offsets)).isNotNull(),
            xxhash64(lit(mask), *map(word_at, offsets)),
        )
        for mask, offsets in enumerate(rule.offsets)
    ]
    return (
        rows.select(key, extract_words(lower("text"), _WORD).alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select(key, "words", "position", explode(array(*seeds)).alias("seed"))
        .where(col("seed").isNotNull())
    )


def _filter_by_bitmap(seeds: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``seeds`` that may be among ``wanted``; none that is there is lost."""
    cell = pmod(shiftright("seed", 6), lit(BITMAP_CELLS)).alias("cell")
    bit = expr("shiftleft(1L, int(seed & 63))")
    bitmap = wanted.groupBy(cell).agg(bit_or(bit).alias("bits"))
    marked = seeds.select("*", cell).join(broadcast(bitmap), "cell")
    return marked.where(col("bits").bitwiseAND(bit) != 0)


def _context_words(rule: OverlapRule) -> Column:
    return array(*map(word_at, range(-rule.reach, rule.window)))


def _matching_offsets(rule: OverlapRule) -> Column:
    """The places around a hit, counted from it, at which document and item have the same word."""
    offsets = sequence(lit(-rule.reach), lit(rule.window - 1))
    return F.filter(
        offsets, lambda _, at: get("context", at) == get("item_context", at)
    )


def _verified_offsets(rule: OverlapRule) -> Column:
    """The ``equal`` places that lie in a window of the item with few enough substitutions."""
    width = least(lit(rule.window), "item_words")
    needed = width - floor(width * rule.substitutions / rule.window)

    def fits_item(start: Column) -> Column:
        first = col("item_position") + start
        return (
            (first >= 0)
            & (first + width <= col("item_words"))
            & (width >= rule.least_words)
        )

    def equal_from(start: Column) -> Column:
        return F.filter(
            "equal", lambda offset: offset.between(start, start + width - 1)
        )

    starts = F.filter(sequence(lit(-rule.reach), lit(0)), fits_item)
    windows = F.filter(
        transform(starts, equal_from), lambda equal: size(equal) >= needed
    )
    return array_distinct(flatten(windows))
