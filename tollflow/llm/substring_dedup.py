"""Exact substring deduplication using seed-and-extend matching.

A window is ``least_words`` consecutive words, split on ASCII whitespace and compared verbatim. A
word is removed if it is in a window that also occurs earlier: in a document with a smaller id, or
at an earlier position in the same document. All windows are evaluated against the original input.

1. *Winnowing* selects each window's anchor: the n-gram of ``anchor_words`` words with the minimum
   hash. Identical windows select identical anchors, and adjacent windows usually share one.
2. Each anchor is joined only to its first occurrence in the corpus, so the number of *seeds* is
   linear rather than quadratic in the number of copies of a passage.
3. The words around the first occurrence are joined to the seed's document, and the match is
   *extended* word by word in both directions. Long enough matches are merged into maximal repeats.
4. Two later occurrences of an anchor may share a window that the first one lacks. Seed windows left
   unresolved by extension are therefore compared with each other, which makes the result exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tollflow.llm.corpus import deduplicate_by_key, prepare_texts, extract_words
from tollflow.llm.ragged import RaggedArray, build_coverage_mask
from tollflow.llm.tasks import map_texts
from tollflow.llm.words import Words, sliding_hashes, window_fits
from tollflow.session import Materializer, materialize, workspace

WORD = r"[^\x20\x09-\x0D]+"

# First occurrences are fetched in segments of this many words, so that nearby seeds share a passage
# and the passages extracted from a document are bounded by its length, however often it was copied.
_SEGMENT = 64
_ANCHOR_SCHEMA = "doc_id bigint, position int, anchor bigint"
_EXTENDED_SCHEMA = (
    "doc_id bigint, "
    "repeats array<struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>>, "
    "open_windows array<struct<position: bigint, anchor: bigint, fingerprint: bigint>>"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Window and anchor lengths in words. The anchor length affects performance, not the result."""

    least_words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.least_words:
            raise ValueError("an anchor has from one word to as many as a window")

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend beyond its anchor on either side."""
        return self.least_words - self.anchor_words


def find_repeats(
    docs: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each document's maximal duplicate spans as word ranges ``[start, end)``.

    A span begins with words that occur earlier, in ``source_id`` at ``source_start``. Spans within
    a document are never overlapping or adjacent. Documents shorter than a window have no spans.
    """
    texts = prepare_texts(docs)
    with workspace(docs.sparkSession) as materializer:
        anchors = materializer(
            map_texts(texts, partial(_extract_anchors, rule), _ANCHOR_SCHEMA)
        )
        seeds = _with_first_occurrence(anchors, ["anchor"], materializer)
        seeded = texts.join(
            _extract_source_passages(seeds, texts, rule, materializer), "doc_id"
        )
        extended = materializer(
            map_texts(seeded, partial(_extend_seeds, rule), _EXTENDED_SCHEMA)
        )
        unresolved_windows = extended.select("doc_id", inline("open_windows"))
        residual_spans = _with_first_occurrence(
            unresolved_windows, ["anchor", "fingerprint"], materializer
        ).select(
            "doc_id",
            "position",
            col("position") + rule.least_words,
            "source_id",
            "source_start",
        )
        return materialize(
            _merge_spans(
                extended.select("doc_id", inline("repeats")).union(residual_spans)
            )
        )


def remove_repeats(
    docs: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words``, ``n_removed`` and deduplicated ``text``.

    Words are removed with their trailing whitespace. All other text is unchanged, and a null text
    stays null. The full input row is passed through as the ``document`` struct.
    """
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = find_repeats(docs, rule).groupBy("doc_id").agg(spans)
    text = col("document.text").cast("string")
    # Wrap the split in a generator so it runs once per text, even if a later filter is pushed down.
    words = explode(array(coalesce(extract_words(text, rf"{WORD}\s*"), array())))
    n_removed = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return (
        deduplicate_by_key(docs)
        .select(col("doc_id").cast("bigint"), struct("*").alias("document"))
        .join(spans_by_doc, "doc_id", "left")
        .withColumn("words", words)
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            coalesce(n_removed, lit(0)).alias("n_removed"),
            when(col("spans").isNull(), text)
            .otherwise(_text_outside_spans(text))
            .alias("text"),
            "document",
        )
    )


def _text_outside_spans(text: Column) -> Column:
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", size("words"))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice("words", start + 1, end - start)
    )
    return concat(
        regexp_extract(text, r"^\s*", 0), array_join(flatten(retained_slices), "")
    )


def _with_first_occurrence(
    df: DataFrame, key_columns: list[str], materializer: Materializer
) -> DataFrame:
    """Join each subsequent occurrence of a key to its first occurrence.

    First occurrences are computed by partial aggregation and materialized. This leaves a plain join
    in which adaptive query execution can split skewed keys.
    """
    location = struct(
        col("doc_id").alias("source_id"), col("position").alias("source_start")
    )
    first_occurrences = df.groupBy(*key_columns).agg(
        F.min(location).alias("first"), count("*").alias("occurrences")
    )
    duplicate_keys = materializer(
        first_occurrences.where(col("occurrences") > 1).drop("occurrences")
    )
    duplicates = df.join(duplicate_keys, key_columns).where(location != col("first"))
    return duplicates.select("doc_id", "position", "first.*")


def _extract_source_passages(
    seeds: DataFrame,
    texts: DataFrame,
    rule: SubstringDedupConfig,
    materializer: Materializer,
) -> DataFrame:
    """For each document with seeds, collect the passages around their first occurrences."""
    segment = floor(col("source_start") / _SEGMENT).alias("segment")
    requests = materializer(
        seeds.groupBy("doc_id", "source_id", segment).agg(
            collect_list(struct("position", "source_start")).alias("seeds")
        )
    )
    first_word = greatest(col("segment") * _SEGMENT - rule.reach, lit(0))
    passage_words = F.slice(
        "words", first_word + 1, rule.reach + _SEGMENT + rule.least_words
    )
    passages = (
        texts.withColumnRenamed("doc_id", "source_id")
        .join(
            requests.groupBy("source_id").agg(collect_set("segment").alias("all")),
            "source_id",
        )
        .withColumn("words", extract_words(col("text"), WORD))
        .withColumn("segment", explode("all"))
        .select("source_id", "segment", array_join(passage_words, " ").alias("passage"))
    )
    source = struct("source_id", first_word.alias("first_word"), "passage", "seeds")
    with_passages = requests.join(materializer(passages), ["source_id", "segment"])
    return with_passages.groupBy("doc_id").agg(collect_list(source).alias("sources"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_span = F.min(struct("start", "source_id", "source_start")).alias("opening")
    return (
        spans.withColumn("apart", col("start") > prev_max_end)
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(first_span, F.max("end").alias("end"))
        .select(
            "doc_id",
            "opening.start",
            "end",
            "opening.source_id",
            "opening.source_start",
        )
    )


def _winnow(
    hashes: RaggedArray, rule: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor offset and anchor hash of each window."""
    window_starts = np.flatnonzero(window_fits(hashes, rule.least_words))
    ngram_hashes = sliding_hashes(hashes.values, rule.anchor_words)
    min_hashes = ngram_hashes.copy()
    offsets = np.zeros(len(ngram_hashes), np.int32)
    for offset in range(1, rule.reach + 1):
        np.putmask(
            offsets[:-offset], ngram_hashes[offset:] < min_hashes[:-offset], offset
        )
        np.minimum(
            min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
        )
    return (
        window_starts,
        window_starts + offsets[window_starts],
        min_hashes[window_starts],
    )


def _extract_anchors(rule: SubstringDedupConfig, block: pa.RecordBatch) -> dict:
    hashes = Words.of(block["text"]).hashes
    _, anchor_starts, anchor_hashes = _winnow(hashes, rule)
    is_new = np.diff(anchor_starts, prepend=-1) != 0
    return {
        "doc_id": block["doc_id"].take(hashes.owners[anchor_starts[is_new]]),
        "position": hashes.positions[anchor_starts[is_new]],
        "anchor": anchor_hashes[is_new],
    }


def _extend_seeds(rule: SubstringDedupConfig, block: pa.RecordBatch) -> dict:
    """Extend all seeds of a block at once. Texts and passages share one vocabulary."""
    sources = block["sources"].flatten()
    seeds = sources.field("seeds").flatten()
    source_index = np.repeat(
        np.arange(len(sources)), sources.field("seeds").value_lengths()
    )
    doc_row = np.repeat(np.arange(block.num_rows), block["sources"].value_lengths())[
        source_index
    ]
    source_row = block.num_rows + source_index
    words = Words.of(pa.concat_arrays([block["text"], sources.field("passage")]))
    codes = words.codes.values
    bounds = words.codes.bounds
    source_start = seeds.field("source_start").to_numpy()
    doc_pos = bounds[doc_row] + seeds.field("position").to_numpy()
    source_pos = (
        bounds[source_row]
        + source_start
        - sources.field("first_word").to_numpy()[source_index]
    )

    max_left = np.minimum(
        doc_pos - bounds[doc_row], source_pos - bounds[source_row]
    ).clip(max=rule.reach)
    max_right = np.minimum(
        bounds[doc_row + 1] - doc_pos, bounds[source_row + 1] - source_pos
    ).clip(max=rule.least_words)
    left_len = _match_lengths(codes, doc_pos - 1, source_pos - 1, -1, max_left)
    right_len = _match_lengths(codes, doc_pos, source_pos, 1, max_right)
    valid_seeds = np.flatnonzero(left_len + right_len >= rule.least_words)
    matches = valid_seeds[np.argsort((doc_pos - left_len)[valid_seeds], kind="stable")]
    starts = (doc_pos - left_len)[matches]
    ends = (doc_pos + right_len)[matches]

    prev_max_end = np.append(-1, np.maximum.accumulate(ends))
    first_indices = np.flatnonzero(
        (starts > prev_max_end[:-1]) | (np.diff(doc_row[matches], prepend=-1) != 0)
    )
    first_seeds = matches[first_indices]
    span_starts = starts[first_indices]
    span_lengths = (
        prev_max_end[np.append(first_indices, len(matches))[1:]] - span_starts
    )
    window_starts, anchor_starts, anchor_hashes = _winnow(words.hashes, rule)
    is_matched = build_coverage_mask(len(codes), starts, ends - rule.least_words + 1)
    is_unresolved = (
        build_coverage_mask(len(codes), doc_pos, doc_pos + 1)[anchor_starts]
        & ~is_matched[window_starts]
    )

    def group_by_document(positions: np.ndarray, **fields: np.ndarray) -> pa.Array:
        offsets = pa.array(
            np.searchsorted(positions, bounds[: block.num_rows + 1]), pa.int32()
        )
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(offsets, structs)

    return {
        "doc_id": block["doc_id"],
        "repeats": group_by_document(
            span_starts,
            start=words.codes.positions[span_starts],
            end=words.codes.positions[span_starts] + span_lengths,
            source_id=sources.field("source_id").to_numpy()[source_index[first_seeds]],
            source_start=(source_start - left_len)[first_seeds],
        ),
        "open_windows": group_by_document(
            window_starts[is_unresolved],
            position=words.codes.positions[window_starts[is_unresolved]],
            anchor=anchor_hashes[is_unresolved],
            fingerprint=sliding_hashes(words.hashes.values, rule.least_words)[
                window_starts[is_unresolved]
            ],
        ),
    }


def _match_lengths(
    codes: np.ndarray,
    doc_pos: np.ndarray,
    source_pos: np.ndarray,
    direction: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from ``doc_pos`` and ``source_pos``, up to ``max_lengths``."""
    lengths = np.zeros(len(doc_pos), np.int64)
    active = np.arange(len(doc_pos))
    for step in range(max_lengths.max(initial=0)):
        active = active[max_lengths[active] > step]
        shift = direction * step
        active = active[
            codes[doc_pos[active] + shift] == codes[source_pos[active] + shift]
        ]
        lengths[active] += 1
    return lengths
