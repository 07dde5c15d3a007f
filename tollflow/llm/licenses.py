"""License text detection by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is hashed and joined to its positions in the templates. A match
votes for its diagonal: its document position minus its template position. An exact copy puts all
its votes on one diagonal, while insertions or deletions shift later votes to a nearby one. Nearby
diagonals are therefore merged into a span, which must meet a minimum template coverage.

A word is a sequence of digits, a-z (after lowercasing A-Z) and non-ASCII characters.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    flatten,
    inline,
    lag,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tollflow.llm.corpus import prepare_texts, word_at, extract_words
from tollflow.llm.license_templates import TEMPLATES, Template
from tollflow.session import materialize

NGRAM_SIZE = 3
MIN_COVERAGE = 0.8

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Diagonals are merged if they differ by at most this fraction of the template length. Consecutive
# copies differ by the full length, so they remain separate spans.
_DRIFT_TOLERANCE = 0.25


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per template match in each document.

    Each row has the template's ``label`` and ``phrase`` flag, the zero-based word range from
    ``start`` to ``end`` (exclusive), and ``coverage``, the fraction of template words matched.
    """
    return _merge_votes_into_spans(
        _compute_diagonal_votes(docs, templates), min_coverage
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Aggregate the :func:`find_license_spans` matches per document, scanning the text once.

    ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are their minimum and maximum
    start positions, and ``base_labels`` lists their licenses. ``labels`` lists the licenses of all
    matched templates, and ``score`` is the highest coverage. Documents with no matches or no text
    get zeros, nulls and empty strings.
    """
    votes = materialize(_compute_diagonal_votes(docs, templates))
    word_counts = votes.select("doc_id", "n_words")
    combined = word_counts.unionByName(
        _merge_votes_into_spans(votes, min_coverage), allowMissingColumns=True
    )
    is_phrase = col("phrase")

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    return combined.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        count_if(is_phrase).alias("n_base"),
        F.min(when(is_phrase, col("start"))).alias("first_word"),
        F.max(when(is_phrase, col("start"))).alias("last_word"),
        concat_distinct(when(is_phrase, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        coalesce(F.max("coverage"), lit(0.0)).alias("score"),
    )


def _tokenize(text: Column) -> Column:
    return extract_words(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), _WORD_PATTERN
    )


def _explode_word_positions(df: DataFrame, *key_cols: str) -> DataFrame:
    """Explode ``words`` into a row per ``position``. A text with no words gets a null position."""
    tokenized = df.select(*key_cols, _tokenize(col("text")).alias("words"))
    return tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).withColumn("gram_hash", xxhash64(*map(word_at, range(NGRAM_SIZE))))


def _current_ngram() -> Column:
    return concat_ws(" ", *map(word_at, range(NGRAM_SIZE)))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template n-gram. Templates are plan literals, so their size is fixed."""
    if not templates:
        raise ValueError("there are no templates")
    for part in (
        part for template in templates for part in (template.text, *template.decisive)
    ):
        if len(re.findall(_WORD_PATTERN, part.lower())) < NGRAM_SIZE:
            raise ValueError(f"{part!r} has fewer than {NGRAM_SIZE} words")
    literals = [
        struct(
            lit(index).alias("number"),
            lit(template.label).alias("label"),
            lit(template.text).alias("text"),
            lit(template.phrase).alias("phrase"),
            lit(list(template.decisive)).cast("array<string>").alias("decisive"),
        )
        for index, template in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*literals)))

    def join_and_pad(words: Column) -> Column:
        return concat(lit(" "), array_join(words, " "), lit(" "))

    def is_required(position: Column) -> Column:
        ngram = join_and_pad(F.slice("words", position + 1, NGRAM_SIZE))
        is_decisive = exists(
            "decisive", lambda part: join_and_pad(_tokenize(part)).contains(ngram)
        )
        return col("phrase") | is_decisive

    length = size("words")
    required = F.filter(sequence(lit(0), length - NGRAM_SIZE), is_required).alias(
        "required"
    )
    template = struct("number", "label", "phrase", length.alias("length"), required)
    return (
        _explode_word_positions(templates_df, "number", "label", "phrase", "decisive")
        .where(col("position") + NGRAM_SIZE <= length)
        .select(
            "gram_hash",
            _current_ngram().alias("gram"),
            col("position").alias("place"),
            template.alias("template"),
        )
    )


def _compute_diagonal_votes(
    docs: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Collect matched template positions per diagonal. Every document gets at least one row."""
    template_ngrams = broadcast(_build_template_ngrams(docs.sparkSession, templates))
    is_first = coalesce("position", lit(0)) == 0
    return (
        _explode_word_positions(prepare_texts(docs), "doc_id")
        .join(template_ngrams, "gram_hash", "left")
        .where(col("place").isNotNull() | is_first)
        .groupBy(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            when(col("gram") == _current_ngram(), col("template")).alias("template"),
            (col("position") - col("place")).cast("bigint").alias("diagonal"),
        )
        .agg(collect_list("place").alias("places"))
    )


def _merge_votes_into_spans(votes: DataFrame, min_coverage: float) -> DataFrame:
    """Merge nearby diagonals and keep spans with enough coverage and all required n-grams."""
    length = col("template.length")
    diagonal = col("diagonal")
    window_spec = Window.partitionBy("doc_id", "template").orderBy(diagonal)
    max_drift = when(col("template.phrase"), 0).otherwise(length * _DRIFT_TOLERANCE)
    covered = flatten(
        transform("places", lambda pos: sequence(pos, pos + NGRAM_SIZE - 1))
    )
    return (
        votes.where(col("template").isNotNull())
        .withColumn("breaks", diagonal - lag(diagonal).over(window_spec) > max_drift)
        .withColumn("band", count_if("breaks").over(window_spec))
        .groupBy("doc_id", "template", "band")
        .agg(
            F.min(diagonal + array_min("places")).alias("start"),
            F.max(diagonal + array_max("places") + NGRAM_SIZE).alias("end"),
            array_distinct(flatten(collect_set("places"))).alias("places"),
        )
        .withColumn("coverage", size(array_distinct(covered)) / length)
        .where(col("coverage") >= min_coverage)
        .where(size(array_except("template.required", "places")) == 0)
        .select(
            "doc_id", "template.label", "template.phrase", "start", "end", "coverage"
        )
    )
