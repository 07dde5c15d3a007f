"""Helpers for deduplicating input tables by ID and tokenizing text in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tollflow.session import materialize


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``content_col``.

    Checks for duplicate keys first to avoid shuffling full rows when the keys are already unique.
    """
    keyed = df.where(col(key).isNotNull())
    (max_count,) = (
        keyed.groupBy(key).agg(count("*").alias("rows")).agg(F.max("rows")).first()
    )
    if not max_count or max_count == 1:
        return keyed
    packed = keyed.select(key, struct("*").alias("row"))
    row = col("row")
    max_row = max_by(row, struct(row[content_col], row.cast("string")))
    return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def prepare_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per document: a bigint ``doc_id``, valid UTF-8 ``text`` and ``extra_cols``."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), text, *extra_cols)
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join with ``rejected`` on ``doc_id``, preserving the schema."""
    deduped = deduplicate_by_key(docs)
    rejected_ids = materialize(rejected.select("doc_id").distinct())
    return deduped.join(
        rejected_ids, deduped["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` documents by hash and return their ``text`` and boolean ``label``.

    Null labels are ignored, and conflicting labels resolve to the maximum. Only the sampled labels
    are broadcast, which avoids shuffling the texts.
    """
    sampled = (
        labels.where(col(label_col).isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.max(col(label_col).cast("int")) > 0).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    return (
        prepare_texts(docs)
        .join(broadcast(materialize(sampled)), "doc_id")
        .select("text", "label")
    )


def extract_words(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_at(offset: int) -> Column:
    """Return the element of the ``words`` column at ``position + offset``, or null if out of range."""
    return get("words", col("position") + offset)
