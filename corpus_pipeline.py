"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
Edge cases follow :mod:`tollflow.llm`: null text is treated as empty and passes every filter,
rows with a null id are dropped, and rows that share an id are treated as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, when

from tollflow.llm import (
    decontamination,
    jaccard_join,
    packing,
    substring_dedup,
    toxicity,
)
from tollflow.llm.queries import get_packing_encoder, read_table
from tollflow.session import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(examples, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words, and drop documents that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for the modified documents.
    """
    is_modified = col("n_removed") > 0
    document = col("document").withField("text", col("text"))
    if dtype := dict(docs.dtypes).get("n_chars"):
        n_chars = when(is_modified, length("text").cast(dtype)).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    deduped_df = substring_dedup.remove_repeats(docs).where(
        ~is_modified | expr("n_removed < n_words")
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk an offset in a 4096-token sequence."""
    chunks = packing.chunk_documents(docs, get_packing_encoder(spark))
    return packing.pack(chunks).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
