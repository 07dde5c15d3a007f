"""Predefined queries that run each operator on a data directory with production settings.

The directory holds the ``documents``, ``labels``, ``benchmark`` and raw web ``pages`` tables. If
an operator's full output is large, its query returns a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tollflow.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    packing,
    quality,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from tollflow.llm.tokenizing import DocumentEncoder, tokenizer_path
from tollflow.session import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_packing_encoder(spark: SparkSession) -> DocumentEncoder:
    """Load the encoder (tokenizer and end token id) used for training sequences."""
    return DocumentEncoder.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=2)


def _is_held_out(fold: int, folds: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds == fold).alias("held_out")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate words removed per document and a hash of the remaining text."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), r"\s+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, folds=4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, folds=5)
    models = language_id.fit_language_models(docs.where(~held_out))
    return language_id.identify_languages(docs, models).select(
        "doc_id",
        held_out,
        col("lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's sequence id and offset after packing into 4096-token sequences."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), get_packing_encoder(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.summarize_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back record metadata through the merged index."""
    collection = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark)
    )
    records = collection.read()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    encoder = DocumentEncoder.load(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    docs = read_table(spark, data_dir, "documents")
    dataset = token_files.write_token_files(docs, new_scratch_path(spark), encoder)
    return dataset.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using 4-word shingles and Jaccard >= 0.85."""
    config = jaccard_join.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard_join.cluster_similar_documents(
        read_table(spark, data_dir, "documents"), config
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("boilerplate_lines")
