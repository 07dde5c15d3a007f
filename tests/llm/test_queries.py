"""Tests for the predefined corpus queries, run against the sample tables."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, run_sql
from tollflow.llm import quality, queries, queries_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def _table(folder, name):
    return pq.read_table(folder / f"{name}.parquet").to_pandas()


def _compute_expected_token_ids(folder, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    docs_pdf = _table(folder, "documents").sort_values("doc_id")
    encodings = tokenizer.encode_batch(
        docs_pdf.text.fillna("").tolist(), add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(docs_pdf.doc_id, encodings)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_substrings, queries_sql.DEDUPLICATED_SUBSTRINGS),
        (queries.license_scan, queries_sql.LICENSE_PHRASES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    tables = {
        name: pq.read_table(folder / f"{name}.parquet")
        for name in ("documents", "pages")
    }
    expected = run_sql(sql, folder, **tables)
    assert_same_rows(
        query(spark, str(folder)).select(*expected.column_names).toArrow(), expected
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    scores_pdf = queries.toxicity_scores(spark, str(folder)).toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(_table(folder, "labels"))
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        2 * true_positives / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        > 0.88
    )
    assert ((held_out_pdf.score - held_out_pdf.toxic) ** 2).mean() < 0.02


def test_languages_are_predicted_for_held_out_documents(spark, folder):
    predictions_pdf = queries.predicted_languages(spark, str(folder)).toPandas()
    assert predictions_pdf.score.between(0, 1).all()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        _table(folder, "documents")
    )
    assert {zlib.crc32(b"%d" % doc_id) % 5 for doc_id in held_out_pdf.doc_id} == {0}
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    assert held_out_pdf.rejected.mean() < 0.05


def test_quality_filter_separates_high_and_low_quality_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = quality.fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    assessed_df = quality.assess_quality(docs_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = (
        assessed_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, folder
):
    benchmark_items = [
        " ".join(item.split()) for item in _table(folder, "benchmark").text
    ]
    docs_pdf = _table(folder, "documents")
    normalized_texts = docs_pdf.text.str.split().str.join(" ")
    full_match_ids = set(
        docs_pdf.doc_id[
            normalized_texts.map(
                lambda text: any(item in text for item in benchmark_items)
            )
        ]
    )
    result_pdf = queries.benchmark_contamination(spark, str(folder)).toPandas()
    assert len(result_pdf) == len(docs_pdf)
    assert full_match_ids <= set(result_pdf.doc_id[result_pdf.contaminated])
    assert 0 < result_pdf.contaminated.sum() < 2 * len(full_match_ids)


def test_token_files_match_reference_tokenizer(spark, folder):
    expected, start = [], 0
    for doc_id, token_ids in _compute_expected_token_ids(
        folder, "byte_bpe_50k.json", end_id=0
    ).items():
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(queries.token_file_contents(spark, str(folder)).collect()) == expected


def test_packing_includes_each_token_once_with_little_padding(spark, folder):
    tokens_by_doc = _compute_expected_token_ids(folder, "word_bpe_49k.json", end_id=2)
    pieces = queries.packed_pieces(spark, str(folder)).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) / (4096 * len(sequence_lengths)) > 0.99
