"""End-to-end pipeline tests with injected cases. The texts and the toxic term are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_edge_case_documents,
    text,
)
from tollflow.session import materialize

CLEAN_TEXTS = {doc_id: text(100 + doc_id, 120) for doc_id in range(100)}
TOXIC_TEXTS = {
    doc_id: f"{text(doc_id, 50)} grumbix {text(-doc_id, 9)} grumbix"
    for doc_id in range(1000, 1012)
}
INJECTED_TEXTS = {
    2000: CLEAN_TEXTS[1],
    2001: CLEAN_TEXTS[2] + " one more",
    2002: f"{text(2002, 90)}\n{text(103, 60)}\nThe end.",
    2003: f"{text(104, 60)} {text(105, 60)}",
    2004: f"{text(2004, 90)} {text(9000, 30)}",
    2005: None,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
    labelled_ids = [*CLEAN_TEXTS, *TOXIC_TEXTS][:-2]
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "source": ["made-up"] * len(texts),
            "n_chars": [len(doc_text or "") for doc_text in texts.values()],
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_TEXTS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [text(9000, 30)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def _run_pipeline_stages(spark, docs, corpus_dir):
    """Yield each filter stage's output indexed by id, followed by the packed chunks."""
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        yield index_by_id(docs := filtered_df)
    yield pack(spark, docs, corpus_dir).collect()


def test_each_stage_removes_only_its_target_cases(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    non_toxic, near_deduped, substring_deduped, decontaminated, chunks = (
        _run_pipeline_stages(spark, docs, folder)
    )

    assert non_toxic.keys() == CLEAN_TEXTS.keys() | INJECTED_TEXTS.keys()
    assert non_toxic.keys() - near_deduped.keys() == {2000, 2001}
    assert near_deduped.keys() - substring_deduped.keys() == {2003}
    assert substring_deduped[2002].text == f"{text(2002, 90)}\nThe end."
    assert all(row.n_chars == len(row.text or "") for row in substring_deduped.values())
    assert substring_deduped.keys() - decontaminated.keys() == {2004}
    assert {
        doc_id: decontaminated[doc_id].text for doc_id in CLEAN_TEXTS
    } == CLEAN_TEXTS
    assert sorted(chunk.doc_id for chunk in chunks) == sorted(decontaminated)
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(chunks)


def test_handles_edge_case_rows(spark, folder):
    *_, decontaminated, chunks = _run_pipeline_stages(
        spark, make_edge_case_documents(spark), folder
    )
    assert decontaminated.keys() == EDGE_CASE_TEXTS.keys() - {2, 2**63 - 1}
    assert (decontaminated[0].text, decontaminated[7].text) == (None, "same ")
    assert {chunk.doc_id for chunk in chunks} == decontaminated.keys()


def test_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert not any(_run_pipeline_stages(spark, empty_df, folder))
