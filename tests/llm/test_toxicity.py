"""Tests for toxicity scoring. The insults are made-up words."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
    text,
)
from tollflow.llm.segments import SegmentNullModel, maximal_segments
from tollflow.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["grumbix", "snarvok", "snarvoken", "snarvokish"]


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def _segments_by_brute_force(scores, offset=0):
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    return [
        *_segments_by_brute_force(scores[:start], offset),
        (offset + start, offset + end, sum(scores[start:end])),
        *_segments_by_brute_force(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, words_by_doc = random.Random(1), {
        doc_id: generate_words(doc_id, 80) for doc_id in range(300)
    }
    for doc_id in range(0, 300, 10):
        for position in rng.sample(range(80), 3):
            words_by_doc[doc_id][position] = rng.choice(INSULTS)
    words_by_doc |= {
        doc_id: words_by_doc[0] + ["copied"] for doc_id in range(300, 900, 10)
    }
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in words_by_doc] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    )
    return fit_toxicity(docs_df, _make_labels_df(spark, labels))


@settings(max_examples=300, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert maximal_segments(positive_scores, cost=2) == _segments_by_brute_force(scores)


def test_evidence_increases_with_segment_count_and_decreases_with_length():
    null_model = SegmentNullModel(rate=0.01, decay=2)
    assert null_model.evidence([], 0) == null_model.evidence([0.1], 1000) == 0
    assert (
        null_model.evidence([3, 3], 100)
        > null_model.evidence([3], 100)
        > null_model.evidence([3], 10_000)
    )
    assert null_model.evidence([3, 0.01], 100) == null_model.evidence([3], 100) == 6
    assert null_model.p_value(3, 100) == pytest.approx(0.002476, rel=1e-3)


def test_detects_single_toxic_passage_in_long_document(spark, model):
    toxic_text = "GRUMBIX, ba “snarvokly” Grumbix"
    texts = {
        1: f"{text(-1, 60_000)} {toxic_text} {text(-2, 60_000)}",
        2: text(999, 80) + " copied",
    }
    results = index_by_id(score_toxicity(documents(spark, texts), model))
    top_passage = max(results[1].passages, key=lambda passage: passage.score)
    assert (top_passage.start, top_passage.end, top_passage.text) == (
        60_000,
        60_004,
        toxic_text,
    )
    assert results[1].score > 0.8 and results[2].score < 0.1


def test_handles_edge_case_documents(spark, model):
    docs_df = make_edge_case_documents(spark)
    results = index_by_id(score_toxicity(docs_df, model))
    assert results.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 < row.score < THRESHOLD for row in results.values())
    non_toxic_df = drop_toxic(docs_df, model)
    assert (non_toxic_df.columns, index_by_id(non_toxic_df).keys()) == (
        docs_df.columns,
        EDGE_CASE_TEXTS.keys(),
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (-1, 0)], [(2, 0), (3, 0)]])
def test_keeps_all_documents_without_toxic_training_examples(spark, labels):
    docs_df = make_edge_case_documents(spark)
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, _make_labels_df(spark, labels))
    ).count() == len(EDGE_CASE_TEXTS)


def test_handles_empty_input(spark):
    docs_df = documents(spark, {})
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, _make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
