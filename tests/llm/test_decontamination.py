import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
    text,
)
from tollflow.llm import decontamination
from tollflow.llm.decontamination import (
    OverlapRule,
    summarize_contamination,
    drop_contaminated,
    find_overlaps,
)


def _make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def _overlaps_by_brute_force(words, item):
    window_size = min(13, len(item))
    padded = [None] * window_size + words + [None] * window_size
    return len(item) >= 8 and any(
        sum(a != b for a, b in zip(item[start : start + window_size], padded[offset:]))
        <= window_size * 2 // 13
        for start in range(len(item) - window_size + 1)
        for offset in range(len(words) + window_size)
    )


def test_overlap_tolerates_at_most_two_substitutions_at_any_position(spark):
    item = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ["other" if i in positions else word for i, word in enumerate(item)]
        for positions in substitutions
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = index_by_id(
        summarize_contamination(docs, _make_benchmark_df(spark, {1: " ".join(item)}))
    )
    assert all(
        result[doc_id].contaminated == (len(positions) == 2)
        for doc_id, positions in enumerate(substitutions)
    )


def test_overlaps_match_brute_force_on_small_vocabulary(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(decontamination, "BITMAP_CELLS", 2)
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(60)]
    items = [rng.choices("abc", k=length) for length in (7, 8, 9, 12, 13, 14, 25)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    overlaps = find_overlaps(
        docs, _make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if _overlaps_by_brute_force(words, item)
    }
    assert (
        {(row.doc_id, row.item_id) for row in overlaps.collect()} == expected != set()
    )


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = generate_words(1, 40)
    leaked_words = [*item[5:20], "changed", *item[21:]]
    docs = documents(
        spark, {4: f"{text(2, 100_000)}\n{', '.join(leaked_words).upper()}!"}
    )
    overlaps = find_overlaps(docs, _make_benchmark_df(spark, {9: " ".join(item)}))
    assert overlaps.collect() == [(4, 9, 100_000, 100_035, 5, 34)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = [
        (1, text(1, 20)),
        (1, text(1, 20)),
        (2, None),
        (3, ""),
        (None, "same " * 20),
    ]
    result = index_by_id(
        summarize_contamination(docs, _make_benchmark_df(spark, items))
    )
    contaminated = {
        doc_id: row.item_ids for doc_id, row in result.items() if row.contaminated
    }
    assert result.keys() == EDGE_CASE_TEXTS.keys()
    assert contaminated == {-(2**63): [1], 2: [1], 2**63 - 1: [1], 7: []}
    clean_df = drop_contaminated(docs, _make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert index_by_id(clean_df).keys() == EDGE_CASE_TEXTS.keys() - contaminated.keys()


def test_handles_empty_inputs(spark):
    texts = {1: text(1, 20)}
    assert (
        summarize_contamination(
            documents(spark, {}), _make_benchmark_df(spark, texts)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, texts), _make_benchmark_df(spark, {})
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("111111",))
