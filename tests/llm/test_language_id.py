"""Tests for language identification, using synthetic languages."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
)
from tollflow.llm import language_id
from tollflow.llm.kneser_ney import to_code_points, fit_character_models
from tollflow.llm.language_id import fit_language_models, identify_languages
from tollflow.llm.words import hash_multipliers

SYLLABLES = {"aa": "ka ri to na mi su".split(), "bb": "ak ir ot än im us".split()}
SAMPLE = "abracadabra alakazam abacab"


def _generate_text(language, seed, n_words):
    return " ".join(generate_words(seed, n_words, SYLLABLES[language]))


def _fit_trigram_model(spark, max_grams):
    counts = Counter(SAMPLE[i : i + 3] for i in range(len(SAMPLE) - 2))
    rows = [("aa", ngram, count) for ngram, count in counts.items()]
    counts_df = spark.createDataFrame(rows, "lang string, gram string, count long")
    return counts, fit_character_models(counts_df, 3, max_grams)["aa"]


def _reference_probability(counts, ngram):
    if not ngram:
        return 1 / 2**16
    backoff_prob = _reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def languages(spark):
    labels = ["aa", "bb"] * 300
    rows = [
        (doc_id, _generate_text(lang, doc_id, 5 + doc_id % 90), lang)
        for doc_id, lang in enumerate(labels)
    ]
    rows += [(-1, None, "cc"), (-2, "123", "cc"), (-3, "zzz qqq", None)]
    return fit_language_models(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def test_probabilities_match_kneser_ney_reference(spark):
    counts, model = _fit_trigram_model(spark, max_grams=1000)
    ngrams = ["abr", "aba", "zab", "qqa", "abq", "a a", "😀😀😀"]
    expected = [-math.log2(_reference_probability(counts, ngram)) for ngram in ngrams]
    np.testing.assert_allclose(
        model.surprisal(to_code_points(ngrams).values.reshape(-1, 3)), expected
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    _, model = _fit_trigram_model(spark, max_grams=26)
    ngrams = np.array(
        [[ord("a"), ord("b"), code_point] for code_point in range(1, 2**16 + 1)]
    )
    assert np.exp2(-model.surprisal(ngrams)).sum() == pytest.approx(1)


def test_pruning_keeps_frequent_ngrams_and_fills_budget_from_ties(spark):
    ngrams = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)]
    frequent = set(ngrams[::40])
    rows = [("aa", ngram, 50 if ngram in frequent else 1) for ngram in ngrams]
    counts_df = spark.createDataFrame(rows, "lang string, gram string, count long")
    shares = fit_character_models(counts_df, 3, max_grams=1500)["aa"].shares
    assert 1400 <= len(shares.hashes) <= 1500
    assert shares.get(
        to_code_points(list(frequent)).values.reshape(-1, 3) @ hash_multipliers(3)
    ).all()


def test_identifies_known_languages_and_rejects_unknown(spark, languages):
    texts = {
        1: _generate_text("aa", -1, 50).upper(),
        2: _generate_text("bb", -2, 20_000),
        3: "the quick brown fox",
    }
    result = index_by_id(identify_languages(documents(spark, texts), languages))
    assert list(languages.models) == ["aa", "bb"]
    assert [
        (result[doc_id].lang, result[doc_id].score > 0.99) for doc_id in (1, 2)
    ] == [
        ("aa", True),
        ("bb", True),
    ]
    assert [result[doc_id].rejected for doc_id in texts] == [False, False, True]


def test_cross_entropy_is_independent_of_chunk_size(languages, monkeypatch):
    texts = pa.array([_generate_text("aa", 1, 300), "", _generate_text("bb", 2, 7)])
    expected, _ = languages.cross_entropies(texts)
    monkeypatch.setattr(language_id, "_STRETCH_CHARS", 7)
    np.testing.assert_allclose(languages.cross_entropies(texts)[0], expected)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "lang", when(col("doc_id") != 3, "aa")
    )
    result = index_by_id(identify_languages(docs, fit_language_models(docs)))
    assert result.keys() == EDGE_CASE_TEXTS.keys()
    assert {result.pop(doc_id)[1:] for doc_id in (-1, 0, 1)} == {
        ("und", 0.0, None, True)
    }
    assert {(row.lang, row.score) for row in result.values()} == {("aa", 1.0)}


def test_handles_empty_inputs(spark, languages):
    empty_df = documents(spark, {}).withColumn("lang", lit("aa"))
    assert identify_languages(empty_df, languages).collect() == []
    untrained_result = identify_languages(
        documents(spark, {1: "text"}), fit_language_models(empty_df)
    )
    assert untrained_result.collect() == [(1, "und", 0.0, None, True)]
