import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
)
from tollflow.llm.line_crf import LineModel
from tollflow.llm.quality import assess_quality, fit_line_model


def _generate_sentences(seed, n_lines):
    return [
        " ".join(generate_words(seed * 50 + n, 6 + 3 * n)).capitalize() + "."
        for n in range(n_lines)
    ]


def _generate_menu_lines(seed, n_lines):
    return [
        " | ".join(generate_words(seed * 50 + n, 6 + n)).title() for n in range(n_lines)
    ]


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def _compute_expected_counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def _score_all_paths(model, features):
    emission_scores = model.favours[features].sum(axis=1)
    paths = np.array(list(product([0, 1], repeat=len(features))))
    return paths, paths @ emission_scores + model.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: "\n".join(
            (_generate_sentences if doc_id % 4 else _generate_menu_lines)(doc_id, 8)
        )
        for doc_id in range(120)
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts] + [
        (1, None),
        (None, 0),
    ]
    return fit_line_model(documents(spark, texts), _make_labels_df(spark, labels))


@pytest.mark.parametrize("n_lines", [1, 2, 5, 9])
def test_viterbi_finds_highest_scoring_path(n_lines):
    rng = np.random.default_rng(n_lines)
    for _ in range(30):
        model = LineModel(rng.normal(size=6), rng.normal(size=(2, 2)))
        features = rng.integers(0, 6, (n_lines, 2))
        paths, scores = _score_all_paths(model, features)
        labels = model.decode(features, np.array([0, 0, n_lines]))
        assert labels.tolist() == paths[scores.argmax()].tolist()


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=10)
    features = rng.integers(0, 6, (5, 2))
    labels = [1, 0, 0, 1, 1]

    def build_model(weights):
        return LineModel(weights[:6], weights[6:].reshape(2, 2))

    def log_likelihood(weights):
        paths, scores = _score_all_paths(build_model(weights), features)
        return scores[paths.tolist().index(labels)] - np.logaddexp.reduce(scores)

    steps = 1e-6 * np.eye(10)
    numerical_gradient = [
        (log_likelihood(weights + h) - log_likelihood(weights - h)) / 2e-6
        for h in steps
    ]
    gradient = build_model(weights).gradient(features[None], np.array([labels], bool))
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_documents_are_kept_based_on_content_ratio(spark, model):
    lines_by_doc = {
        1: _generate_menu_lines(901, 2)
        + [" "]
        + _generate_sentences(902, 9)
        + _generate_menu_lines(903, 1),
        2: _generate_menu_lines(904, 9) + _generate_sentences(905, 2),
    }
    docs_df = documents(
        spark, {doc_id: "\n".join(lines) for doc_id, lines in lines_by_doc.items()}
    )
    results = index_by_id(assess_quality(docs_df, model))
    assert (results[1].kept, results[1].boilerplate_lines) == (True, [0, 1, 12])
    assert (results[2].kept, results[2].boilerplate_lines) == (False, list(range(9)))
    assert not results[2].base_failed


def test_edge_case_counts_match_brute_force(spark, model):
    extra_texts = {
        10: "a b\n\n \na b\na b \n \n<#> 5% é",
        11: "a b c d e f\na b c d e x " * 2,
    }
    docs_df = make_edge_case_documents(spark).unionByName(
        documents(spark, extra_texts), allowMissingColumns=True
    )
    actual_counts = {
        doc_id: row[1:7]
        for doc_id, row in index_by_id(assess_quality(docs_df, model)).items()
    }
    assert actual_counts == {
        doc_id: _compute_expected_counts(text or "")
        for doc_id, text in (EDGE_CASE_TEXTS | extra_texts).items()
    }


def test_only_base_rules_apply_without_training_data(spark):
    docs_df = make_edge_case_documents(spark)
    results = index_by_id(
        assess_quality(
            docs_df, fit_line_model(docs_df, _make_labels_df(spark, [(0, 0)]))
        )
    )
    assert all(row.kept != row.base_failed for row in results.values())


def test_handles_empty_input_and_null_text(spark, model):
    assert assess_quality(documents(spark, {}), model).collect() == []
    result_df = assess_quality(documents(spark, {1: None}), model)
    assert result_df.collect() == [(1, 0, 0, 0, 0, 0, True, False, 0.0, [])]
