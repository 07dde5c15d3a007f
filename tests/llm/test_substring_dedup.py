import random
import re

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_words,
    text,
)
from tollflow.llm.substring_dedup import (
    WORD,
    SubstringDedupConfig,
    find_repeats,
    remove_repeats,
)


def _split_words(content):
    return re.findall(WORD, content or "")


def _deduplicate_by_brute_force(texts, window_size):
    seen_windows, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = _split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen_windows:
                duplicate_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return retained_words


def _assert_matches_brute_force(results, texts, window_size):
    expected = _deduplicate_by_brute_force(texts, window_size)
    assert {
        doc_id: _split_words(row.text) for doc_id, row in results.items()
    } == expected
    for doc_id, row in results.items():
        assert (
            row.n_words
            == len(_split_words(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )


@pytest.mark.parametrize(
    ("alphabet", "rule"),
    [
        ("ab", SubstringDedupConfig()),
        ("abc", SubstringDedupConfig(8, 3)),
        ("abcdefgh", SubstringDedupConfig(4, 4)),
    ],
)
def test_dedup_matches_brute_force_on_small_vocabulary(spark, alphabet, rule):
    rng = random.Random(alphabet)
    texts = {
        doc_id: " ".join(rng.choices(alphabet, k=rng.randrange(400)))
        for doc_id in range(80)
    }
    results = index_by_id(remove_repeats(documents(spark, texts), rule))
    assert any(0 < row.n_removed < row.n_words for row in results.values())
    _assert_matches_brute_force(results, texts, rule.least_words)


def test_find_repeats_returns_maximal_spans_with_source(spark, without_broadcasts):
    passage = generate_words(1, 300)
    texts = {
        7: " ".join(generate_words(2, 11) + passage),
        8: " ".join(
            ["x"] * 5 + passage[40:290] + ["y"] + passage[:19] + ["z"] + passage[:20]
        ),
        9: " ".join(2 * generate_words(3, 33)),
    }
    assert sorted(find_repeats(documents(spark, texts)).collect()) == [
        (8, 5, 255, 7, 51),
        (8, 276, 296, 7, 11),
        (9, 33, 66, 9, 0),
    ]


def test_preserves_whitespace_in_retained_text(spark):
    texts = {1: text(1, 20), 2: f"  Title\n\n{text(1, 20)}\n\tThe  end.\n"}
    results = index_by_id(remove_repeats(documents(spark, texts)))
    assert [results[1].text, results[2].text] == [texts[1], "  Title\n\nThe  end.\n"]


def test_handles_edge_case_documents(spark):
    results = index_by_id(remove_repeats(make_edge_case_documents(spark)))
    _assert_matches_brute_force(results, EDGE_CASE_TEXTS, 20)
    assert results[0].text is None
    assert [
        results[8].document[name] for name in CONFLICTING_COLUMNS
    ] == CONFLICTING_COLUMNS


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, {})).collect() == []


def test_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError, match="anchor"):
        SubstringDedupConfig(least_words=5, anchor_words=6)
