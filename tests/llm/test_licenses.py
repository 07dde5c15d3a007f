import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
    text,
)
from tollflow.llm.license_templates import TEMPLATES, Template
from tollflow.llm.licenses import find_license_spans, scan_licenses

BSD_LICENSE_TEXT = next(
    template.text for template in TEMPLATES if template.label == "bsd"
)


def test_counts_phrase_matches_on_consecutive_words(spark):
    texts = {
        1: "Released UNDER the\nMIT_License; (Apache License, Version 2.0)",
        2: "cc by nc cc by nc, cc by nc",
        3: "under the MIT licensed, under the mit licenseé, under the the mit license",
        4: "under the M\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T license",
        5: f"{text(5, 100_000)} CC-BY-NC",
    }
    result = index_by_id(scan_licenses(documents(spark, texts)))
    assert {doc_id: row[1:] for doc_id, row in result.items()} == {
        1: (10, 2, 1, 5, "apache-2,mit", "apache-2,mit", 1.0),
        2: (9, 3, 0, 6, "cc-by-nc", "cc-by-nc", 1.0),
        3: (13, 0, None, None, "", "", 0.0),
        4: (4, 0, None, None, "", "", 0.0),
        5: (100_003, 1, 100_000, 100_000, "cc-by-nc", "cc-by-nc", 1.0),
    }


def test_detects_notice_despite_insertions_substitutions_and_deletions(spark):
    edited_notice = BSD_LICENSE_TEXT.replace("binary", "binary or other").replace(
        "following", "next"
    )
    texts = {
        1: f"{text(1, 10)} {edited_notice}",
        2: f"{BSD_LICENSE_TEXT} {BSD_LICENSE_TEXT.replace('with or without', 'without')}",
        3: BSD_LICENSE_TEXT[:70],
        4: f"{BSD_LICENSE_TEXT[:70]} {text(4, 50)} {BSD_LICENSE_TEXT[70:]}",
    }
    spans = find_license_spans(documents(spark, texts)).select(
        "doc_id", "label", "start", "end"
    )
    assert sorted(spans.collect()) == [
        (1, "bsd", 10, 33),
        (2, "bsd", 0, 21),
        (2, "bsd", 21, 40),
    ]


def test_each_template_matches_only_its_own_label(spark):
    result = index_by_id(
        scan_licenses(
            documents(spark, enumerate(template.text for template in TEMPLATES))
        )
    )
    labels = [result[doc_id].labels for doc_id in range(len(TEMPLATES))]
    assert labels == [template.label for template in TEMPLATES]


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    find_license_spans(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "SortMergeJoin", "ExistingRDD")
    )


def test_handles_edge_case_rows(spark):
    result = index_by_id(scan_licenses(make_edge_case_documents(spark)))
    assert result.keys() == EDGE_CASE_TEXTS.keys()
    assert {row[2:] for row in result.values()} == {(0, None, None, "", "", 0.0)}
    assert [result[doc_id].n_words for doc_id in range(-1, 10)] == [
        *(0, 0, 0, 30, 1, 4),
        *(120_000, 1, 3_000, 25, 26),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, {})).collect() == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, {}), [Template("mit", "MIT license")])
