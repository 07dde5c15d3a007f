"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import gzip
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_edge_case_documents,
)
from tollflow.llm.capture_index import with_capture_history, loser_tree_merge, url_key
from tollflow.llm.warc import write_archives
from tollflow.llm.warc_records import CorruptRecordError, pack_record, unpack_record


def _as_pages(docs_df, url_col):
    return docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"}).withColumn(
        "url", url_col
    )


@settings(database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.org:port/", "http://example.org:port/"),
        ("No URL", "no url"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_record_round_trips_header_like_body_and_detects_truncation():
    block = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    gzip_member = pack_record({"WARC-Type": "resource"}, block)
    assert unpack_record(gzip_member).body == block
    with pytest.raises(CorruptRecordError):
        unpack_record(gzip_member[:-5])


def test_hot_url_history_is_ordered_across_archives_and_shards(spark, tmp_path):
    pages_df = spark.range(300, numPartitions=4).selectExpr(
        "id AS page_id",
        "if(id % 3 = 0, 'http://hot.example.com/', 'http://example.org/' || id % 50) AS url",
        "'version ' || id div 100 AS html",
        "timestamp_seconds(1e9 - id) AS seen",
    )
    size_options = {"records_per_archive": 20, "captures_per_shard": 25}
    collection = write_archives(pages_df, str(tmp_path), col("seen"), **size_options)

    index_rows = collection.index().orderBy("shard", "position").collect()
    assert [row[:3] for row in index_rows] == sorted(row[:3] for row in index_rows)
    assert (len(index_rows), len({row.archive for row in index_rows})) == (300, 16)
    history_df = with_capture_history(collection.captures_of("https://HOT.example.com"))
    captures = history_df.orderBy("capture_no").collect()
    assert len({row.shard for row in captures}) > 2
    assert [row.capture_no for row in captures] == list(range(100))
    assert [row.page_id for row in captures] == list(range(297, -1, -3))
    assert [row.page_id for row in captures if row.changed] == [297, 198, 99]

    (record,) = collection.read(history_df.where("page_id = 198")).collect()
    assert (record.record_type, record.refers_to, record.payload_bytes) == (
        "revisit",
        100,
        9,
    )
    assert datetime.fromisoformat(record.date) == datetime.fromtimestamp(
        10**9 - 198, UTC
    )
    content = gzip.decompress((tmp_path / captures[0].archive).read_bytes())
    assert len(re.findall(rb"WARC/1.1\r\nWARC-Type: ", content)) == 1 + 15


def test_handles_edge_case_pages(spark, tmp_path):
    url_col = when(col("page_id") > 3, "http://example.com/é \r\nWARC-Type: revisit")
    pages_df = _as_pages(make_edge_case_documents(spark), url_col)
    records = index_by_id(write_archives(pages_df, str(tmp_path)).read(), "page_id")
    revisits = {
        page_id: row.refers_to
        for page_id, row in records.items()
        if row.record_type == "revisit"
    }
    assert revisits == {0: -1, 2: -(2**63), 2**63 - 1: -(2**63)}
    for page_id, html in EDGE_CASE_TEXTS.items():
        assert records[revisits.get(page_id, page_id)].payload == (html or "").encode()
        assert records[page_id].payload_bytes == len((html or "").encode())
    assert records[0].url == "about:blank"
    assert records[4].url == "http://example.com/%C3%A9%20%0D%0AWARC-Type:%20revisit"


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages_df = _as_pages(documents(spark, {1: "é", 2: "é", 3: "a", 4: "a"}), lit(None))
    records = index_by_id(
        write_archives(pages_df, str(tmp_path), least_shared_bytes=2).read(), "page_id"
    )
    assert [records[page_id].refers_to for page_id in (1, 2, 3, 4)] == [
        None,
        1,
        None,
        None,
    ]


def test_handles_empty_input(spark, tmp_path):
    pages_df = _as_pages(documents(spark, {}), lit("http://example.com/"))
    assert write_archives(pages_df, str(tmp_path)).read().collect() == []
