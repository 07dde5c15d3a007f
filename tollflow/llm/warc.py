"""Write web pages to WARC archives and read them back through a merged capture index.

A collection is a folder of ``.warc.gz`` files, the sorted ``runs`` of their captures, and the
``index`` that :mod:`~tollflow.llm.capture_index` merges from those runs. Payloads are deduplicated:
the page with the lowest ID gets the ``response`` record, and the others a ``revisit`` pointing to it.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import chain
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    unix_seconds,
)

from tollflow.llm.capture_index import (
    CAPTURE_SCHEMA,
    CAPTURES_PER_SHARD,
    ORDER,
    merge_runs,
    url_key,
)
from tollflow.llm.corpus import deduplicate_by_key
from tollflow.llm.files import Folder, make_unique_filename
from tollflow.llm.tasks import BLOCK_BYTES, groups, map_partitions, text_blocks
from tollflow.llm.warc_records import (
    CorruptRecordError,
    Message,
    pack_record,
    payload_digest,
    unpack_record,
)
from tollflow.operators.joins import repartition_for_fanout
from tollflow.session import materialize

RECORDS_PER_ARCHIVE = 50_000

_RECORD_ID = "<urn:tollflow:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_EPOCH = datetime(1970, 1, 1)
_MAX_EPOCH_SECONDS = 253_402_300_799
_RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    least_shared_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
    captures_per_shard: int = CAPTURES_PER_SHARD,
) -> "Collection":
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder`` and index them.

    Pages are deduplicated by ID, as documents are. A null ``html`` becomes an empty payload, and a
    null ``url`` becomes ``about:blank``. ``captured_at`` is a timestamp column and defaults to
    1970-01-01. Payloads smaller than ``least_shared_bytes`` are never written as revisits. The
    index is written last.
    """
    spark = pages.sparkSession
    write_partition = partial(_write, Folder.create(spark, folder), records_per_archive)
    epoch_seconds = lit(0) if captured_at is None else unix_seconds(captured_at)
    captures = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        least(greatest(epoch_seconds, lit(0)), lit(_MAX_EPOCH_SECONDS)).alias(
            "seconds"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    records = _with_originals(
        deduplicate_by_key(captures, "page_id", "payload"), least_shared_bytes
    )
    run_schema = f"{CAPTURE_SCHEMA}, rank bigint"
    map_partitions(records, write_partition, run_schema).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(run_schema).parquet(f"{folder}/runs")
    merge_runs(runs, captures_per_shard).write.parquet(f"{folder}/index")
    return Collection(spark, folder)


@dataclass(frozen=True)
class Collection:
    """A folder of WARC archives and their index, as written by :func:`write_archives`."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per capture, with its archive location and position by URL and time."""
        schema = f"{CAPTURE_SCHEMA}, position bigint, shard int"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/index")

    def captures_of(self, url: str) -> DataFrame:
        """Return the index rows for ``url``. The index is sorted, so Parquet skips most of it."""
        return self.index().where(col("url_key") == url_key(_escape_target_uri(url)))

    def read(self, captures: DataFrame | None = None) -> DataFrame:
        """Read and verify the records for the index rows in ``captures`` (all rows by default).

        A revisit has the size and digest of the full payload, the original page's ID in
        ``refers_to``, and a null ``payload``.
        """
        locations = (self.index() if captures is None else captures)[
            "archive", "offset", "length"
        ]
        sorted_locations = repartition_for_fanout(
            locations, "archive"
        ).sortWithinPartitions("archive", "offset")
        read_partition = partial(_read_records, Folder.at(self.spark, self.folder))
        return map_partitions(sorted_locations, read_partition, _RECORD_SCHEMA)


def _with_originals(captures: DataFrame, least_shared_bytes: int) -> DataFrame:
    """Add the ``original`` capture to each revisit. Grouping shuffles digests, not payloads."""
    digests = materialize(
        captures.where(F.length("payload") >= least_shared_bytes).select(
            unhex(sha2("payload", 256)).alias("digest"),
            struct("page_id", "url", "seconds").alias("capture"),
        )
    )
    duplicates = materialize(
        digests.groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    revisits = digests.join(duplicates, "digest").where(
        "capture.page_id != original.page_id"
    )
    originals = materialize(revisits.select("capture.page_id", "original"))
    return captures.join(originals, "page_id", "left")


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=punctuation) if url else _NO_URL


def _format_warc_date(epoch_seconds: int) -> str:
    return f"{(_EPOCH + timedelta(seconds=epoch_seconds)).isoformat()}Z"


def _build_page_record(page: dict) -> tuple[dict, bytes]:
    """Return the header fields and content block of a page's WARC record."""
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _RECORD_ID.format(page["page_id"]),
        "WARC-Date": _format_warc_date(page["seconds"]),
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID.format(original["page_id"]),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return (
        fields,
        Message("HTTP/1.1 200 OK", headers, b"" if original else payload).to_bytes(),
    )


def _build_info_record(filename: str, epoch_seconds: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(epoch_seconds),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return pack_record(
        fields, b"software: tollflow\r\nformat: WARC File Format 1.1\r\n"
    )


def _write(
    folder: Folder, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Write archives of at most ``limit`` pages and yield a sorted run of captures for each."""
    pages = chain.from_iterable(
        block.to_pylist() for block in text_blocks(batches, "payload")
    )
    for first_page in pages:
        filename = make_unique_filename("pages", "warc.gz")
        captures = []
        with folder.write(filename) as stream:
            offset = stream.write(_build_info_record(filename, first_page["seconds"]))
            for page in chain([first_page], pages):
                fields, block = _build_page_record(page)
                length = stream.write(pack_record(fields, block))
                location = {"archive": filename, "offset": offset, "length": length}
                captures.append(_parse_capture(fields) | location)
                offset += length
                if len(captures) == limit:
                    break
        captures.sort(key=itemgetter(*ORDER))
        yield _rows_to_columns(captures) | {"rank": list(range(len(captures)))}


def _parse_capture(fields: dict) -> dict:
    return {
        "url_key": url_key(fields["WARC-Target-URI"]),
        "timestamp": re.sub(r"\D", "", fields["WARC-Date"]),
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def _parse_page_id(record_id: str | None) -> int | None:
    return int(record_id.rpartition(":")[2].rstrip(">")) if record_id else None


def _read_records(folder: Folder, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for locations in groups(batches, "archive"):
        records, batch_bytes = [], 0
        with folder.read(locations["archive"][0].as_py()) as file:
            buffer, start = b"", 0
            for offset, length in zip(
                locations["offset"].to_pylist(), locations["length"].to_pylist()
            ):
                if offset + length > start + len(buffer):
                    buffer, start = (
                        file.read_at(max(length, BLOCK_BYTES), offset),
                        offset,
                    )
                if batch_bytes >= BLOCK_BYTES:
                    yield _rows_to_columns(records)
                    records, batch_bytes = [], 0
                records.append(_parse(buffer[offset - start : offset - start + length]))
                batch_bytes += records[-1]["payload_bytes"]
        yield _rows_to_columns(records)


def _parse(gzip_member: bytes) -> dict:
    _, fields, block = unpack_record(gzip_member)
    response = Message.parse(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(response.body) != digest:
        raise CorruptRecordError(
            f"{fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To")),
        "payload_bytes": int(response.fields["Content-Length"]),
        "payload_digest": digest,
        "payload": response.body if is_response else None,
    }


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}
