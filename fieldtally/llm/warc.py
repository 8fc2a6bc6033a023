"""Web archives in WARC 1.1 (ISO 28500), written in parallel and read back through their capture index.

An archive is a directory containing ``warc`` (data files with one gzip member per record) and ``index``.
It is committed once its index is complete. The directory must be on a file system that both Spark and Arrow
can access from every executor.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from fieldtally.llm.archive_files import MemberFile, read_ranges, iter_rows
from fieldtally.llm.capture_index import capture_prefix, find_captures, write_index
from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.steps import store
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.partitioning import get_shuffle_partitions
from fieldtally.operators.skew import Key
from fieldtally.sources import files
from fieldtally.sources.scratch import scratch_folder, scratch_scope

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "original_key": pa.string(),
        "digest": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = "page_id long, url string, record_type string, refers_to long, original_key string, digest string, payload binary"

# Bytes of records that a read task buffers before yielding a batch to Spark.
_BATCH_BYTES = 2**23


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _serialize_record(page: Mapping, warc_date: str) -> bytes:
    """Serialize a page as a gzipped WARC record: a revisit if it has an ``original``, otherwise a response."""
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    digest = _digest(payload)
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Refers-To-Index-Key": original["key"].rstrip(" "),
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0
    )


def _parse_record(member: bytes) -> dict:
    """Parse a gzipped WARC record into page fields. Raise ``ValueError`` if its block digest does not match."""
    header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    if _digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "original_key": fields.get("WARC-Refers-To-Index-Key"),
        "digest": fields["WARC-Payload-Digest"],
        "payload": block.partition(b"\r\n\r\n")[2],
    }


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page that has the same payload."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    page_key = struct("page_id", "url")
    page_hashes = store(
        pages.select(
            "content", page_key.alias("page"), length("payload").alias("bytes")
        )
    )
    originals = (
        page_hashes.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    original = col("original").withField(
        "key", capture_prefix(col("original.url"), col("original.page_id"))
    )
    return lookup_join(pages, originals, Key(page_hashes, "content")).select(
        "page_id",
        "url",
        "payload",
        when(col("original") != page_key, original).alias("original"),
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    file_bytes: int = 2**28,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive, and index it.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then URL)
    is written as a response, and the others as revisits of it. Files roll over once they reach ``file_bytes``.

    A null ``html`` becomes an empty payload. A null or empty URL is recorded as ``about:blank``, and characters
    that are invalid in a header are percent-encoded; the index keeps the original URL. Null ids sort first.
    Duplicate rows each produce an identical record. Empty input produces an empty archive.
    """
    if files.exists(pages.sparkSession, f"{archive_dir}/index/shards"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    uri = files.qualify_path(pages.sparkSession, f"{archive_dir}/warc")
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    capture_schema = pa.schema(
        [*list(_RECORD_SCHEMA)[:3], ("offset", pa.int64()), ("length", pa.int64())]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def publish_file() -> pa.RecordBatch:
            name = file.publish(f"{TaskContext.get().partitionId():05d}", ".warc.gz")
            return pa.RecordBatch.from_pylist(entries, capture_schema).append_column(
                "filename", pa.repeat(name, len(entries))
            )

        file, entries = None, []
        for page in iter_rows(batches):
            file = file or MemberFile(uri)
            byte_range = file.append(_serialize_record(page, warc_date))
            record_type = "revisit" if page["original"] else "response"
            entries.append(
                {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "record_type": record_type,
                    **byte_range,
                }
            )
            if file.size >= file_bytes:
                yield publish_file()
                file, entries = None, []
        if file:
            yield publish_file()

    with scratch_scope():
        captures = _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition,
            "page_id long, url string, record_type string, offset long, length long, filename string",
        )
        write_index(store(captures), f"{archive_dir}/index")


def _read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Read the byte range of each checkpointed capture, ordered by file and offset."""
    uri = files.qualify_path(captures.sparkSession, f"{archive_dir}/warc")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for capture, member in read_ranges(uri, iter_rows(batches)):
            records.append({**_parse_record(member), "url": capture["url"]})
            buffered_bytes += len(member) + len(records[-1]["payload"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # An explicit partition count stops AQE from coalescing partitions that have few rows but read a lot of data.
    partitioned = captures.repartitionByRange(
        get_shuffle_partitions(captures), "filename", "offset"
    )
    return partitioned.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, _RECORD_DDL
    )


def read_archive(prefixes: DataFrame, archive_dir: str) -> DataFrame:
    """Read the pages that ``find_captures`` matches for ``prefixes``. An empty prefix matches all pages.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``. A revisit's payload comes
    from its original response, which is looked up in the index and read once however many revisits refer to it.
    """
    captures = store(find_captures(prefixes, f"{archive_dir}/index"))
    responses = _read_records(captures.filter("record_type = 'response'"), archive_dir)
    revisits = store(
        _read_records(captures.filter("record_type = 'revisit'"), archive_dir).drop(
            "payload"
        )
    )
    if not revisits.isEmpty():
        originals = revisits.select(concat("original_key", lit(" ")).alias("prefix"))
        originals = store(
            find_captures(originals, f"{archive_dir}/index").filter(
                "record_type = 'response'"
            )
        )
        payloads = _read_records(originals, archive_dir).select(
            col("page_id").alias("refers_to"), "digest", "payload"
        )
        join_keys = ["refers_to", "digest"]
        responses = responses.unionByName(
            lookup_join(
                revisits,
                payloads.dropDuplicates(join_keys),
                join_keys,
                nulls_match=True,
            )
        )
    return responses.drop("original_key", "digest")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read each one back through the index, and return its record metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    archive_dir = scratch_folder(spark)
    write_archive(pages, archive_dir, datetime.now(timezone.utc))
    return read_archive(
        pages.select(capture_prefix(col("url"), col("page_id")).alias("prefix")),
        archive_dir,
    ).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
