"""Two-level index mapping URLs to the locations of their captures in an archive.

Each capture is indexed as a line ``key page_id {json}``. The host in the key is reversed so that a site's pages
sort together. The sorted lines are split into shards, and each shard into independently compressed blocks. A shard
ends with a block index holding the first and last key of every block. A lookup binary-searches the block index,
reads only the byte ranges of the matching blocks, and binary-searches their lines.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from fieldtally.llm.archive_files import MemberFile, read_ranges, iter_rows
from fieldtally.llm.steps import broadcast_model, store
from fieldtally.sources.files import qualify_path

_LOCATION_DDL = "filename string, offset long, length long"
_CAPTURE_DDL = f"page_id long, url string, record_type string, {_LOCATION_DDL}"
_SHARD_DDL = f"first string, last string, {_LOCATION_DDL}"


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Example.com:443/a?z=1&b=2#top`` has ``com,example)/a?b=2&z=1``.

    Scheme, user, a leading www, a standard port and the fragment are dropped. Any text has a key, and so has null.
    """
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    regex = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(\[[^]/]*]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(normalized, regex, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def url_prefix(url: Column) -> Column:
    """Return the index prefix that matches all captures of a URL."""
    return concat(url_key(url), lit(" "))


def capture_prefix(url: Column, page_id: Column) -> Column:
    """Return the index prefix that matches a single capture of a URL."""
    return concat(url_prefix(url), coalesce(page_id.cast("string"), lit("-")), lit(" "))


def write_index(captures: DataFrame, index_dir: str, block_lines: int = 1_000) -> None:
    """Write an index of materialized ``captures`` to a new ``index_dir``, with one shard per key range."""
    uri = qualify_path(captures.sparkSession, index_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        shard = None
        block_index = []
        while block := list(islice(rows, block_lines)):
            shard = shard or MemberFile(uri)
            lines = "".join(f"{row['key']}{row['fields']}\n" for row in block)
            location = shard.append(gzip.compress(lines.encode(), 6, mtime=0))
            block_index.append(
                {"first": block[0]["key"], "last": block[-1]["key"], **location}
            )
        if shard:
            location = shard.append(
                gzip.compress(json.dumps(block_index).encode(), 6, mtime=0)
            )
            key_range = {
                "first": block_index[0]["first"],
                "last": block_index[-1]["last"],
            }
            yield pa.RecordBatch.from_pylist(
                [{**key_range, "filename": shard.publish("shard", ".gz"), **location}]
            )

    fields = to_json(
        struct("page_id", "url", "record_type", "filename", "offset", "length")
    )
    lines = captures.select(
        capture_prefix(col("url"), col("page_id")).alias("key"), fields.alias("fields")
    )
    sorted_df = lines.repartitionByRange("key", "fields").sortWithinPartitions(
        "key", "fields"
    )
    sorted_df.mapInArrow(write_shard, _SHARD_DDL).write.parquet(f"{index_dir}/shards")


def _find_ranges_for_prefix(
    ranges: Sequence, prefix: str, first_key: Callable, last_key: Callable
) -> Sequence:
    """Return the slice of the sorted ``ranges`` that may contain a key starting with ``prefix``."""
    start = bisect_left(ranges, prefix, key=last_key)
    return ranges[
        start : bisect_right(
            ranges, prefix, start, key=lambda item: first_key(item)[: len(prefix)]
        )
    ]


def find_captures(queries: DataFrame, index_dir: str) -> DataFrame:
    """Return the captures whose index line starts with a ``prefix`` in ``queries``, once per distinct matching prefix.

    A prefix is a ``capture_prefix`` or any leading part of one: ``com,example`` matches a whole domain. The result has
    ``page_id``, ``url``, ``record_type``, ``filename``, ``offset`` and ``length``. Matching blocks are repartitioned
    before they are read, so a broad prefix such as a large site is spread across many tasks.
    """
    spark = queries.sparkSession
    key_getters = (itemgetter("first"), itemgetter("last"))
    uri = qualify_path(spark, index_dir)
    # Small enough to collect: one row per task that wrote a shard.
    manifest = (
        spark.read.schema(_SHARD_DDL)
        .parquet(f"{index_dir}/shards")
        .toArrow()
        .to_pylist()
    )
    shards = broadcast_model(spark, sorted(manifest, key=itemgetter("first", "last")))

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def read_block_index(**shard: object) -> list[dict]:
            ((_, compressed),) = read_ranges(uri, [shard])
            return json.loads(gzip.decompress(compressed))

        matches = (
            {
                **row,
                "filename": shard["filename"],
                "offset": block["offset"],
                "length": block["length"],
            }
            for row in iter_rows(batches)
            for shard in _find_ranges_for_prefix(
                shards.value, row["prefix"], *key_getters
            )
            for block in _find_ranges_for_prefix(
                read_block_index(**shard), row["prefix"], *key_getters
            )
        )
        while chunk := list(islice(matches, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            {
                "filename": name,
                "offset": offset,
                "length": length,
                "prefixes": [row["prefix"] for row in rows],
            }
            for batch in batches
            for (name, offset, length), rows in groupby(
                iter_rows([batch]), itemgetter("filename", "offset", "length")
            )
        )
        for block, compressed in read_ranges(uri, blocks):
            lines = gzip.decompress(compressed).decode().split("\n")[:-1]
            matches = (
                line
                for prefix in block["prefixes"]
                for line in _find_ranges_for_prefix(lines, prefix, str, str)
            )
            yield pa.record_batch(
                {
                    "fields": pa.array(
                        [line.split(" ", 2)[2] for line in matches], pa.string()
                    )
                }
            )

    prefixes = (
        queries.select("prefix")
        .dropna()
        .distinct()
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
    )
    blocks = store(prefixes.mapInArrow(find_blocks, f"prefix string, {_LOCATION_DDL}"))
    sorted_df = blocks.repartitionByRange(
        "filename", "offset", "prefix"
    ).sortWithinPartitions("filename", "offset")
    matches = sorted_df.mapInArrow(search_blocks, "fields string")
    return matches.select(from_json("fields", _CAPTURE_DDL).alias("capture")).select(
        "capture.*"
    )
