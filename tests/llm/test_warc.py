import gzip
import hashlib
import random
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from fieldtally.llm.capture_index import find_captures, url_key, url_prefix, write_index
from fieldtally.llm.warc import archived_pages, read_archive, write_archive
from tests.llm.support import table, with_clashes, words
from tests.support import assert_rows_equal, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
FIXED_TIMESTAMP = datetime(2025, 4, 1, tzinfo=timezone.utc)


def expected_records(pages):
    for page_id, url, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None and len(payload) >= 1000
        ]
        original_id = max(matching_ids, default=page_id)
        yield page_id, url, *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        ), payload


def make_prefix_df(session, *prefixes):
    return table(session, "prefix string", [(prefix,) for prefix in prefixes])


def test_sample_round_trip(session, sample_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_table_rows(sample_dir, "pages")
    ]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, _, record_type, original_id, payload in expected_records(pages)
    ]
    assert_rows_equal(archived_pages(session, sample_dir), expected)


def test_edge_case_pages_round_trip_as_valid_warc(wide_session, tmp_path):
    pages = [
        (page_id, f"https://hot.example.org/{page_id % 3}", "é" * 500)
        for page_id in range(100, 160)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "no url\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\x00"),
    ]
    pages += [
        (4, "http://ü.example/ a", "y" * 999),
        (5, "http://b", "y" * 999),
        (None, "u", "é" * 500),
    ]
    pages += [(-6, None, "z" * 1000), (-7, "a", "z" * 1000)]
    pages += [
        (8, "http://long.example", " ".join(words(random.Random(0), 300_000))),
        pages[0],
        pages[59],
    ]
    write_archive(
        with_clashes(table(wide_session, PAGE_SCHEMA, pages)),
        str(tmp_path),
        FIXED_TIMESTAMP,
        file_bytes=4_000,
    )

    assert_rows_equal(
        read_archive(make_prefix_df(wide_session, "", "", None), str(tmp_path)),
        expected_records(pages),
    )
    record_types = []
    for warc_path in (tmp_path / "warc").iterdir():
        remaining = gzip.decompress(warc_path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            content_length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[content_length : content_length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(r"\r\nWARC-Type: (\w+)", header.decode())
            remaining = remaining[content_length + 4 :]
    assert sorted(record_types) == sorted(
        record[2] for record in expected_records(pages)
    )


def test_lookup_reads_only_required_records(session, tmp_path):
    pages = [
        (1, "http://a.org/copy", "x" * 2000),
        (2, "http://b.org/other", "other"),
        (3, "http://c.org/", "x" * 2000),
    ]
    write_archive(table(session, PAGE_SCHEMA, pages), str(tmp_path), FIXED_TIMESTAMP)
    # Deliberately corrupt the second page's record so that reading it fails.
    capture = find_captures(
        make_prefix_df(session, "org,b)"), f"{tmp_path}/index"
    ).first()
    with Path(tmp_path, "warc", capture.filename).open("r+b") as file:
        file.seek(capture.offset + 20)
        file.write(bytes(capture.length - 20))

    result_df = read_archive(
        make_prefix_df(session, "org,a)", "org,missing)"), str(tmp_path)
    )
    assert_rows_equal(result_df, [(1, "http://a.org/copy", "revisit", 3, b"x" * 2000)])
    with pytest.raises(PythonException):
        read_archive(make_prefix_df(session, "org,b)"), str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archive(
            table(session, PAGE_SCHEMA, pages), str(tmp_path), FIXED_TIMESTAMP
        )


def test_index_lookup_across_blocks_and_shards_matches_full_scan(
    wide_session, tmp_path
):
    urls = {
        page_id: f"http://s{page_id % 7}.site{page_id % 2}.org/{page_id % 5}"
        for page_id in range(300)
    }
    urls |= dict.fromkeys(range(300, 450), "http://hot.org/")
    rows = [
        (page_id, url, "response", "file", page_id, 1) for page_id, url in urls.items()
    ]
    schema = "page_id long, url string, record_type string, filename string, offset long, length long"
    write_index(table(wide_session, schema, rows), str(tmp_path), block_lines=8)

    query_urls = [
        "http://hot.org/",
        "http://s3.site1.org/4",
        "http://s3.site1.org/",
        "http://zzz.org",
        "http://a.com",
    ]
    prefixes_df = table(wide_session, "url string", zip(query_urls)).select(
        url_prefix(col("url")).alias("prefix")
    )
    captures_df = find_captures(
        prefixes_df.union(make_prefix_df(wide_session, "org,site0,")), str(tmp_path)
    )
    assert_rows_equal(
        captures_df,
        [row for row in rows if row[1] in query_urls or ".site0." in row[1]],
    )
    assert len(list(tmp_path.glob("shard-*"))) > 1


def test_url_keys(session):
    expected_keys = {
        "https://www.Example.com:443/a?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "http://[::1]/a b": "[::1])/a%20b",
        "example.net?x": "net,example)/?x",
        None: ")/",
    }
    assert (
        dict(
            table(session, "url string", zip(expected_keys))
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_round_trip_with_space_and_non_ascii_characters_in_path(session, tmp_path):
    archive_uri = f"file:{tmp_path}/crawl été"
    write_archive(
        table(session, PAGE_SCHEMA, [(1, "http://a.org/", "text")]),
        archive_uri,
        FIXED_TIMESTAMP,
    )
    assert_rows_equal(
        read_archive(make_prefix_df(session, ""), archive_uri),
        [(1, "http://a.org/", "response", None, b"text")],
    )
    assert sorted(entry.name for entry in (tmp_path / "crawl été").iterdir()) == [
        "index",
        "warc",
    ]


def test_empty_table(session, tmp_path):
    write_archive(table(session, PAGE_SCHEMA, []), str(tmp_path), FIXED_TIMESTAMP)
    assert read_archive(make_prefix_df(session, ""), str(tmp_path)).isEmpty()
