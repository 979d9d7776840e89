"""Test WARC round trips and the merged capture index. All pages and hosts are synthetic."""

import base64
import gzip
import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleflow.llm.capture_index import (
    capture_history,
    index_captures,
    merge_runs,
    url_key,
)
from candleflow.llm.storage import creating
from candleflow.llm.warc import list_archives, read_captures, read_warc, write_warc
from tests.llm.corpus import prose, with_conflicting_columns


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (9, "http://a.example/", nested_warc),
        (2, "http://b.example/x\r\nWARC-Type: revisit", nested_warc),
        (None, "http://c.example/", nested_warc),
        (4, None, None),
        (5, "", ""),
        *[(6, "http://d.example/ü", prose(200_000, 0))] * 2,
    ]
    archives_df = write_warc(
        with_conflicting_columns(pages(spark, rows)), str(tmp_path)
    )
    captures = sorted(
        read_warc(archives_df).collect(), key=lambda row: row.page_id or 99
    )
    assert [
        (row.page_id, row.url, row.record_type, row.refers_to) for row in captures
    ] == [
        (2, "http://b.example/x%0D%0AWARC-Type:%20revisit", "response", None),
        (4, None, "response", None),
        (5, "", "revisit", 4),
        *[(6, "http://d.example/%C3%BC", "response", None)] * 2,
        (9, "http://a.example/", "revisit", 2),
        (None, "http://c.example/", "revisit", 2),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for row in captures:
        payload = payloads[row.page_id]
        assert row.payload == (payload if row.record_type == "response" else None)
        assert row.payload_bytes == len(payload)
        assert base64.b32decode(row.payload_digest) == hashlib.sha1(payload).digest()

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
    assert len(referenced_ids) == 2 and referenced_ids < set(
        re.findall(rb"WARC-Record-ID: (\S+)", decompressed)
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    captures_df = read_warc(
        write_warc(pages(spark, rows), str(tmp_path), revisit_bytes=3)
    )
    assert [
        row.page_id for row in captures_df.filter("record_type = 'revisit'").collect()
    ] == [4]


def test_index_sorts_all_captures_and_stores_record_offsets(spark, tmp_path):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 20 + [
        f"https://www.h{n}.example/{n % 3}" for n in range(20)
    ]
    rows = [(n, rng.choice([*urls, None]), prose(5, n % 50)) for n in range(-20, 400)]
    capture_time = F.timestamp_millis(F.pmod("page_id", 7) * 500)
    archives_df = write_warc(
        pages(spark, rows), str(tmp_path), capture_time, archive_bytes=20_000
    )
    assert archives_df.count() > 4

    index_df = index_captures(archives_df, run_captures=16)
    entries = index_df.orderBy("range", "position").collect()
    sorted_rows = sorted(rows, key=lambda row: (url_key(row[1]), row[0] % 7, row[0]))
    assert [(row.page_id, row.url_key) for row in entries] == [
        (page_id, url_key(url)) for page_id, url, _ in sorted_rows
    ]
    assert all(
        next(read_captures(row.archive, row.offset)).page_id == row.page_id
        for row in entries
    )
    history = capture_history(index_df, "HTTPS://www.hot.example:443#top").collect()
    assert [row.page_id for row in history] == [
        page_id for page_id, url, _ in sorted_rows if url == urls[0]
    ]
    assert len({row.range for row in history}) > 1


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert index_captures(write_warc(pages(spark, []), str(tmp_path))).count() == 0


def test_corrupted_archive_raises_value_error(spark, tmp_path):
    write_warc(pages(spark, [(1, "u", "<p>whole</p>")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    original = file.read_bytes()
    # Deliberately corrupt the archive in two ways: truncate it, and modify its payload.
    for corrupted in (
        original[:-9],
        gzip.compress(gzip.decompress(original).replace(b"whole", b"wrong")),
    ):
        file.write_bytes(corrupted)
        with pytest.raises(ValueError):
            list(read_captures(str(file)))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://me@blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://example.com?", "com,example)/"),
        ("not a url", "not%20a%20url"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 30)).map(sorted)))
def test_merge_runs_produces_sorted_output(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_ignores_uncommitted_files_from_failed_task_attempts(spark, tmp_path):
    write_warc(pages(spark, [(1, "u", "a")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "part-of-a-lost-attempt.warc.gz").write_bytes(file.read_bytes())
    with pytest.raises(OSError), creating(str(file)) as temp_file:
        temp_file.write(b"half")
        raise OSError
    assert [
        row.payload for row in read_warc(list_archives(spark, str(tmp_path))).collect()
    ] == [b"a"]
