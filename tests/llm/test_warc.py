"""Tests that WARC archives round-trip and the merged index matches a plain sort. All pages and hosts are synthetic."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime, timedelta
from hashlib import sha1
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.errors import PythonException

from bookwright.llm.capture_index import build_capture_histories, merge_runs, url_key
from bookwright.llm.jobs import archived_pages
from bookwright.llm.warc import read_archives, write_archives
from tests.llm.corpus import LONG_TEXT, collect_row_counts, with_conflicting_columns
from tests.support import make_df, values

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2024, 5, 1, 12, tzinfo=UTC)
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (3, "http://example.org/a", "same"),
    (2, "http://example.org/b\r\nWARC-Type: x", "same"),
    (None, "http://example.org/é", "same"),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/long", LONG_TEXT),
    (7, "http://example.org/c", EMBEDDED_WARC_HEADER),
    (7, "http://example.org/c", EMBEDDED_WARC_HEADER),
]


@settings(deadline=None, database=None)
@given(
    some.lists(some.lists(some.tuples(some.integers(0, 9))).map(sorted), max_size=20)
)
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    with_conflicting_columns(
        make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for (page_id, _, html), original_id in zip(
        EDGE_CASE_PAGES, [2, None, 2, None, 4, None, None, 7]
    ):
        payload = (html or "").encode()
        digest = b32encode(sha1(payload).digest()).decode()
        expected[
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        ] += 1
    archived_df = archived_pages(spark, str(tmp_path))
    assert (
        collect_row_counts(
            archived_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_records_support_random_access_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).selectExpr(
        "*", "IF(page_id = 6, timestamp_seconds(60), NULL) AS fetched_at"
    )
    manifest_df = write_archives(
        pages_df,
        f"{tmp_path}/crawl",
        CRAWL_TIME,
        min_revisit_bytes=100,
        archive_bytes=1000,
    )
    assert values(manifest_df, "sum(records)") == [(len(EDGE_CASE_PAGES),)]
    assert all(
        Path(path).stat().st_size == size
        for path, size in values(manifest_df, "path", "bytes")
    )
    records = read_archives(manifest_df).collect()
    assert Counter(row.payload.decode() for row in records) == Counter(
        html or "" for *_, html in EDGE_CASE_PAGES
    )
    assert len({row.record_id for row in records}) == len(EDGE_CASE_PAGES)
    for row in records:
        record = gzip.decompress(
            Path(row.path).read_bytes()[row.offset :][: row.length]
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")
        assert (
            b"1970-01-01T00:01:00Z" if row.page_id == "6" else b"2024-05-01T12:00:00Z"
        ) in record


def test_skewed_page_captures_are_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = session.range(400, numPartitions=2).selectExpr(
        "1L AS page_id",
        "'http://example.org/' AS url",
        "'same' AS html",
        "timestamp_seconds(999 - id) AS fetched_at",
    )
    manifest_df = write_archives(pages_df, f"{tmp_path}/crawl", CRAWL_TIME)
    assert values(manifest_df, "sum(records)", "max(records) < 200") == [(400, True)]
    original, *revisits = read_archives(manifest_df).orderBy("captured_at").collect()
    assert original.record_type == "response" and {
        row.refers_to for row in revisits
    } == {original.record_id}


def test_rejects_truncated_archive(spark, tmp_path):
    manifest_df = write_archives(
        make_df(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA),
        f"{tmp_path}/crawl",
        CRAWL_TIME,
    )
    # Truncate the archive to simulate corruption.
    archive_path = Path(manifest_df.first().path)
    archive_path.write_bytes(archive_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(manifest_df).collect()


def test_histories_are_globally_sorted_when_url_spans_range_partitions(spark):
    rng = random.Random(4)
    urls = [
        None,
        "http://example.org/😀",
        "http://example.org/￮",
        *(f"http://s{n}.example.com" for n in range(40)),
    ]
    urls += ["http://hot.example.net/", "https://www.HOT.example.net/#x"] * 12
    timestamps = [None, *(CRAWL_TIME + timedelta(hours=n) for n in range(30))]
    rows = [(rng.choice(urls), rng.choice(timestamps), f"{n:04d}") for n in range(900)]
    rows += rows[:5]
    captures_df = with_conflicting_columns(
        make_df(spark, rows, "url string, captured_at timestamp, record_id string")
    )

    sorted_rows = sorted(
        (url_key(url or ""), captured_at.timestamp() if captured_at else 0, record_id)
        for url, captured_at, record_id in rows
    )
    keys = [key for key, *_ in sorted_rows]
    expected = [
        (n, record_id, n - keys.index(key) + 1, keys.count(key))
        for n, (key, _, record_id) in enumerate(sorted_rows)
    ]
    histories_df = build_capture_histories(
        captures_df.repartition(7), rows_per_range=50
    )
    assert values(histories_df, "position", "record_id", "visit", "visits") == expected


def test_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
