"""Tests for WARC archiving. All pages and records are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cotrend.llm import archive as archiving
from cotrend.llm import queries, queries_sql, warc, warc_files
from cotrend.llm.archive import Archive, build_page_index
from tests.llm.support import (
    SCHEMAS,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df, read_input_rows

LARGE = "é" * 500
SMALL = "x" * 999
HUGE = "<p>long</p>" * 300_000
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
# (page_id, url, html, expected record type, expected referenced page ID)
PAGES = [
    (1, "http://a.example/", LARGE, "revisit", 9),
    (9, "http://b.example/", LARGE, "response", None),
    (None, "http://c.example/", LARGE, "revisit", 9),
    (2, None, SMALL, "response", None),
    (3, "", SMALL, "response", None),
    (4, "http://d.example/\r\nWARC-Refers-To: <forged>", None, "response", None),
    (5, "http://e.example/", "", "response", None),
    (6, "http://f.example/", WARC_LIKE_PAYLOAD, "response", None),
    (-7, "http://g.example/", HUGE, "response", None),
    (-8, "http://g.example/", HUGE, "revisit", -7),
]


def record(warc_type: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\ncontent-type: {content_type}\r\ncontent-length:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\n\xf0"
RECORDS = [
    record("warcinfo", "application/warc-fields", b"software: none\r\n"),
    record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"),
    record(
        "response",
        "application/http",
        b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\n" + BINARY_PAYLOAD,
    ),
    record("response", "application/http", b"HTTP/1.1 200 cut off"),
    record("resource", "image/png", BINARY_PAYLOAD),
    record("resource", "image/png", BINARY_PAYLOAD),
    record("metadata", "text/plain", b""),
]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


def test_edge_case_pages_round_trip_through_warc_files(
    spark, archive, tmp_path, as_if_large
):
    input_pages = [*PAGES, *PAGES[:4]]
    pages_df = create_df(spark, SCHEMAS["pages"], [page[:3] for page in input_pages])
    archive.store_pages(
        with_conflicting_columns(pages_df), datetime(2024, 5, 6, tzinfo=UTC)
    )
    expected_payloads = [
        (html.encode(),) for html in (LARGE, SMALL, HUGE, WARC_LIKE_PAYLOAD)
    ]
    assert_rows_equal(archive.table("payloads").select("payload"), expected_payloads)

    warc_files.write_warc_files(archive.records(), str(tmp_path / "files"))
    payloads = [(html or "").encode() for _, _, html, _, _ in input_pages]
    expected = [
        (page[0], len(payload), hashlib.sha1(payload).hexdigest(), *page[3:])
        for page, payload in zip(input_pages, payloads)
    ]
    assert_rows_equal(
        build_page_index(
            warc_files.read_warc_files(spark, str(tmp_path / "files"))
        ).drop("url"),
        expected,
    )


def test_external_records_round_trip_byte_for_byte(spark, archive, tmp_path):
    (tmp_path / "one.warc").write_bytes(b"".join(RECORDS[:3]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS[3:])))
    records = warc_files.read_warc_files(spark, f"{tmp_path}/*.warc*")
    archive.store_records(records.union(spark.sql("SELECT binary(NULL)")))
    assert_rows_equal(archive.records(), zip(RECORDS))
    assert_rows_equal(
        archive.table("payloads").select("payload"),
        [(BINARY_PAYLOAD,), (b"software: none\r\n",)],
    )


def test_fetches_record_by_offset(spark, tmp_path):
    warc_dir = tmp_path / "warc files"
    index = warc_files.write_warc_files(
        spark.createDataFrame(zip(RECORDS), "record binary").coalesce(2), str(warc_dir)
    )
    gzip_members = [
        (warc_dir / row.file).read_bytes()[row.offset : row.offset + row.length]
        for row in index.collect()
    ]
    assert (
        sorted(map(gzip.decompress, gzip_members)) == sorted(RECORDS)
        and len(list(warc_dir.glob("*.warc.gz"))) == 2
    )
    last_entry = (
        warc_files.read_warc_index(spark, str(warc_dir))
        .orderBy(F.desc("file"), F.desc("offset"))
        .limit(1)
    )
    assert_rows_equal(
        warc_files.fetch_records(last_entry, str(warc_dir)), [(RECORDS[-1],)]
    )
    assert_rows_equal(warc_files.read_warc_files(spark, str(warc_dir)), zip(RECORDS))


def test_deduplicates_payloads_across_crawls(spark, archive):
    crawls = [
        [(1, None, LARGE), (2, None, SMALL)],
        [(3, None, LARGE), (4, None, "new"), (5, None, "new")],
    ]
    for pages in crawls:
        archive.store_pages(
            create_df(spark, SCHEMAS["pages"], pages), datetime.now(UTC)
        )
    assert_rows_equal(
        archive.table("payloads").select("payload"),
        [(html.encode(),) for html in (LARGE, SMALL, "new")],
    )
    assert_rows_equal(
        build_page_index(archive.records()).select("page_id", "payload_digest"),
        [
            (page_id, hashlib.sha1(html.encode()).hexdigest())
            for pages in crawls
            for page_id, _, html in pages
        ],
    )


def test_truncated_record_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[4][:-9])
    with pytest.raises(PySparkException, match="Content-Length"):
        warc_files.read_warc_files(spark, str(tmp_path)).collect()
    with pytest.raises(PySparkException, match="Content-Length"):
        warc.split_records(
            spark.createDataFrame([(RECORDS[4][:-9],)], "record binary")
        ).collect()


def test_content_address_collision_raises(spark, archive, monkeypatch):
    monkeypatch.setattr(
        archiving, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="same address"):
        archive.store_pages(
            create_df(spark, SCHEMAS["pages"], [(1, None, "ab"), (2, None, "ac")]),
            datetime.now(UTC),
        )


def test_corrupt_payload_raises(spark, archive):
    address = hashlib.sha256(b"as stored").digest()
    for name, row in {
        "payloads": (address, b"as damaged"),
        "headers": (b"header", address),
    }.items():
        spark.createDataFrame([row], archiving.SCHEMAS[name]).write.parquet(
            f"{archive.folder}/{name}/part"
        )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.records().collect()


def test_query_matches_brute_force_comparison(spark, sample_dir, tmp_path):
    pages = read_input_rows(sample_dir, "pages")
    pages += [
        (-1 - index, url, html) for index, (_, url, html) in enumerate(pages[::7] * 2)
    ]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = (
            max(other_id for other_id, _, other_html in pages if other_html == html)
            if len(payload) >= 1_000
            else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows_equal(
        queries.archived_pages(spark, write_corpus(tmp_path, pages=pages)).drop("url"),
        expected,
    )


def test_query_matches_reference_sql(spark, sample_dir, empty_corpus):
    for data_dir in (sample_dir, empty_corpus):
        assert_rows_equal(
            queries.archived_pages(spark, data_dir),
            query_corpus(data_dir, queries_sql.ARCHIVED_PAGES),
        )
