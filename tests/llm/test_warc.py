"""Tests for WARC round trips, third-party and corrupt files, and capture assembly. All pages are synthetic."""

import gzip
import hashlib
from datetime import datetime

from pyspark.sql.functions import coalesce, get, isnull, length, size

from termlens.llm.warc.archives import read_archives, write_archives
from termlens.llm.warc.captures import assemble_captures, with_originals
from termlens.llm.warc.fetches import build_fetch_records, extract_page_id
from termlens.llm.warc.framing import ROW_SEPARATOR, gzip_row
from tests.support import assert_same_rows, create_df

FETCH_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, request_head string, response_head string, "
    "payload binary, content string, original string"
)
LINKED_RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, id string, capture_id string"
FETCHED_AT = datetime(2024, 3, 31, 12, 30)


def fetch(page_id, payload):
    return (
        page_id,
        f"http://example.com/{page_id}",
        FETCHED_AT,
        "GET / HTTP/1.1",
        "HTTP/1.1 200 OK\r\nServer: x",
        payload,
    )


def test_fetches_round_trip_to_captures_with_large_duplicates_as_revisits(
    spark, tmp_path
):
    large_body = bytes(range(250)) * 4
    warc_like_body = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    fetches = [
        fetch(1, large_body),
        fetch(7, large_body),
        fetch(3, large_body),
        fetch(3, large_body),
        fetch(None, large_body),
    ]
    fetches += [
        fetch(4, large_body[1:]),
        fetch(5, large_body[1:]),
        fetch(6, warc_like_body * 100_000),
    ]
    fetches += [(8, "a\r\nWARC-Type: revisit", None, None, None, None)]
    archive_dir = tmp_path / "archives"
    write_archives(
        build_fetch_records(create_df(spark, fetches, FETCH_SCHEMA)),
        str(archive_dir),
        records_per_file=2,
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.glob("part-*")
    )

    captures_df = with_originals(
        assemble_captures(read_archives(spark, str(archive_dir)))
    )
    actual_df = captures_df.select(
        extract_page_id(get("metadata.payload", 0)),
        "response.record_type",
        length("response.payload"),
        extract_page_id(get("original.metadata.payload", 0)),
        coalesce("original.response.payload", "response.payload"),
        size("requests"),
    )
    revisits = [(page_id, "revisit", 0, 7, large_body, 1) for page_id in (1, 3, None)]
    full_responses = [
        (page, "response", len(body), None, body, 1)
        for page, *_, body in fetches
        if page in (4, 5, 6, 7)
    ]
    assert_same_rows(
        actual_df, [*revisits, *full_responses, (8, "response", 0, None, b"", 0)]
    )
    response = (
        captures_df.filter("response.target_uri = 'http://example.com/1'")
        .first()
        .response
    )
    assert (response.date, response.http_head) == (
        "2024-03-31T12:30:00Z",
        "HTTP/1.1 200 OK\r\nServer: x",
    )
    assert response.payload_digest == f"sha1:{hashlib.sha1(large_body).hexdigest()}"


def test_large_gzipped_record_ends_with_row_separator():
    record = bytes(1 << 24)
    assert gzip.decompress(gzip_row(record, 1) + ROW_SEPARATOR.encode()) == record


def test_reads_third_party_files_and_reports_corrupt_records(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To:\r\n <b> \r\n"
        b"content-length: 2\r\n\r\nhi\r\n\r\n"
    )
    # The last three files are intentionally corrupt.
    files = {
        "a.warc": record,
        "b.warc": record + record[:-5],
        "c.warc.gz": gzip.compress(record)[:30],
        "d.warc": b"?",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path)).select(
        "record_type", "concurrent_to", "payload", isnull("problem")
    )
    assert_same_rows(
        records_df,
        [("metadata", ["<a>", "<b>"], b"hi", True)] * 2
        + [(None, None, None, False)] * 3,
    )


def test_resolves_record_links_bidirectionally_and_transitively(spark):
    records = [
        ("r1", "response", ["q1"]),
        ("q1", "request", None),
        ("m1", "metadata", ["q1"]),
        ("c1", None, ["m1", None]),
        ("r2", "revisit", []),
        ("q2", "request", ["r2"]),
        ("q2", "request", ["r2"]),
        ("both", "metadata", ["r2", "r1"]),
        (None, "metadata", ["r2"]),
        ("lost", "request", ["nowhere"]),
        ("r3", "resource", ["r1"]),
    ]
    captures_df = assemble_captures(create_df(spark, records, LINKED_RECORD_SCHEMA))
    record_id_columns = [
        f"{field}.record_id" for field in ("response", "requests", "metadata", "others")
    ]
    assert_same_rows(
        captures_df.select("capture_id", *record_id_columns),
        [
            ("r1", "r1", ["q1"], ["both", "m1"], ["c1"]),
            ("r2", "r2", ["q2"], [None], []),
            ("r3", "r3", [], [], []),
            ("lost", None, ["lost"], [], []),
        ],
    )


def test_splits_large_capture_across_rows(spark):
    records = [
        ("r", "response", []),
        *[(f"m{i}", "metadata", ["r"]) for i in range(500)],
    ]
    rows = assemble_captures(
        create_df(spark, records, LINKED_RECORD_SCHEMA), companions_per_row=50
    ).collect()
    sizes = [len(row.metadata) for row in rows]
    assert (
        sum(sizes) == 500
        and max(sizes) < 100
        and [row.part for row in rows if row.response] == [0]
    )


def test_empty_input_yields_no_captures(spark, tmp_path):
    write_archives(
        build_fetch_records(create_df(spark, [], FETCH_SCHEMA)),
        str(tmp_path / "archives"),
    )
    assert assemble_captures(read_archives(spark, str(tmp_path / "archives"))).isEmpty()
