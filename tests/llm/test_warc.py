"""Tests for WARC archives: byte-exact round trips and random access by indexed offset."""

import gzip
import hashlib
import http.client
import io
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from clicksieve.llm import warc
from clicksieve.llm.queries import archive_round_trip
from clicksieve.llm.tables import PAGES_SCHEMA
from clicksieve.llm.warc_records import Header, format_record, split_http
from clicksieve.session import session_settings
from clicksieve.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.checks import assert_matches_sql, collect_sorted
from tests.llm.corpora import table

CONTENTS = [
    b"software: test",
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    gzip.compress(b"a member inside a record"),
    random.Random(1).randbytes(3_000_000),
]
FIELDS = {"WARC-Type": "resource", "Note": "a\r\n b"}
RECORDS = [
    format_record(FIELDS | {"WARC-Target-URI": f"urn:{i}"}, content)
    for i, content in enumerate(CONTENTS)
]


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def run_normalisation(spark, folder: Path, files: dict[str, bytes]) -> list:
    for name, content in files.items():
        (folder / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "in" / name).write_bytes(content)
    sources_df = warc.list_archives(spark, f"{folder}/in")
    duplicated_df = sources_df.union(sources_df).union(
        table(spark, [(None,)], "path string")
    )
    return sorted(warc.normalise_archives(duplicated_df, f"{folder}/out").collect())


def round_trip(pages_df, folder: Path, **write_options):
    warc.normalise_archives(
        warc.write_archives(pages_df, f"{folder}/in", **write_options), f"{folder}/out"
    )
    index_df = warc.read_sidecars(pages_df.sparkSession, f"{folder}/out")
    return warc.archived_pages(warc.read_records(index_df, split_bytes=2000))


def test_round_trip_matches_sql_reference(spark, medium_dir):
    assert_matches_sql(
        archive_round_trip(spark, medium_dir), archive_round_trip, medium_dir
    )


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    stream = b"".join(RECORDS)
    files = {
        "one/a crawl.warc.gz": gzip.compress(stream),
        "two/a crawl.warc.gz": gzip.compress(stream[:50]) + gzip.compress(stream[50:]),
    }
    results = run_normalisation(spark, tmp_path, files)
    assert [(row.records, row.error) for row in results] == [(len(RECORDS), None)] * 2
    for row in results:
        archive = to_local_path(row.archive).read_bytes()
        entries = [
            json.loads(line)
            for line in to_local_path(row.sidecar).read_text().splitlines()
        ]
        members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
        assert (
            b"".join(members) == archive
            and list(map(gzip.decompress, members)) == RECORDS
        )

    assert run_normalisation(spark, tmp_path, files) == results
    filtered_index_df = warc.read_sidecars(spark, f"{tmp_path}/out").where(
        "url = 'urn:2'"
    )
    fetched = [
        (row.content, row.fields["note"])
        for row in warc.read_records(filtered_index_df).collect()
    ]
    assert fetched == [(CONTENTS[2], "a b")] * 2


def test_corrupt_file_keeps_valid_records_and_reports_error(spark, tmp_path):
    # These files are intentionally corrupt, except the last, which is empty.
    files = {
        "1.warc.gz": gzip.compress(b"".join(RECORDS))[:-1_000_000],
        "2.warc.gz": gzip.compress(RECORDS[0] + b"no record"),
        "3.warc.gz": gzip.compress(
            RECORDS[0] + b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"
        ),
        "4.warc.gz": b"no gzip",
        "5.warc.gz": gzip.compress(b""),
    }
    results = [
        (row.records, bool(row.error))
        for row in run_normalisation(spark, tmp_path, files)
    ]
    assert results == [(4, True), (1, True), (1, True), (0, True), (0, False)]
    assert warc.read_records(warc.read_sidecars(spark, f"{tmp_path}/out")).count() == 6


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS.key: "0", HOT_KEY_ROWS.key: "10"}]
)
def test_handles_revisits_edge_case_rows_and_column_collisions(spark, tmp_path, limits):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "<p>\r\n\r\n" * 500_000
    pages = [
        (5, "u", large_html),
        (5, "u", large_html),
        (1, None, small_html),
        (2, "a\r\nb: c", small_html),
    ]
    pages += [
        (3, "", None),
        (4, "u", huge_html),
        *((page_id, "u", large_html) for page_id in [*range(6, 60), None]),
    ]
    pages_df = table(spark, pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "first"], lit("mine"))
    )
    with session_settings(spark, limits):
        result = collect_sorted(round_trip(pages_df, tmp_path, archive_bytes=5000))

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 5)
            if html == large_html and page_id != 5
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    assert Counter(result) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in pages
    )
    assert len(list(tmp_path.glob("in/*.warc.gz"))) > 3


def test_response_stores_full_http_message_and_revisit_only_header(spark, tmp_path):
    html = "<p>é</p>\r\n\r\n" * 20
    round_trip(
        table(spark, [(1, "http://a/", html), (2, "http://b/", html)], PAGES_SCHEMA),
        tmp_path,
    )
    records = warc.read_records(warc.read_sidecars(spark, f"{tmp_path}/out")).collect()
    bodies = {record.fields["warc-type"]: record.content for record in records}
    assert bodies == {"response": html.encode(), "revisit": b""}
    for record in records:
        message = io.BytesIO(record.http_header)
        assert message.readline() == b"HTTP/1.1 200 OK\r\n"
        assert int(http.client.parse_headers(message)["Content-Length"]) == len(
            html.encode()
        )


@pytest.mark.parametrize(
    "media_type, http_header, payload",
    [
        (
            "Application/HTTP;msgtype=response",
            b"HTTP/1.0 200 OK\nA: b\n\n",
            b"\r\n\r\nbody",
        ),
        ("application/http", b"HTTP/1.1 304 Not Modified\r\n", b""),
        ("text/plain", None, b"HTTP/1.1 200 OK\r\n\r\nquoted"),
    ],
)
def test_splits_only_http_messages_at_first_blank_line(
    media_type, http_header, payload
):
    header = Header(b"", {"content-type": media_type})
    assert split_http(header, (http_header or b"") + payload) == (http_header, payload)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(table(spark, [], PAGES_SCHEMA), tmp_path).count() == 0
