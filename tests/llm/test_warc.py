"""Tests for WARC I/O and capture assembly. All pages, URLs and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from cohortstats.llm.captures import assemble_captures, resolve_revisits
from cohortstats.llm.queries import archived_pages
from cohortstats.llm.warc_files import read_warc, write_warc
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_query_matches_sql,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "https://example.org/a?b=c#d", "<p>é😀</p>"),
    (9, "https://example.org/ü ber\r\nWARC-Type: x", "<p>é😀</p>"),
    (-3, None, "<p>é😀</p>"),
    (4, "", None),
    (5, "example.org", ""),
    (6, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (7, "https://example.org/", generate_text(1, 400_000)),
    *((page_id, "https://example.org/hot", "the same") for page_id in range(100, 200)),
]


def expected_captures(pages):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), digest, *record_fields))
    return rows


def build_warc_record(
    record_type: str, record_id: str | None, *concurrent_ids: str, block: str = ""
) -> bytes:
    fields = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To:\r\n <{other_id}>" for other_id in concurrent_ids),
    ]
    fields += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark_at_scale, tmp_path):
    result = archived_pages(
        spark_at_scale, write_corpus(tmp_path, pages=EDGE_CASE_PAGES)
    )
    assert_same_rows(result, expected_captures(EDGE_CASE_PAGES))


def test_sample_pages_match_reference_sql(spark, sample_tables):
    assert_query_matches_sql(archived_pages, spark, sample_tables)


def test_payloads_round_trip_and_overwrite_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_warc(create_dataframe(spark, [(0, None, "stale")], PAGES_SCHEMA), output_dir)
    rows = [*EDGE_CASE_PAGES[:7], (None, None, "no id")]
    pages = create_dataframe(spark, [*rows, rows[0], rows[5]], PAGES_SCHEMA).coalesce(1)
    conflicting_df = pages.selectExpr(
        "*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    assert (
        write_warc(
            conflicting_df, output_dir, min_revisit_bytes=1, file_bytes=2000
        ).count()
        > 2
    )

    captures = resolve_revisits(
        assemble_captures(read_warc(spark, output_dir))
    ).collect()
    payloads = [(row.original or row).response.payload for row in captures]
    assert sorted(payloads) == sorted((html or "").encode() for _, _, html in rows)
    assert [row.response.type for row in captures].count("revisit") == 2
    assert all(len(row.requests) == len(row.metadata) == 1 for row in captures)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    write_warc(
        create_dataframe(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA), str(tmp_path)
    )
    (warc_path,) = tmp_path.glob("*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert record_types == [b"warcinfo", b"request", b"response", b"metadata"]
    assert b"GET /a?b=c HTTP/1.1\r\nHost: example.org\r\n" in members[1]


def test_joins_records_across_files_in_either_direction(any_spark, tmp_path):
    plain_records = [
        build_warc_record("warcinfo", "info"),
        build_warc_record("request", "q1"),
        build_warc_record("metadata", "m2", "q2"),
        build_warc_record("request", "orphan", "missing"),
        build_warc_record("response", "r1", "q1"),
    ]
    gzip_records = [
        build_warc_record("response", "r1", "q1"),
        build_warc_record("metadata", "m1", "r1", "q1"),
        build_warc_record("metadata", "m0", "r1"),
        build_warc_record("request", "q2", "r2"),
        build_warc_record("revisit", "r2"),
        build_warc_record("resource", None, block="nameless"),
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(read_warc(any_spark, str(tmp_path)))
    select_exprs = (
        "left(capture_id, 8)",
        "response.type",
        "requests.record_id",
        "metadata.record_id",
    )
    assert_same_rows(
        captures.selectExpr(*select_exprs),
        [
            ("<r1>", "response", ["<q1>"], ["<m0>", "<m1>"]),
            ("<r2>", "revisit", ["<q2>"], ["<m2>"]),
            ("<orphan>", None, ["<orphan>"], []),
            ("<urn:sha", "resource", [], []),
        ],
    )


def test_resolves_references_transitively_and_terminates_on_cycles(spark, tmp_path):
    records = [
        build_warc_record("response", "r"),
        build_warc_record("request", "q", "r"),
        build_warc_record("metadata", "m1", "q"),
        build_warc_record("metadata", "m2", "m1", "m3"),
        build_warc_record("metadata", "m3", "m3"),
        build_warc_record("metadata", "x", "y"),
        build_warc_record("metadata", "y", "x"),
    ]
    (tmp_path / "chain.warc").write_bytes(b"".join(records))
    captures = assemble_captures(read_warc(spark, str(tmp_path)))
    assert_same_rows(
        captures.select("capture_id", "requests.record_id", "metadata.record_id"),
        [
            ("<r>", ["<q>"], ["<m1>", "<m2>", "<m3>"]),
            ("<x>", [], ["<x>"]),
            ("<y>", [], ["<y>"]),
        ],
    )


def test_truncated_archive_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record("resource", "r", block="x" * 50)[:-30]
    )
    with pytest.raises(Exception, match="cut.warc ends within a record"):
        read_warc(spark, str(tmp_path)).collect()
