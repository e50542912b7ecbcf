"""All pages and archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import datetime
from pathlib import Path

import pytest

from quadmart.llm.queries import archive_pages
from quadmart.llm.warc import (
    read_archives,
    resolve_revisits,
    restore_pages,
    write_archives,
)
from tests.llm.corpus import assert_query_matches_sql
from tests.support import create_df, values

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 1, 2, 12)
EDGE_CASE_HTML = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def members(folder: str) -> list[bytes]:
    """Return the individually decompressed gzip members of all archives in ``folder``."""
    decompressed = []
    for file in Path(folder).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            decompressed.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return decompressed


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(
    wary_spark, target
):
    html_by_id = {7: EDGE_CASE_HTML, 3: EDGE_CASE_HTML, 5: "b"}
    rows = [(n, f"http://example.test/{n}", html) for n, html in html_by_id.items()]
    write_archives(create_df(wary_spark, rows, PAGE_SCHEMA), target, captured_at=NOON)
    records_df = read_archives(wary_spark, target)
    raw_records = members(target)
    original, _, revisit = records_df.orderBy("page_id").collect()

    assert (
        len(raw_records) == 3
        and sum(EDGE_CASE_HTML.encode() in record for record in raw_records) == 1
    )
    for record in raw_records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    digest = base64.b32encode(hashlib.sha1(EDGE_CASE_HTML.encode()).digest()).decode()
    assert (revisit.record_type, revisit.payload) == ("revisit", b"")
    assert revisit.digest == f"sha1:{digest}"
    assert revisit.headers["warc-refers-to"] == original.record_id != revisit.record_id
    assert revisit.headers["warc-refers-to-target-uri"] == "http://example.test/3"
    assert revisit.headers["warc-date"] == "2026-01-02T12:00:00Z"
    assert values(restore_pages(records_df)) == sorted(rows)


def test_payloads_below_min_bytes_are_not_deduplicated_until_rewritten(spark, tmp_path):
    pages_df = create_df(
        spark, [(n, "u", "ab" * (1 + n // 2)) for n in range(4)], PAGE_SCHEMA
    )
    original_dir = str(tmp_path / "loose")
    rewritten_dir = str(tmp_path / "tight")
    write_archives(pages_df, original_dir, captured_at=NOON, min_bytes=4)
    write_archives(
        restore_pages(read_archives(spark, original_dir)),
        rewritten_dir,
        captured_at=NOON,
    )

    def get_referenced_ids(folder: str) -> list:
        resolved_df = resolve_revisits(read_archives(spark, folder))
        return values(resolved_df.select("page_id", "refers_to"), "refers_to")

    assert (get_referenced_ids(original_dir), get_referenced_ids(rewritten_dir)) == (
        [None, None, None, 2],
        [None, 0, None, 2],
    )


def test_handles_nulls_duplicates_unsafe_urls_and_large_pages(spark, target):
    large_html = "long page " * 1_800_000
    rows = [
        (None, "a", "x"),
        (1, None, None),
        (2, "a b\r\nWARC-Type: c", ""),
        (3, "a", "x"),
    ]
    rows += [(3, "a", "x"), (4, "a", large_html)]
    pages_df = create_df(
        spark, [(*row, 0) for row in rows], f"{PAGE_SCHEMA}, digest int"
    )
    write_archives(pages_df, target, captured_at=NOON)
    resolved_df = resolve_revisits(read_archives(spark, target))

    assert values(
        resolved_df.selectExpr("page_id", "url", "length(payload)", "refers_to")
    ) == [
        (None, "a", 1, 3),
        (1, "about:blank", 0, None),
        (2, "a%20b%0D%0AWARC-Type:%20c", 0, 1),
        (3, "a", 1, None),
        (4, "a", len(large_html), None),
    ]


def test_empty_input_produces_no_records(spark, target):
    write_archives(create_df(spark, [], PAGE_SCHEMA), target, captured_at=NOON)

    assert restore_pages(read_archives(spark, target)).collect() == []


def test_archives_respect_target_file_size(spark, target):
    rows = [(n, "u", random.Random(n).randbytes(100_000).hex()) for n in range(200)]
    write_archives(
        create_df(spark, rows, PAGE_SCHEMA),
        target,
        captured_at=NOON,
        archive_megabytes=1,
    )

    assert (
        max(file.stat().st_size for file in Path(target).glob("*.warc.gz")) < 1_200_000
    )
    assert values(restore_pages(read_archives(spark, target))) == rows


def test_reads_external_records_and_orphan_revisits_but_rejects_truncated_files(
    spark, tmp_path
):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n b\r\n"
    warcinfo += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    revisit = (
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:X\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(warcinfo)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(warcinfo + revisit))
    records_df = read_archives(spark, str(tmp_path))

    notes_df = records_df.selectExpr("record_type", "headers.note", "payload")
    assert values(notes_df) == [
        ("revisit", None, b""),
        *[("warcinfo", "a b", b"hi")] * 2,
    ]
    assert values(restore_pages(records_df)) == [(None, None, None)]

    (tmp_path / "cut.warc").write_bytes(warcinfo[:-5])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_query_matches_sql(spark, medium_data):
    assert_query_matches_sql(spark, archive_pages, medium_data)
