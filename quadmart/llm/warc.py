"""Read and write WARC 1.1 archives with payload deduplication.

The first capture of a payload is a response record. Later captures are revisit records, which
contain only headers and reference the payload by its SHA-1 digest. To deduplicate existing
archives, pass their records to ``restore_pages`` and write the result to a new folder.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    isnull,
    lit,
    lpad,
    md5,
    min_by,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quadmart.llm.frames import sanitize_text, workspace
from quadmart.operators.joins import skew_join
from quadmart.runtime.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's base-32 digits and the corresponding RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CRLF = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_MEGABYTE = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of ``payload`` as upper-case Base32."""

    def hex_to_base32(digest: Column) -> Column:
        parts = [
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return translate(
            concat(*[lpad(part, 8, "0") for part in parts]), *_BASE32_DIGITS
        )

    return get(transform(array(sha1(payload)), hex_to_base32), 0)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    min_bytes: int = 0,
    archive_megabytes: int = 16,
) -> None:
    """Write a record for each ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files.

    Among pages with identical payloads of at least ``min_bytes``, the one with the lowest id is
    written as the response and the rest as revisits. Only headers are shuffled by digest, and the
    minimum is aggregated map-side, so a common payload does not cause skew. ``folder`` must not
    already exist, and ``captured_at`` must be in UTC.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes
    ``about:blank``, and spaces, tabs and line breaks in URLs are percent-encoded. Null ids sort
    last, and ties are broken by record id. Duplicate rows produce a single record. Extra columns
    are ignored, and empty input produces an archive with no records.
    """
    captures_df = _build_captures(pages_df)
    with workspace(pages_df.sparkSession) as scratch:
        payload_size = octet_length("payload").alias("size")
        headers_df = scratch.keep(
            captures_df.select("record_id", "page_id", "url", "digest", payload_size)
        )
        headers_df = headers_df.where(col("size") >= min_bytes)
        first_capture = F.min(
            struct(isnull("page_id"), "page_id", "record_id", "url")
        ).alias("first")
        originals_df = headers_df.groupBy("digest").agg(
            first_capture, count("*").alias("captures")
        )
        originals_df = originals_df.where("captures > 1").selectExpr(
            "digest", "first.record_id AS original", "first.url AS seen_at"
        )
        revisits_df = skew_join(
            headers_df.select("digest", "record_id"), originals_df, "digest"
        )
        revisits_df = scratch.keep(
            revisits_df.where("record_id != original").drop("digest").distinct()
        )
        records_df = captures_df.dropDuplicates(["record_id"]).join(
            revisits_df, "record_id", "left"
        )
        members_df = records_df.select(_serialize_record(captured_at)).mapInArrow(
            _compress_records, "members binary"
        )

        # Spark's text writer commits files safely on any file system and writes bytes unchanged.
        # It always appends a line separator, so use that to supply each row's final byte.
        writer = members_df.select(col("members").cast("string")).write
        writer.option("maxRecordsPerFile", archive_megabytes).text(
            folder, "none", lineSep="\0"
        )
    Folder(pages_df.sparkSession, folder).change_suffix(".txt", ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    The columns are ``archive``, ``record_type``, ``record_id``, ``page_id``, ``url``, ``digest``,
    ``headers`` (keyed by lower-case name) and ``payload`` (with any HTTP headers stripped). Each
    task holds one file in memory at a time, still compressed. A malformed file raises an error.
    """
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    records_df = files_df.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(f"warc-{name}"))

    return records_df.select(
        "archive",
        get_header("type").alias("record_type"),
        get_header("record-id").alias("record_id"),
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("target-uri").alias("url"),
        get_header("payload-digest").alias("digest"),
        "headers",
        "payload",
    )


def resolve_revisits(
    records_df: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses unchanged and revisits with ``inherited_columns`` from their original.

    The original is the response with the same digest and the lowest page id, which is returned as
    ``refers_to``. Unmatched revisits are kept with nulls. Other record types are dropped.
    """
    records_df = records_df.drop("refers_to")
    responses_df = records_df.where(col("record_type") == "response")
    revisits_df = records_df.where(col("record_type") == "revisit").drop(
        *inherited_columns
    )
    original_fields = struct(col("page_id").alias("refers_to"), *inherited_columns)
    first_response = min_by(
        original_fields, struct(isnull("page_id"), "page_id")
    ).alias("first")
    originals_df = (
        responses_df.groupBy("digest").agg(first_response).select("digest", "first.*")
    )
    resolved_df = skew_join(revisits_df, originals_df, "digest", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of each response and revisit."""
    html = col("payload").cast("string").alias("html")
    return resolve_revisits(records_df.drop("headers")).select("page_id", "url", html)


def _build_captures(pages_df: DataFrame) -> DataFrame:
    url = coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        concat(lit("sha1:"), payload_digest(payload)).alias("digest"),
    )
    # Use a name-based UUID so record ids are deterministic across task retries and reruns.
    name_hash = md5(concat_ws(" ", "page_id", "url", "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    record_id = regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
    return captures_df.withColumn("record_id", record_id)


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull()
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": col("digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": col("original"),
            "WARC-Refers-To-Target-URI": col("seen_at"),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "WARC-Truncated": when(is_revisit, "length"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_headers) + octet_length(body),
        },
    )
    return concat(warc_headers, http_headers, body, lit(2 * _CRLF.encode())).alias(
        "record"
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, one line per non-null field, and a blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(start_line), *lines, lit(_CRLF)).cast("binary")


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member and concatenate the members into rows of about 1 MB.

    Each row omits its final zero byte, which the writer adds back as the line separator.
    """

    def build_row(members: bytearray) -> pa.RecordBatch:
        # A gzip member ends with the high byte of its uncompressed size. If that is non-zero,
        # append an empty member so the row ends in a zero byte.
        padding = zlib.compress(b"", wbits=_GZIP_WBITS) if members[-1] else b""
        return pa.record_batch({"members": [bytes(members + padding)[:-1]]})

    members = bytearray()
    for record in (record for batch in batches for record in batch["record"]):
        members += zlib.compress(record.as_buffer(), zlib.Z_BEST_SPEED, _GZIP_WBITS)
        if len(members) >= _MEGABYTE:
            yield build_row(members)
            members.clear()
    if members:
        yield build_row(members)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        for record in _iter_records(stream, path.as_py()):
            rows.append(record)
            buffered_bytes += len(record["payload"]) + 100 * len(record["headers"])
            if buffered_bytes >= 4 * _MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(stream: BinaryIO, archive_path: str) -> Iterator[dict]:
    while start_line := stream.readline():
        if not start_line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive_path} has no WARC record where one should begin"
            )
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip(_CRLF):
            if line[0] in " \t":
                headers[name] += " " + line.lstrip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != 2 * _CRLF.encode():
            raise ValueError(
                f"{archive_path} has a record that is cut off or of the wrong length"
            )
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(2 * _CRLF.encode())[2]
        yield {"archive": archive_path, "headers": headers, "payload": block}
