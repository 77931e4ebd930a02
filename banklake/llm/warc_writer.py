"""Write web pages to WARC archives with payload deduplication."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from banklake.llm.columns import text_or_empty
from banklake.llm.task_files import create_file
from banklake.llm.tasks import batch_builder, ship_library, text_slices
from banklake.llm.warc_format import format_record, escape_uri
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.skew import lookup_join
from banklake.sources.files import FileSystemClient
from banklake.sources.scratch import ScratchDirectory, materialize

ARCHIVE_BYTES = 2**30
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabet used by conv(), and the corresponding RFC 4648 alphabet.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(hex_expr: str) -> str:
    """Build SQL that converts a hex SHA-1 to the Base32 form used in WARC, ten hex digits to eight characters at a time."""
    groups = (
        f"lpad(conv(substring({hex_expr}, {pos}, 10), 16, 32), 8, '0')"
        for pos in range(1, 40, 10)
    )
    return f"translate(concat({', '.join(groups)}), '{CONV_DIGITS}', '{BASE32_DIGITS}')"


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _page_record(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = str(page["page_id"])
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["digest"], date)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['html'])}\r\n\r\n"
    return format_record(
        fields, header.encode() + (b"" if is_revisit else page["html"]), compress
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from_bytes: int = 0,
    compress: bool = True,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to archives in ``output_dir`` and return their ``path``, ``size`` and ``records``.

    Among pages with identical payloads of at least ``revisit_from_bytes``, the one with the smallest id
    is written as a response record and the others as revisit records that refer to it. Null HTML is
    written as empty and a null URL as ``about:blank``. Duplicate rows produce duplicate records. A page
    with a null id is a revisit if an identical page has an id, and a response otherwise. Empty input
    produces no archives.

    Each task attempt writes to unique file names, and the returned manifest lists only the archives of
    successful attempts. Executor loss can leave orphaned files, so consumers should read the manifest
    instead of listing the directory.
    """
    spark = pages.sparkSession
    root = FileSystemClient(spark, output_dir).root
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = "path string, size long, records long"
    build_batch = batch_builder(schema)
    ship_library(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in text_slices(batch["html"])
        )
        records = (
            _page_record(page, date, compress)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_record in records:
            path = f"{root}/pages-{uuid.uuid4().hex}{suffix}"
            with create_file(path) as archive:
                size, count = archive.write(first_record), 1
                while size < archive_bytes and (record := next(records, None)):
                    size, count = size + archive.write(record), count + 1
            yield build_batch([[path], [size], [count]])

    columns = (
        col(id_column).cast("long"),
        text_or_empty(url_column),
        text_or_empty(html_column).cast("binary"),
    )
    # Deduplicate payloads on SHA-256, because SHA-1 is vulnerable to collision attacks.
    hashed = with_columns(
        pages.select(*columns).toDF("page_id", "url", "html"),
        sha1="sha1(html)",
        sha256="sha2(html, 256)",
    )
    eligible = hashed.filter(f"length(html) >= {revisit_from_bytes}")
    duplicates = aggregate_by(
        eligible, ["sha256"], original="min(page_id)", copies="count(*)"
    ).filter("copies > 1")
    with ScratchDirectory(spark, "originals") as work:
        with_originals = lookup_join(
            hashed,
            work.store(duplicates.drop("copies")),
            ["sha256"],
            spread_by="page_id, url",
        )
        to_write = project(
            with_originals,
            "page_id",
            "url",
            "html",
            "original",
            digest=base32_sha1("sha1"),
        )
        return materialize(to_write.mapInArrow(write_partition, schema), "archive_list")
