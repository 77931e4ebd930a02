"""Tests that WARC archives round-trip and that records embedded in payloads are never read as real records.

All pages, forged records and corrupt archives are synthetic.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import pytest

from banklake.llm import queries
from banklake.llm.warc_format import format_record
from banklake.llm.warc_reader import list_archives, read_warc
from banklake.llm.warc_writer import write_warc
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import make_df, local_path

PAGES_SCHEMA = "page_id long, url string, html string"
FORGED_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": "666"}, b"forged", compress=False
)


def resource(payload: bytes) -> bytes:
    return format_record({"WARC-Type": "resource"}, payload, compress=False)


@pytest.mark.parametrize("compress", [False, True])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compress):
    # An embedded record without its terminator ends where the enclosing record does, so a real record follows it.
    embedded = [
        FORGED_RECORD * 40,
        FORGED_RECORD[:-4],
        gzip.compress(FORGED_RECORD) * 30,
        b"WARC/1.1\r\n" * 9 + b"\x1f\x8b\x08" * 9,
        b"",
    ]
    payloads = random.Random(0).choices(embedded, k=40)
    # Compression level 0 keeps the embedded records verbatim in the file.
    records = [
        gzip.compress(resource(payload), 0) if compress else resource(payload)
        for payload in payloads
    ]
    (tmp_path / ("a b%20.warc.gz" if compress else "a b%20.warc")).write_bytes(
        b"".join(records)
    )
    (tmp_path / "empty.warc").touch()
    actual = (
        read_warc(list_archives(spark, str(tmp_path)), range_bytes=701)
        .select("offset", "payload")
        .collect()
    )
    assert sorted(actual) == [
        (sum(map(len, records[:index])), payload)
        for index, payload in enumerate(payloads)
    ]


def test_records_aligned_with_range_boundaries_are_read_once(spark, tmp_path):
    (tmp_path / "even.warc").write_bytes(FORGED_RECORD * 8)
    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_warc(
        archives_df.union(archives_df), range_bytes=len(FORGED_RECORD)
    )
    assert sorted(row.offset for row in records_df.collect()) == [
        len(FORGED_RECORD) * index for index in range(8)
    ]


@pytest.mark.parametrize(
    ("content", "whole"),
    [(FORGED_RECORD * 3 + FORGED_RECORD[:-9], 3), (b"junk" + FORGED_RECORD, 0)],
)
def test_corrupt_archive_raises_unless_allow_broken_is_set(
    spark, tmp_path, content, whole
):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(
        Exception, match=f"no whole record at offset {whole * len(FORGED_RECORD)}"
    ):
        read_warc(list_archives(spark, str(tmp_path))).collect()
    assert (
        read_warc(list_archives(spark, str(tmp_path)), allow_broken=True).count()
        == whole
    )


def test_writer_rolls_over_writes_valid_gzip_and_deduplicates_only_large_payloads(
    spark, tmp_path
):
    rows = [
        (
            page_id,
            f"https://example.test/{page_id}\r\nPage-ID: 0",
            generate_text(page_id % 4, 50),
        )
        for page_id in range(12)
    ]
    pages_df = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [*rows, (12, None, "tiny"), (13, "", "tiny")])
    )
    archives_df = write_warc(
        pages_df, f"{tmp_path}/my archives", revisit_from_bytes=5, archive_bytes=900
    )
    archives = archives_df.collect()
    content = b"".join(
        gzip.decompress(local_path(archive.path).read_bytes()) for archive in archives
    )
    assert len(archives) > 3 and sum(archive.records for archive in archives) == 14
    assert Counter(re.findall(rb"WARC-Type: (\w+)", content)) == {
        b"response": 6,
        b"revisit": 8,
    }

    records = {
        int(row.fields["page-id"]): row for row in read_warc(archives_df).collect()
    }
    assert (
        records[1].payload.decode() == generate_text(1, 50)
        and records[12].url == "about:blank"
    )
    assert (
        records[9].payload == b""
        and records[9].fields["warc-refers-to"] == records[1].record_id
    )
    assert records[9].url == "https://example.test/9%0D%0APage-ID:%200"


@pytest.mark.parametrize(
    "htmls", [[*EDGE_CASE_TEXTS, FORGED_RECORD.decode()] * 2 + ["hot"] * 30, []]
)
def test_query_reports_full_payload_size_and_digest_for_each_page(
    spark, tmp_path, at_scale, htmls
):
    rows = [(100 - index, None, html) for index, html in enumerate(htmls)]
    rows += rows[:1] + rows[-1:]
    with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def build_expected_row(page_id: int, html: str) -> tuple:
        first_id = min(
            other_id for other_id, _, other_html in rows if (other_html or "") == html
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            *(("response", None) if page_id == first_id else ("revisit", first_id)),
        )

    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(page_id, html or "") for page_id, _, html in rows
    )
