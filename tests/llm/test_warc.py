"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pytest

from seasonlake.llm import queries, warc
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import generate_text, with_conflicting_columns, write

WARC_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
PAGES = [
    (1, "https://a.example/", "é" * 500),
    (7, "https://b.example/ü ?\r\nWARC-Type: revisit", "é" * 500),
    (3, None, "é" * 500),
    (4, "", "x" * 999),
    (5, "https://c.example/", "x" * 999),
    (6, "https://d.example/", None),
    (8, "https://d.example/", ""),
    (-2, "https://e.example/", WARC_LIKE_PAYLOAD),
    (None, "https://e.example/", WARC_LIKE_PAYLOAD),
    (9, "https://f.example/", generate_text(1, 100_000)),
    (10, "https://g.example/", "y" * 2000),
    (10, "https://g.example/", "y" * 2000),
]
REFERS_TO = {1: 7, 3: 7, None: -2}
SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def table(pages):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA
    )


@pytest.fixture
def archive(spark, tmp_path):
    output_dir = tmp_path / "crawl one"
    pages_df = with_conflicting_columns(spark.createDataFrame(table(PAGES)).coalesce(1))
    return output_dir, warc.write_archives(
        pages_df, str(output_dir), archive_bytes=1000
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_large_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, as_if_huge, pages
):
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                REFERS_TO.get(page_id),
            )
        )
    assert_rows_equal(
        queries.archived_pages(spark, write(tmp_path, pages=table(pages))).drop("url"),
        expected,
    )


def test_index_covers_archives_contiguously_with_one_gzip_member_per_record(archive):
    output_dir, index_df = archive
    end_offsets = {}
    for name, offset, length, record_type in sorted(
        rows_of(index_df.select("archive", "offset", "length", "record_type"))
    ):
        record = gzip.decompress(
            (output_dir / "archives" / name).read_bytes()[offset : offset + length]
        )
        assert offset == end_offsets.get(name, 0) and record.startswith(
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\n".encode()
        )
        end_offsets[name] = offset + length
    assert len(end_offsets) > 1 and end_offsets == {
        path.name: path.stat().st_size for path in (output_dir / "archives").iterdir()
    }


def test_read_pages_restores_payload_even_if_only_revisit_is_selected(archive):
    output_dir, index_df = archive
    assert_rows_equal(
        warc.read_pages(index_df, str(output_dir)),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    assert_rows_equal(
        warc.read_pages(index_df.filter("page_id = 1"), str(output_dir)), PAGES[:1]
    )


def test_only_selected_records_are_decoded(archive):
    output_dir, index_df = archive
    name, offset = index_df.filter("page_id = 5").select("archive", "offset").first()
    with open(output_dir / "archives" / name, "r+b") as file:
        file.seek(offset + 30)
        file.write(b"damage made for the test")
    assert (
        warc.read_records(index_df.filter("NOT page_id <=> 5"), str(output_dir)).count()
        == len(PAGES) - 1
    )
    with pytest.raises(Exception, match="zlib.error|BadGzipFile|EOFError"):
        warc.read_records(index_df, str(output_dir)).count()


def test_nearby_ranges_are_coalesced_up_to_max_size():
    spans = [(0, 10), (10, 20), (24, 30), (40, 50), (50, 75), (75, 200)]
    assert list(warc.coalesce_ranges(spans, max_gap=4, max_range=35)) == [
        spans[:3],
        spans[3:5],
        spans[5:],
    ]
