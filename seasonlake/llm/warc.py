"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member whose location is stored in the index. To read a subset, filter the index and
pass it to ``read_records``, which coalesces nearby records into one range read and skips the rest.
"""

import base64
import gzip
import hashlib
import itertools
import math
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seasonlake.cluster import save_with_metrics
from seasonlake.llm.arrays import limit_arrow_batch_size
from seasonlake.llm.inputs import bytes_or_empty
from seasonlake.sources import files

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

# Standard WARC profile URI for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NULL_URL_PLACEHOLDER = "about:invalid"
_MAX_RECORDS_PER_ARCHIVE = 100_000
_READ_BYTES_PER_TASK = 64 << 20


def write_archives(
    pages: DataFrame,
    base_path: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row under a new ``base_path`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    record and the others become revisit records. Null html is an empty payload, null ids sort lowest, and null URLs
    are preserved. Duplicate rows each get a record. Other columns are ignored, and empty input gives an empty index.

    Task retries are safe: each archive is renamed to its content hash once complete, and only becomes visible
    through the index, which Spark commits last.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    base_path = files.qualify_path(spark, base_path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", bytes_or_empty("html").alias("payload")
    ).selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "payload",
        "sha1(payload) AS payload_digest",
        "bigint(length(payload)) AS payload_bytes",
    )
    duplicate_payloads = save_with_metrics(
        payloads.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = (
        payloads.join(
            duplicate_payloads.for_join(), ["payload_digest", "payload_bytes"], "left"
        )
        .withColumn("refers_to", F.nullif("response_id", "page_id"))
        .selectExpr(
            "page_id",
            "url",
            "IF(refers_to IS NULL, 'response', 'revisit') AS record_type",
            "refers_to",
            "payload_digest",
            "payload_bytes",
            "IF(refers_to IS NULL, payload, X'') AS payload",
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            yield _write_archive(
                itertools.chain([first_row], rows), base_path, warc_date, archive_bytes
            )

    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{base_path}/index"
    )
    return read_index(spark, base_path)


def read_index(spark: SparkSession, base_path: str) -> DataFrame:
    """Read each record's page id, URL, type, payload digest and size, with its ``archive``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{base_path}/index"
    )


def read_records(
    index_df: DataFrame,
    base_path: str,
    *,
    max_gap: int = 64 << 10,
    max_range: int = 4 << 20,
) -> DataFrame:
    """Read and parse one archive record for each row of ``index_df``.

    Records at most ``max_gap`` bytes apart are coalesced into a read of up to ``max_range`` bytes. A response whose
    payload does not match its digest raises an error. Revisit records have a null ``payload``; see ``read_pages``.
    URLs are returned as stored in the header, with whitespace, control and non-ASCII characters percent-encoded.
    """
    spark = index_df.sparkSession
    base_path = files.qualify_path(spark, base_path)
    locations = save_with_metrics(
        index_df.select("archive", "offset", "length"),
        bytes=F.expr("nvl(sum(length), 0)"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(locations.metrics["bytes"] / _READ_BYTES_PER_TASK),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(base_path)
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive, archive_rows in itertools.groupby(rows, itemgetter("archive")):
            byte_ranges = (
                (row["offset"], row["offset"] + row["length"]) for row in archive_rows
            )
            with filesystem.open_input_file(f"{path}/{archive}") as file:
                for range_group in coalesce_ranges(byte_ranges, max_gap, max_range):
                    read_offset = range_group[0][0]
                    data = file.read_at(range_group[-1][1] - read_offset, read_offset)
                    records = [
                        _parse_record(data[start - read_offset : end - read_offset])
                        for start, end in range_group
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    sorted_locations = locations.rows.repartitionByRange(
        num_partitions, "archive", "offset"
    ).sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(index_df: DataFrame, base_path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row of ``index_df``, reading each distinct payload only once."""
    response_locations = (
        read_index(index_df.sparkSession, base_path)
        .where("record_type = 'response'")
        .join(index_df.select("payload_digest"), "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(F.min(F.struct("archive", "offset", "length")).alias("place"))
    )
    payloads = read_records(response_locations.select("place.*"), base_path).selectExpr(
        "payload_digest", "string(payload) AS html"
    )
    return (
        index_df.select("page_id", "url", "payload_digest")
        .join(payloads, "payload_digest")
        .drop("payload_digest")
    )


def coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]], max_gap: int, max_range: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges so that nearby ranges can be fetched in a single read."""
    range_group: list[tuple[int, int]] = []
    for start, end in byte_ranges:
        if range_group and (
            start - range_group[-1][1] > max_gap or end - range_group[0][0] > max_range
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    if range_group:
        yield range_group


def _resolve_filesystem(base_path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = f"{base_path}/archives".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _write_archive(
    rows: Iterator[dict], base_path: str, warc_date: str, archive_bytes: int
) -> pa.RecordBatch:
    """Write rows to one archive until it reaches its size or record limit, and return their index entries."""
    filesystem, path = _resolve_filesystem(base_path)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    entries = []
    offset = 0
    content_hash = hashlib.sha1()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for row in itertools.islice(rows, _MAX_RECORDS_PER_ARCHIVE):
            gzip_member = zlib.compress(
                _format_record(row, row.pop("payload"), warc_date), 4, wbits=31
            )
            file.write(gzip_member)
            content_hash.update(gzip_member)
            entries.append(row | {"offset": offset, "length": len(gzip_member)})
            offset += len(gzip_member)
            if offset >= archive_bytes:
                break
    archive_name = f"{content_hash.hexdigest()}.warc.gz"
    filesystem.move(temp_path, f"{path}/{archive_name}")
    return pa.RecordBatch.from_pylist(
        [entry | {"archive": archive_name} for entry in entries], _INDEX_SCHEMA
    )


def _format_record(row: dict, payload: bytes, warc_date: str) -> bytes:
    digest = row["payload_digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + payload
    warc_headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": _format_record_id(row["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            _NULL_URL_PLACEHOLDER
            if row["url"] is None
            else quote(row["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if row["refers_to"] is not None:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(row["refers_to"], digest),
        }
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _parse_record(gzip_member: bytes) -> dict:
    warc_headers, body = _parse_headers(gzip.decompress(gzip_member))
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = base64.b32decode(
        warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": _parse_page_id(warc_headers["WARC-Record-ID"]),
        "url": (
            None
            if warc_headers["WARC-Target-URI"] == _NULL_URL_PLACEHOLDER
            else warc_headers["WARC-Target-URI"]
        ),
        "record_type": warc_headers["WARC-Type"],
        "refers_to": (
            None if is_response else _parse_page_id(warc_headers["WARC-Refers-To"])
        ),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _format_headers(start_line: str, headers: dict) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    page_id = record_id.split(":")[2]
    return int(page_id) if page_id else None
