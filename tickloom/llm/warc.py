"""Write web pages to indexed WARC 1.1 archives, and read selected records back through the index.

Every record is a separate gzip member, so it can be read from its offset and length alone. Readers filter the index
and never scan an archive: the selected records are sorted, and nearby records are fetched in a single range read.

Writing the index also commits the write. Each task attempt generates unique archive names, so archives left by a
failed attempt are never referenced by an index.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.batches import split_batches
from tickloom.operators.lookup import MAX_BROADCAST_KEYS, join_salted
from tickloom.operators.tuning import task_count
from tickloom.session import working_copy
from tickloom.sources.files import SharedPath, parquet_writer

INDEX = "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)

ARCHIVE_BYTES = 2**30  # Archive size recommended by the WARC standard
EXTENT_BYTES = (
    2**22
)  # Records that start in the same extent of an archive are read by the same task
MAX_GAP_BYTES = (
    2**16
)  # Reading through a gap of this size is cheaper than issuing another request
ROWS_PER_BATCH = 256
GZIP_FORMAT, GZIP_LEVEL = 31, 3
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
NO_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new shared folder, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Rows tied for the largest id are all
    responses, and null ids sort lowest. Null html is written as an empty payload, and a null URL as ``about:blank``.
    Payloads are never truncated, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    aggs = F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias(
        "copies"
    )
    duplicates = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*aggs)
        .where("copies > 1")
    )
    base_uri = _archive_location(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(INDEX))
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        return _to_record_batches(
            _write_partition(captures, base_uri, date, archive_bytes), schema
        )

    with working_copy(duplicates, "repeated-payloads") as originals:
        num_originals, url_bytes = originals.agg(
            F.count("*"), F.sum(F.octet_length("original.url"))
        ).first()
        if (
            num_originals <= MAX_BROADCAST_KEYS
            and (url_bytes or 0) <= 100 * MAX_BROADCAST_KEYS
        ):
            df = df.join(F.broadcast(originals), "digest", "left")
        else:
            # Short payloads never match and can be very common, so spread their join keys to avoid skew.
            is_short = F.length("payload") < min_revisit_bytes
            join_key = F.when(
                is_short, F.hash("page_id", "url").cast("string")
            ).otherwise(F.col("digest"))
            df, originals = df.withColumn("key", join_key), originals.withColumnRenamed(
                "digest", "key"
            )
            df = join_salted(
                df, originals, "key", uses="copies", spread_by="page_id", how="left"
            )
        original = F.when(
            ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
        )
        index = df.select(
            "page_id", "url", "payload", "digest", original.alias("original")
        ).mapInArrow(write_batches, INDEX)
        parquet_writer(index).parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's page id, URL, payload digest, type, ``archive``, ``offset`` and ``length``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch and parse the record for each given index row. A corrupt record fails the job.

    Revisit records have the original page id in ``refers_to`` and the payload length and digest, but no ``payload``.
    """
    base_uri = _archive_location(index_df.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values(), strict=True)
        )
        return _to_record_batches(
            map(_parse_record, _fetch_records(locations, base_uri)), schema
        )

    # Index rows are tiny compared with their records, so AQE would coalesce them into too few partitions.
    num_partitions = task_count(index_df.sparkSession)
    extent = F.expr(f"offset div {EXTENT_BYTES}")
    locations_df = index_df.select("archive", "offset", "length").repartition(
        num_partitions, "archive", extent
    )
    return locations_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_batches, RECORDS
    )


def coalesce_reads(
    places: Iterable[tuple[str, int, int]],
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted (archive, offset, length) tuples into range reads, yielding (archive, [(start, end), ...])."""
    current_archive, ranges = None, []
    for archive, offset, length in places:
        if ranges and (
            archive != current_archive
            or offset > min(ranges[-1][1] + MAX_GAP_BYTES, ranges[0][0] + EXTENT_BYTES)
        ):
            yield current_archive, ranges
            ranges = []
        current_archive = archive
        ranges.append((offset, offset + length))
    if ranges:
        yield current_archive, ranges


def _write_partition(
    captures: Iterator[dict], base_uri: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    """Write a partition's pages, rolling over to a new archive at ``archive_bytes``, and yield their index rows."""
    fs, root = FileSystem.from_uri(base_uri)
    for first_page in captures:
        fs.create_dir(root)
        archive_id = uuid.uuid4()
        name = f"{archive_id.hex}.warc.gz"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{archive_id.urn}>",
            "WARC-Date": date,
        }
        warcinfo |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=2**20
        ) as stream:
            offset = stream.write(
                _compress_record(
                    warcinfo, b"software: tickloom\r\nformat: WARC File Format 1.1\r\n"
                )
            )
            for page in chain([first_page], captures):
                headers, block = _build_record(page, date)
                length = stream.write(_compress_record(headers, block))
                metadata = {
                    "record_type": headers["WARC-Type"],
                    "archive": name,
                    "offset": offset,
                    "length": length,
                }
                yield {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "payload_digest": page["digest"],
                    **metadata,
                }
                offset += length
                if offset >= archive_bytes:
                    break


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page. Page ids are stored in extension fields."""
    original = page["original"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or NO_URL, URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers %= len(page["payload"])
    if not original:
        return headers, http_headers + page["payload"]
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": quote(original["url"] or NO_URL, URI_PUNCTUATION),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return headers | revisit_headers, http_headers


def _record_id(page: dict, digest: str, date: str) -> str:
    record_key = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _compress_record(headers: dict, block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(raw_headers + block + b"\r\n\r\n", GZIP_LEVEL, GZIP_FORMAT)


def _fetch_records(
    places: Iterable[tuple[str, int, int]], base_uri: str
) -> Iterator[bytes]:
    fs, root = FileSystem.from_uri(base_uri)
    for name, ranges in coalesce_reads(places):
        read_start, read_end = ranges[0][0], ranges[-1][1]
        with fs.open_input_file(f"{root}/{name}") as archive:
            buffer = memoryview(archive.read_at(read_end - read_start, read_start))
        for start, end in ranges:
            yield zlib.decompress(
                buffer[start - read_start : end - read_start], GZIP_FORMAT
            )


def _parse_record(record: bytes) -> dict:
    headers, block = _split_headers(record)
    http_headers, payload = _split_headers(block[: int(headers["Content-Length"])])
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _archive_location(spark: SparkSession, folder: str) -> str:
    """Return the archive directory as a URI that Arrow file systems can open from any executor."""
    return quote((SharedPath(spark, folder) / "archives").qualified(), ":/@").replace(
        "s3a://", "s3://", 1
    )
