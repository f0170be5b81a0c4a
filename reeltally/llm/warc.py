"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to its
bundle, frame and offset within that frame. Records share frames for better compression, and fetching one reads only
a single small frame. The index is written last and serves as the manifest of the archive's bundles.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    when,
    xxhash64,
)

from reeltally.llm import blobs
from reeltally.llm.batches import (
    Batches,
    RaggedArray,
    iter_rows,
    map_partitions,
    slices,
)
from reeltally.llm.corpus import text_or_empty
from reeltally.llm.heavy_hitters import with_group_summary
from reeltally.llm.seekable import SeekableReader, SeekableWriter
from reeltally.operators.joins import shuffle_partitions
from reeltally.workspace import materialize, scratch_scope

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CRLF, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
_RAW_RECORD_SCHEMA = "head string, http_head string, payload binary"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 28,
    date: datetime | None = None,
) -> None:
    """Write one record for each ``page_id, url, html`` row to a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response
    and the others as revisits of it. A null html becomes an empty payload and a null url becomes ``about:blank``;
    control characters in a url are removed and spaces escaped. Rows with a null id are skipped, and duplicate rows
    are each written with the same record id. A record longer than ``frame_bytes`` is never split. ``date`` is the
    capture time and defaults to now.
    """
    payload = text_or_empty("html").cast("binary")
    normalized_pages = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long").alias("page_id"),
        replace(regexp_replace("url", r"\p{Cntrl}", ""), lit(" "), lit("%20")).alias(
            "url"
        ),
        payload.alias("payload"),
        # The standard digest is SHA-1, which is open to crafted collisions; a second hash distinguishes them.
        struct(sha1(payload).alias("sha1"), xxhash64(payload).alias("check")).alias(
            "content"
        ),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Batches):
        frames = slices(batches, "record", frame_bytes)
        for first_frame in frames:
            bundle_name, stream = blobs.create(f"{archive_dir}/bundles", ".warc.zst")
            with stream:
                writer = SeekableWriter(stream)
                writer.write_frame(_build_warcinfo_record(bundle_name, timestamp))
                for frame in itertools.chain([first_frame], frames):
                    records = RaggedArray.unpack(frame["record"])
                    location = pa.repeat(bundle_name, len(frame)), np.full(
                        len(frame), writer.write_frame(records.values)
                    )
                    yield frame["record_id"], frame[
                        "page_id"
                    ], *location, records.bounds[:-1], records.lengths
                    if stream.tell() >= bundle_bytes:
                        break
                writer.write_seek_table()

    with scratch_scope():
        digests = materialize(
            normalized_pages.where(length("payload") >= min_revisit_bytes).select(
                "page_id", "content"
            )
        )
        with_canonical_id = with_group_summary(
            digests, "content", {"refers_to": F.max("page_id")}
        )
        revisits = materialize(
            with_canonical_id.where(col("page_id") != col("refers_to")).distinct()
        )
        records = normalized_pages.join(
            revisits, ["page_id", "content"], "left"
        ).select(
            _record_id("page_id").alias("record_id"),
            "page_id",
            _build_record(timestamp).alias("record"),
        )
        map_partitions(records, write_bundles, INDEX_SCHEMA).write.parquet(
            f"{archive_dir}/index"
        )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(
    spark: SparkSession, archive_dir: str, frames_per_read: int = 64
) -> DataFrame:
    """Read and parse every record in an archive. Bundles are split across tasks by frame range.

    Columns: ``record_id, page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest``. A revisit
    has a null ``payload`` and reports the size and SHA-1 of the original response, whose page id is ``refers_to``.
    """
    by_range = read_index(spark, archive_dir).groupBy(
        "bundle", floor(col("frame") / frames_per_read).alias("run")
    )
    frame_ranges = by_range.agg(
        F.min("frame").alias("first"), F.max("frame").alias("last")
    )

    def read_partition(batches: Batches):
        for frame_range in iter_rows(batches):
            with blobs.open_file(
                f"{archive_dir}/bundles", frame_range["bundle"]
            ) as file:
                reader = SeekableReader(file)
                for frame in range(frame_range["first"], frame_range["last"] + 1):
                    yield list(zip(*split_records(reader.read_frame(frame))))

    return _parse_records(
        map_partitions(
            frame_ranges.repartition(shuffle_partitions(spark)),
            read_partition,
            _RAW_RECORD_SCHEMA,
        )
    )


def fetch_records(index_entries: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for ``index_entries``, reading only their frames. The schema matches ``read_archive``."""

    def fetch_partition(batches: Batches):
        for bundle, bundle_entries in itertools.groupby(
            iter_rows(batches), lambda entry: entry["bundle"]
        ):
            with blobs.open_file(f"{archive_dir}/bundles", bundle) as file:
                reader = SeekableReader(file)
                for frame, frame_entries in itertools.groupby(
                    bundle_entries, lambda entry: entry["frame"]
                ):
                    content = reader.read_frame(frame)
                    records = [
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    ]
                    yield list(zip(*split_records(b"".join(records))))

    locations = index_entries.select("bundle", "frame", "offset", "length")
    by_frame = locations.repartition(
        shuffle_partitions(index_entries.sparkSession), "bundle", "frame"
    )
    return _parse_records(
        map_partitions(
            by_frame.sortWithinPartitions("bundle", "frame"),
            fetch_partition,
            _RAW_RECORD_SCHEMA,
        )
    )


def split_records(content: bytes) -> Iterator[tuple[str, str, bytes]]:
    """Yield each record's WARC header, HTTP header and payload. Splits by Content-Length, so any payload is safe."""
    start = 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(
            _CONTENT_LENGTH.search(content, start, header_end)[1]
        )
        if not content.startswith(b"WARC/", start) or not content.startswith(
            _BLANK_LINE, block_end
        ):
            raise ValueError(f"malformed WARC record at offset {start}")
        http_header, _, payload = content[block_start:block_end].partition(_BLANK_LINE)
        yield content[start:header_end].decode(), http_header.decode(), payload
        start = block_end + len(_BLANK_LINE)


def _record_id(id_col: str) -> Column:
    return concat(
        lit("<urn:page:"),
        col(id_col).cast("string"),
        lit(":"),
        col("content.sha1"),
        lit(">"),
    )


def _format_headers(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF)).cast("binary")


def _build_record(timestamp: str) -> Column:
    is_revisit = col("refers_to").isNotNull()
    http_header = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": timestamp,
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), col("content.sha1")),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _format_headers("WARC/1.1", fields), http_header, body, lit(_BLANK_LINE)
    )


def _build_warcinfo_record(bundle_name: str, timestamp: str) -> bytes:
    block = f"software: reeltally{_CRLF}format: WARC File Format 1.1{_CRLF}"
    header_lines = (
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {timestamp}",
        f"WARC-Filename: {bundle_name}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(block)}",
    )
    return (
        _CRLF.join(header_lines).encode() + _BLANK_LINE + block.encode() + _BLANK_LINE
    )


def _parse_records(raw_records: DataFrame) -> DataFrame:
    def extract_field(header_col: str, name: str, pattern: str = r"([^\r]*)") -> Column:
        return regexp_extract(header_col, rf"\r\n{name}: {pattern}", 1)

    def extract_page_id(name: str) -> Column:
        return extract_field("head", name, r"<urn:page:(-?\d+)").try_cast("long")

    is_response = col("record_type") == "response"
    payload = col("payload")
    declared_bytes = extract_field("http_head", "Content-Length").cast("long")
    declared_digest = extract_field("head", "WARC-Payload-Digest", r"sha1:(\w+)")
    return raw_records.withColumn(
        "record_type", extract_field("head", "WARC-Type")
    ).select(
        extract_field("head", "WARC-Record-ID").alias("record_id"),
        extract_page_id("WARC-Record-ID").alias("page_id"),
        extract_field("head", "WARC-Target-URI").alias("url"),
        "record_type",
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        when(is_response, payload).alias("payload"),
        when(is_response, length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )
