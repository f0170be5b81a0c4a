import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from reeltally.llm.seekable import SeekableReader, SeekableWriter
from reeltally.llm.warc import (
    fetch_records,
    read_archive,
    read_index,
    split_records,
    write_archive,
)
from tests.llm.corpora import random_text, with_clashing_columns
from tests.support import collect_sorted_rows, table

SCHEMA = "page_id long, url string, html string"
# The URLs are synthetic. Pages 7 and 8 deliberately mimic WARC headers and record delimiters.
PAGES = [
    (1, "http://a.invalid/é", "é" * 500),
    (2, None, "é" * 500),
    (2, None, "é" * 500),
    (-3, "", "é" * 500),
    (4, "http://a.invalid/", "x" * 999),
    (5, "http://a.invalid/", "x" * 999),
    (6, "http://a.invalid/", None),
    (7, "http://a.invalid/a b\r\nWARC-Type: revisit", ""),
    (8, "http://a.invalid/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1"),
    (9, "http://a.invalid/", "long " * 600_000),
    *[
        (n, f"http://b.invalid/{n}", random_text(random.Random(n % 2 * n), 200))
        for n in range(100, 200)
    ],
]
REVISITS = {1: 2, -3: 2} | dict.fromkeys(range(100, 198, 2), 198)


@pytest.fixture(scope="module")
def archive(large_spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    pages = with_clashing_columns(
        table(large_spark, SCHEMA, [*PAGES, (None, "", "no id")])
    )
    write_archive(
        pages,
        archive_dir,
        frame_bytes=8000,
        bundle_bytes=6000,
        date=datetime(2024, 1, 2, tzinfo=UTC),
    )
    return archive_dir


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, archive):
    # Simulate an orphan file left by a failed task and not referenced by the index.
    Path(archive, "bundles", "orphan.warc.zst").write_bytes(b"cut off")
    result_df = read_archive(spark, archive, frames_per_read=2)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record = (
            ("revisit", REVISITS[page_id], None)
            if page_id in REVISITS
            else ("response", None, payload)
        )
        expected.append(
            (page_id, *record, len(payload), hashlib.sha1(payload).hexdigest())
        )
    assert collect_sorted_rows(
        result_df.drop("record_id", "url")
    ) == collect_sorted_rows(expected)
    urls = dict(result_df.select("page_id", "url").collect())
    assert [urls[n] for n in (1, 2, 7)] == [
        PAGES[0][1],
        "about:blank",
        "http://a.invalid/a%20bWARC-Type:%20revisit",
    ]


def test_bundles_are_valid_zstandard_and_index_locates_records_within_frames(
    spark, archive
):
    index = read_index(spark, archive).collect()
    assert (
        len(index)
        > len({row[2:4] for row in index})
        > len({row.bundle for row in index})
        > 3
    )
    for row in index:
        frame = SeekableReader(pa.OSFile(f"{archive}/bundles/{row.bundle}")).read_frame(
            row.frame
        )
        ((header, _, _),) = split_records(frame[row.offset : row.offset + row.length])
        assert (
            f"WARC-Record-ID: {row.record_id}\r\nWARC-Date: 2024-01-02T00:00:00Z"
            in header
        )
    with zstandard.open(f"{archive}/bundles/{index[0].bundle}") as stream:
        headers = [header for header, _, _ in split_records(stream.read())]
    assert "warcinfo" in headers[0] and len(headers) == 1 + sum(
        row.bundle == index[0].bundle for row in index
    )


def test_fetches_individual_records_via_index(spark, archive):
    predicate = "page_id IN (1, 8, 151, 153)"
    fetched = collect_sorted_rows(
        fetch_records(read_index(spark, archive).where(predicate), archive)
    )
    assert len(fetched) == 4 and fetched == collect_sorted_rows(
        read_archive(spark, archive).where(predicate)
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream)
    assert [
        writer.write_frame(content) for content in (b"first frame", b"second frame")
    ] == [0, 1]
    writer.write_seek_table()
    # Deliberately corrupt the first frame.
    corrupted = stream.getvalue().to_pybytes().replace(b"first", b"burst")
    assert SeekableReader(pa.BufferReader(corrupted)).read_frame(1) == b"second frame"
    with pytest.raises(zstandard.ZstdError):
        SeekableReader(pa.BufferReader(corrupted)).read_frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(corrupted[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, SCHEMA, []), tmp_path.as_uri())
    assert read_archive(spark, tmp_path.as_uri()).isEmpty()
