"""Round-trip tests for writing and reading WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import make_df, stored, with_conflicting_columns, words
from tickloom.llm import runs, warc

CAPTURED_AT = datetime(2024, 1, 31, tzinfo=UTC)
LONG, SHORT = "é" * 500, "é" * 499 + "e"  # 1,000 and 999 bytes
NESTED_RECORD = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def test_archived_pages_round_trip_all_payloads(spark, small_dataset):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in stored(small_dataset, "pages")
    }
    expected = [
        (n, len(data), hashlib.sha1(data).hexdigest(), "response", None)
        for n, data in payloads.items()
    ]
    assert sorted(runs.archived_pages(spark, small_dataset).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_edge_case_pages_and_revisits_round_trip(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_KEYS", broadcast_limit)
    bodies = [None, "", SHORT, SHORT, NESTED_RECORD, " ".join(words(300_000, 1))]
    responses = [
        (n, "http://a.test/ü \r\nWARC-Type: x", html) for n, html in enumerate(bodies)
    ]
    responses += [(900, None, LONG), (900, None, LONG), (None, "", "no id")]
    revisits = [(n, "http://b.test/", LONG) for n in (None, *range(100, 400))]
    path = str(tmp_path / "my archives")
    records_df = warc.read_records(
        warc.write_archives(pages(spark, responses + revisits), path, CAPTURED_AT), path
    )

    def make_row(page_id, html, refers_to):
        data = (html or "").encode()
        record_type, payload = ("revisit", None) if refers_to else ("response", data)
        return (
            page_id,
            record_type,
            refers_to,
            len(data),
            hashlib.sha1(data).hexdigest(),
            payload,
        )

    expected = [make_row(n, html, None) for n, _, html in responses] + [
        make_row(n, LONG, 900) for n, *_ in revisits
    ]
    assert Counter(map(tuple, records_df.drop("url").collect())) == Counter(expected)


def test_archives_are_valid_without_the_index(spark, tmp_path):
    rows = [
        (n, f"http://a.test/{n}", LONG if n < 3 else NESTED_RECORD) for n in range(40)
    ]
    warc.write_archives(
        pages(spark, rows), str(tmp_path), CAPTURED_AT, archive_bytes=2000
    )
    archives = list(tmp_path.glob("archives/*.warc.gz"))
    headers = []
    for archive in archives:
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert raw_header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            end = int(headers[-1]["Content-Length"]) + 4
            assert remaining[end - 4 : end] == b"\r\n\r\n"
            remaining = remaining[end:]
    assert len(archives) > 3
    assert Counter(h["WARC-Type"] for h in headers) == {
        "warcinfo": len(archives),
        "response": 38,
        "revisit": 2,
    }
    headers_by_id = {h["WARC-Record-ID"]: h for h in headers}
    assert [
        headers_by_id[h["WARC-Refers-To"]]["Page-ID"]
        for h in headers
        if "WARC-Refers-To" in h
    ] == ["2", "2"]


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    index = warc.write_archives(
        pages(spark, [(n, None, f"page {n}") for n in range(30)]),
        str(tmp_path),
        CAPTURED_AT,
    )
    # Deliberately corrupt one record.
    corrupt_entry = index.filter("page_id = 7").first()
    with (tmp_path / "archives" / corrupt_entry.archive).open("r+b") as archive:
        archive.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        archive.write(b"????")
    selected_rows = warc.read_records(
        index.filter("page_id % 2 = 0"), str(tmp_path)
    ).collect()
    assert {row.page_id: row.payload for row in selected_rows} == {
        n: b"page %d" % n for n in range(0, 30, 2)
    }
    with pytest.raises(PythonException, match="zlib"):
        warc.read_records(index, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_into_reads_of_bounded_size():
    far_offset = warc.MAX_GAP_BYTES + 100
    reads = warc.coalesce_reads(
        [
            ("a", 0, 10),
            ("a", 10, 5),
            ("a", 50, 5),
            ("a", far_offset, 5),
            ("b", far_offset + 5, 5),
        ]
    )
    assert [(archive, len(ranges)) for archive, ranges in reads] == [
        ("a", 3),
        ("a", 1),
        ("b", 1),
    ]
    assert (
        len(
            list(
                warc.coalesce_reads(
                    ("a", n, 4096) for n in range(0, 3 * warc.EXTENT_BYTES, 4096)
                )
            )
        )
        == 3
    )


def test_handles_empty_input(spark, tmp_path):
    assert warc.read_records(
        warc.write_archives(pages(spark, []), str(tmp_path), CAPTURED_AT), str(tmp_path)
    ).isEmpty()
