import gzip
import hashlib
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    prose,
    with_conflicting_columns,
)
from widthwise.llm import warc
from widthwise.llm.tables import SCHEMAS

SMALL_ARCHIVE_SETTINGS = warc.ArchiveSettings(
    chunk_bytes=37, segment_bytes=1000, records_per_file=40
)
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def record(block: bytes, **headers) -> bytes:
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header = f"WARC/1.0\r\n{header_lines}Content-Type: application/http\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_when_segments_span_files(
    spark, tmp_path, as_if_large
):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" * 40
    htmls = [
        *EDGE_CASE_TEXTS,
        warc_like_text,
        "é" * 50,
        "é" * 50,
        "a" * 99,
        "a" * 99,
        *[prose(1, 500)] * 4,
    ]
    rows = [
        (
            page_id,
            [None, f"http://a.example/{page_id}\r\nWARC-Type: no"][page_id % 2],
            text,
        )
        for page_id, text in enumerate(htmls)
    ]
    output_dir = tmp_path / "archives"
    warc.write_warc(
        with_conflicting_columns(spark.createDataFrame(rows[::-1], SCHEMAS["pages"])),
        str(output_dir),
        SMALL_ARCHIVE_SETTINGS,
    )

    file_contents = [
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("part-*")
    ]
    assert any(
        re.match(rb"WARC/1.1\r\nWARC-Type: continuation\r\n", content)
        for content in file_contents
    )
    expected = []
    for page_id, text in enumerate(htmls):
        payload = (text or "").encode()
        original_id = htmls.index(text)
        type_and_ref = (
            ("revisit", original_id)
            if original_id < page_id and len(payload) >= 100
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                None,
            )
        )
    assert (
        list(
            map(
                tuple,
                collect_sorted(
                    warc.build_payload_index(warc.read_warc(spark, str(output_dir))),
                    "page_id",
                ),
            )
        )
        == expected
    )


def test_duplicate_rows_and_null_ids_each_get_a_record(spark, tmp_path):
    rows = [(page_id, None, prose(1, 400)) for page_id in (1, 1, 2, 2, None)]
    warc.write_warc(
        spark.createDataFrame(rows, SCHEMAS["pages"]),
        str(tmp_path / "out"),
        SMALL_ARCHIVE_SETTINGS,
    )
    index_rows = collect_sorted(
        warc.build_payload_index(warc.read_warc(spark, str(tmp_path / "out"))),
        "page_id",
    )
    assert [(row.page_id, row.refers_to, row.problem) for row in index_rows] == [
        (page_id, original_id, None)
        for page_id, original_id in [(1, None), (1, None), (2, 1), (2, 1), (None, 1)]
    ]


def test_duplicates_of_a_segmented_record_preserve_their_urls(spark, tmp_path):
    urls = ["http://a.example/"] * 300 + ["http://b.example/", None]
    rows = [
        *((1, url, prose(1, 400)) for url in urls),
        (2, "http://c.example/", prose(1, 400)),
    ]
    warc.write_warc(
        spark.createDataFrame(rows, SCHEMAS["pages"]),
        str(tmp_path / "out"),
        SMALL_ARCHIVE_SETTINGS,
    )
    *responses, revisit = collect_sorted(
        warc.read_warc(spark, str(tmp_path / "out")), "page_id"
    )
    assert Counter(row.url for row in responses) == Counter(urls)
    assert {bytes(row.payload) for row in responses} == {prose(1, 400).encode()}
    assert len({row.record_id for row in responses}) == 3
    assert revisit.refers_to_record in {row.record_id for row in responses}


def test_corrupt_records_are_reported(spark, tmp_path):
    # These archives are intentionally corrupted.
    block = (
        CHUNKED_HTTP_HEADER + b"3;note=x\r\nabc\r\n2\r\nde\r\n0\r\nTrailer: 1\r\n\r\n"
    )

    def build_segmented_record(
        record_id: str, segment_numbers: list[int], total_length: int
    ) -> bytes:
        segments = {
            1: record(
                block[:20], Type="response", Record_ID=record_id, Segment_Number=1
            ),
            2: record(block[20:55], Segment_Origin_ID=record_id, Segment_Number=2),
            3: record(
                block[55:],
                Segment_Origin_ID=record_id,
                Segment_Number=3,
                Segment_Total_Length=total_length,
            ),
        }
        return b"".join(segments[number] for number in segment_numbers)

    cases = {
        "shuffled": [3, 2, 1, 2],
        "gap": [1, 3],
        "headless": [2, 3],
        "endless": [1, 2],
    }
    content = b"".join(
        build_segmented_record(record_id, segment_numbers, len(block))
        for record_id, segment_numbers in cases.items()
    )
    content += build_segmented_record("short", [1, 2, 3], 5) + record(
        CHUNKED_HTTP_HEADER + b"9\r\nabc", Type="response", Record_ID="unframed"
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record(block, Record_ID="cut"))[:-30]
    )
    results_by_id = {
        row.record_id: row.problem or row.payload
        for row in warc.read_warc(spark, str(tmp_path)).collect()
    }
    assert "b.warc.gz" in results_by_id.pop(None)
    assert results_by_id == {
        "shuffled": b"abcde",
        **dict.fromkeys(
            ["gap", "headless", "endless"], "missing or conflicting segments"
        ),
        "short": "wrong total length",
        "unframed": "broken chunked framing",
    }


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    empty_df = spark.createDataFrame([], SCHEMAS["pages"])
    output_dir = str(tmp_path / "out")
    warc.write_warc(empty_df, output_dir)
    assert warc.build_payload_index(warc.read_warc(spark, output_dir)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_warc(empty_df, output_dir)
