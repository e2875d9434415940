"""Write pages to WARC archives and read archives back, reassembling segmented records.

Responses are stored with chunked transfer encoding, and those longer than one segment continue in
``continuation`` records. Segments can be in any file, so the reader groups them by origin id, sorts them
by segment number and validates the total length before decoding the chunks. Unsegmented records
are not shuffled.

A null page becomes an empty payload, a long page spans multiple segments, and a null URL or id omits the header.
Among duplicate payloads, the lowest ``page_id`` is stored as the response; duplicate rows produce duplicate
records. An empty table produces archives with no records, and extra columns are ignored. Corruption is
reported in the ``problem`` column.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    make_valid_utf8,
    sha2,
    when,
)

from widthwise.llm.columns import (
    SLICE_BYTES,
    apply_arrow_udf,
    map_arrow_slices,
    sanitize_text,
)
from widthwise.llm.tables import read_table
from widthwise.operators.lookup import LookupTable, join_lookup
from widthwise.sources import storage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")

# Maps each column of a parsed record to its source header.
_WARC_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "segment_origin": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys([*_WARC_HEADERS, "problem"], pa.string()), "block": pa.binary()}
)
_METADATA_COLUMNS = [
    name for name in _WARC_HEADERS if not name.startswith(("segment", "total"))
]


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings. ``records_per_file * segment_bytes`` bounds each file, which is read as a single value."""

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    chunk_bytes: int = 4096
    segment_bytes: int = 16 * 1024
    records_per_file: int = 10_000


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, segment_number: int = 1
) -> str:
    """Build a deterministic record id that only exact duplicate rows share."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{segment_number}/{url!a}')}>"


def _encode_target_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting the trailing zero byte."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    member = zlib.compress(record, 1, wbits=31)
    # A gzip member ends with its uncompressed size, whose high byte is 0 below 16 MiB. For larger records,
    # append an empty member so that the last byte is still 0.
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _build_page_gzip_members(
    payload: bytes,
    page_id: int | None,
    url: str | None,
    digest: str,
    original: dict | None,
    settings: ArchiveSettings,
) -> Iterator[bytes]:
    record_id = _make_record_id(page_id, url, digest)
    common_headers = {
        "WARC-Date": settings.date,
        "WARC-Target-URI": _encode_target_uri(url),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": page_id,
    }
    headers |= {
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original and original["page_id"] != page_id:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        }
        yield _build_gzip_member(headers | revisit_headers, _HTTP_RESPONSE_HEADER)
        return
    chunks = [
        payload[offset : offset + settings.chunk_bytes]
        for offset in range(0, len(payload), settings.chunk_bytes)
    ]
    block = _HTTP_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    segment_offsets = range(0, len(block), settings.segment_bytes)
    for segment_number, offset in enumerate(segment_offsets, 1):
        if segment_number > 1:
            continuation_id = _make_record_id(page_id, url, digest, segment_number)
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": continuation_id,
                **common_headers,
            }
            headers["WARC-Segment-Origin-ID"] = record_id
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(segment_offsets) else None
            )
        headers["WARC-Segment-Number"] = (
            segment_number if len(segment_offsets) > 1 else None
        )
        yield _build_gzip_member(
            headers, block[offset : offset + settings.segment_bytes]
        )


def _serialize_pages(
    *columns: pa.Array, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    pages = zip(*(column.to_pylist() for column in columns))
    yield pa.record_batch(
        {
            "member": [
                member
                for page in pages
                for member in _build_page_gzip_members(*page, settings)
            ]
        }
    )


def write_warc(
    pages: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files to ``output_dir``, which must not exist.

    The files keep Spark's ``part-*.txt`` names. Renaming would copy each file on an object store,
    and readers detect gzip from its magic bytes.
    """
    payloads = pages.select(
        sanitize_text("html").cast("binary").alias("payload"),
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
    ).withColumn("digest", sha2("payload", 256))
    by_digest = payloads.where(
        F.length("payload") >= settings.min_revisit_bytes
    ).groupBy("digest")
    original_expr = expr(
        "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
    )
    originals = (
        by_digest.agg(original_expr, count("*").alias("n")).where("n > 1").drop("n")
    )
    with_originals = LookupTable(originals, ["digest"]).join_sparse(
        payloads, ["page_id"], "left"
    )
    serializer_input = with_originals.select(
        "payload", "page_id", "url", "digest", "original"
    )
    members = map_arrow_slices(
        serializer_input, partial(_serialize_pages, settings=settings), "member binary"
    )
    # The text writer writes bytes unchanged and uses Spark's normal commit protocol. It requires a
    # separator after each row, so the gzip member's omitted trailing zero byte serves as the separator.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", settings.records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )


def _iter_records(path: str, content: bytes) -> Iterator[dict]:
    """Yield the records of a plain or gzipped WARC file. On corruption, yield an error row and stop."""
    stream = io.BytesIO(content)
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
        if content[:2] == b"\x1f\x8b"
        else stream
    )
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("no record begins where one should")
            headers, name = {}, ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    headers[name] += " " + line.strip(" \t")
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip(" \t")
            length = int(headers["content-length"])
            if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
                raise EOFError("a block is shorter than its declared length")
            yield {
                column: headers.get(header) for column, header in _WARC_HEADERS.items()
            } | {"block": block}
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        yield {"problem": f"damaged archive {path}: {error!r}"}


def _parse_warc_batches(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns):
            for record in _iter_records(path.as_py(), content.as_py()):
                if (record.get("segment_number") is not None) == segments:
                    rows.append(record)
                    buffered_bytes += len(record.get("block", b"")) + 512
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one record per origin id, repeated for each duplicate of its first segment.

    Segments are deduplicated before the shuffle, so a group holds one record however often it was archived.
    """
    numbered_segments = segments.withColumn(
        "number", col("segment_number").try_cast("long")
    )
    by_origin = numbered_segments.groupBy(
        coalesce("segment_origin", "record_id").alias("origin")
    ).agg(
        expr("sort_array(collect_set(struct(number, block))) AS parts"),
        expr(
            f"min(struct({', '.join(_METADATA_COLUMNS)})) FILTER (WHERE number = 1) AS head"
        ),
        expr("count_if(number = 1) AS copies"),
        expr("max(try_cast(total_length AS long)) AS total_length"),
    )
    reassembled = by_origin.selectExpr(
        "origin",
        "head",
        "copies",
        "total_length",
        "parts.number = sequence(1L, size(parts)) AS in_sequence",
        "binary(array_join(CAST(parts.block AS array<string>), '')) AS block",
    )
    problem_sql = """CASE WHEN NOT in_sequence OR total_length IS NULL THEN 'missing or conflicting segments'
        WHEN length(block) != total_length THEN 'wrong total length' END"""
    explode_duplicates = expr("explode_outer(array_repeat(true, int(copies)))")
    validated = reassembled.select(
        "origin",
        expr(problem_sql).alias("problem"),
        "block",
        "head.*",
        explode_duplicates,
    )
    return validated.withColumn("record_id", col("origin")).select(
        *_METADATA_COLUMNS, "problem", "block"
    )


def decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, dropping chunk extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        if not (line_end := _LINE_END_PATTERN.match(body, size_line.end() + size)):
            break
        offset = line_end.end()
    return None


def _extract_payload(block: bytes | None, is_http: bool) -> bytes | None:
    if block is None or not is_http:
        return block
    headers, _, body = block.partition(b"\r\n\r\n")
    return (
        decode_chunked_body(body) if _CHUNKED_HEADER_PATTERN.search(headers) else body
    )


def _extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_extract_payload, blocks.to_pylist(), is_http.to_pylist())),
        pa.binary(),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``*.warc``, ``*.warc.gz`` and ``part-*`` files into one row per logical record, with its ``payload``.

    The payload is null for revisit records and for records with a ``problem``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{*.warc,*.warc.gz,part-*}")
        .load(path)
    )
    schema = ", ".join(
        f"{name} {'binary' if name == 'block' else 'string'}"
        for name in _RECORD_SCHEMA.names
    )
    # Scanning the files twice is cheaper than persisting or shuffling all the unsegmented records.
    unsegmented, segments = (
        files.select("path", "content").mapInArrow(
            partial(_parse_warc_batches, segments=is_segmented), schema
        )
        for is_segmented in (False, True)
    )
    records = unsegmented.select(*_METADATA_COLUMNS, "problem", "block").unionByName(
        reassemble_segments(segments)
    )
    has_payload = expr("problem IS NULL AND record_type IS DISTINCT FROM 'revisit'")
    is_http = expr("startswith(lower(content_type), 'application/http')")
    decoded = records.withColumn(
        "payload",
        apply_arrow_udf(
            _extract_payloads, "binary", when(has_payload, col("block")), is_http
        ),
    )
    framing_error = when(
        has_payload & col("payload").isNull(), "broken chunked framing"
    )
    return decoded.drop("block").withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "problem": coalesce("problem", framing_error),
        }
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return each record's payload length and SHA-256 digest, resolving revisits to the response they reference."""
    payload_stats = storage.materialize(
        records.selectExpr(
            "record_id",
            "record_type",
            "page_id",
            "refers_to_record",
            "declared_digest",
            "problem",
            "bigint(length(payload)) AS bytes",
            "sha2(payload, 256) AS digest",
        )
    )
    referenced_ids = (
        payload_stats.select(col("refers_to_record").alias("record_id"))
        .dropna()
        .distinct()
    )
    responses = payload_stats.join(referenced_ids, "record_id", "semi").groupBy(
        col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(expr("min(struct(page_id, bytes, digest)) AS response"))
    resolved = join_lookup(
        payload_stats, responses, ["refers_to_record"], ["record_id"], "left"
    )
    return resolved.selectExpr(
        "page_id",
        "coalesce(bytes, response.bytes) AS payload_bytes",
        "coalesce(digest, response.digest) AS payload_digest",
        "record_type",
        "response.page_id AS refers_to",
        """coalesce(problem, CASE
            WHEN record_type = 'revisit' AND response.digest IS NULL THEN 'no response to revisit'
            WHEN declared_digest RLIKE '^sha256:[0-9a-f]{64}$'
                AND substring(declared_digest, 8) != coalesce(digest, response.digest) THEN 'wrong digest'
            END) AS problem""",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the payload index."""
    output_dir = output or storage.new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return build_payload_index(read_warc(spark, output_dir))
