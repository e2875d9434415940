"""Read and write a corpus as Huffman-coded token ids in document order.

Texts are tokenized once, and the token frequencies define a single canonical, length-limited code. Documents
are then range-partitioned and sorted by ``doc_id`` into *parts*, one per task. ``_code.json`` stores the code
lengths and each part's range and size; it is written last and serves as the commit marker. Each part is written
as *segments* of whole documents. A file is a sequence of segments with the following little-endian layout:

    magic ``HTOK``, CRC-32 of the body, body size (u32, u64)
    part number, token offset within the part, document count (u32, u64, u32)
    document ids (i64 each), then token counts (u32 each), then null id flags (u8 each)
    checkpoints: the starting bit offset of each token block (u64 each)
    the encoded bitstream, first bit first; then a line feed

Each block can be decoded independently from its checkpoint, so decoding is vectorized across a segment's blocks.
Range reads open only the files of the relevant parts and decode only the relevant blocks. Spark's own writer
commits the files, so failed tasks leave none behind. Files keep Spark's names, which include the part number.

A null or empty text is encoded as just the end token, and long texts are not truncated. Null ids sort first. Rows
sharing a ``doc_id`` are all written, ordered by a hash of their token ids. Empty input produces a directory with no
documents, and other columns are ignored. A corrupt, truncated or missing file raises an error when its part is read.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from widthwise.llm.columns import map_arrow_partitions, sanitize_text
from widthwise.llm.huffman import HuffmanCode, code_lengths
from widthwise.llm.tables import read_table
from widthwise.llm.token_ids import Vocabulary, get_id_dtype, token_ids
from widthwise.llm.totals import summed
from widthwise.llm.words import cut, utf8
from widthwise.sources import storage

CODEC_METADATA_FILE = "_code.json"
_MAGIC = b"HTOK"
_FRAME, _HEAD = "<4sIQ", "<IQI"
_FRAME_BYTES = struct.calcsize(_FRAME)
_HEAD_BYTES = struct.calcsize(_HEAD)
_PACKED_SCHEMA = pa.schema({"segment": pa.binary(), "extent": pa.string()})


@dataclass(frozen=True)
class TokenFormat:
    """Format settings. A segment holds about a million tokens or one longer document. Files are read as one value."""

    end_id: int = 2
    max_code_bits: int = 18
    block_ids: int = 256
    ids_per_part: int = 12_000_000
    segments_per_file: int = 32


def _count_ids(values: pa.Array, kind: np.dtype, n_ids: int) -> np.ndarray:
    return np.bincount(np.frombuffer(utf8(values)[0], kind), minlength=n_ids)


def _encode_partition(
    slices: Iterator[list[pa.Array]], code: HuffmanCode, kind: np.dtype, block: int
) -> Iterator[pa.RecordBatch]:
    """Yield a part's segments, then its ``extent``: part number, first and last ``doc_id``, byte and token counts."""
    part = TaskContext.get().partitionId()
    token_offset = 0
    n_bytes = 0
    doc_id_range = []
    for values, doc_ids in slices:
        data, offsets = utf8(values)
        bits, checkpoints = code.pack(np.frombuffer(data, kind), block)
        index_arrays = (
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            (np.diff(offsets) // kind.itemsize).astype("<u4"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            checkpoints.astype("<u8"),
        )
        body = b"".join(
            [
                struct.pack(_HEAD, part, token_offset, len(values)),
                *(array.tobytes() for array in index_arrays),
                bits,
            ]
        )
        segment = struct.pack(_FRAME, _MAGIC, zlib.crc32(body), len(body)) + body
        yield pa.record_batch([[segment], [None]], _PACKED_SCHEMA)
        token_offset = token_offset + len(data) // kind.itemsize
        n_bytes = n_bytes + len(segment) + 1
        if len(non_null_ids := doc_ids.drop_null()):
            doc_id_range = [
                doc_id_range[0] if doc_id_range else non_null_ids[0].as_py(),
                non_null_ids[-1].as_py(),
            ]
    if token_offset:
        yield pa.record_batch(
            [
                [None],
                [
                    json.dumps(
                        [part, *(doc_id_range or [None, None]), n_bytes, token_offset]
                    )
                ],
            ],
            _PACKED_SCHEMA,
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    settings: TokenFormat = TokenFormat(),
) -> dict:
    """Write ``doc_id`` and the token ids of ``text`` to ``output_dir``, which must not already exist.

    Returns the metadata in ``_code.json``: ``block_ids``, ``code_lengths``, the total ``ids`` and ``bits``, and
    ``parts``, which lists each part's number, first and last ``doc_id``, byte count and token count.
    """
    spark = docs.sparkSession
    n_ids = max(vocabulary.size, settings.end_id + 1)
    dtype = get_id_dtype(n_ids)
    ids = token_ids(spark, sanitize_text(), vocabulary, settings.end_id, dtype)
    rows = docs.select(col("doc_id").cast("long"), ids.alias("ids"))
    with storage.releasing_steps(spark):
        # A materialized row id lets duplicate rows be distributed across partitions.
        rows = rows.withColumns(
            {"digest": xxhash64("ids"), "row": monotonically_increasing_id()}
        )
        rows.write.parquet(
            staging_path := storage.new_step_path(spark), compression="zstd"
        )
        staged = spark.read.schema(rows.schema).parquet(staging_path)
        counts = summed(
            staged.select("ids"),
            partial(_count_ids, kind=dtype, n_ids=n_ids),
            np.zeros(n_ids, np.int64),
        )
        code = HuffmanCode(code_lengths(counts, settings.max_code_bits))

        sort_keys = ["doc_id", "digest", "row"]
        n_parts = max(
            int(counts.sum()) // settings.ids_per_part + 1,
            spark.sparkContext.defaultParallelism,
        )
        partitioned = (
            staged.repartitionByRange(n_parts, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("ids", "doc_id")
        )
        encode = partial(
            _encode_partition, code=code, kind=dtype, block=settings.block_ids
        )
        encoded = map_arrow_partitions(
            partitioned, encode, "segment binary, extent string"
        )
        encoded, get_extents = storage.observe_distinct_values(encoded, "extent")
        # The text writer copies bytes unchanged and appends a line feed to each segment.
        writer = (
            encoded.where("segment IS NOT NULL")
            .select(col("segment").cast("string"))
            .write
        )
        writer.option("maxRecordsPerFile", settings.segments_per_file).text(
            output_dir, compression="none", lineSep="\n"
        )
    metadata = {
        "block_ids": settings.block_ids,
        "ids": int(counts.sum()),
        "bits": int(counts @ code.lengths),
        "parts": sorted(map(json.loads, get_extents())),
        "code_lengths": code.lengths.tolist(),
    }
    storage.create_text_atomically(
        spark,
        f"{output_dir}/{CODEC_METADATA_FILE}",
        json.dumps(metadata, separators=(",", ":")),
    )
    return metadata


def _iter_segments(path: str, content: memoryview) -> Iterator[memoryview]:
    offset = 0
    while offset < len(content):
        frame = bytes(content[offset : offset + _FRAME_BYTES]).ljust(
            _FRAME_BYTES, b"\xff"
        )
        magic, checksum, size = struct.unpack(_FRAME, frame)
        body = content[offset + _FRAME_BYTES :][:size]
        if magic != _MAGIC or len(body) < size or zlib.crc32(body) != checksum:
            raise ValueError(f"{path} is damaged in the segment at byte {offset}")
        yield body
        offset += _FRAME_BYTES + size + 1


def _decode_segment(
    body: memoryview,
    code: HuffmanCode,
    block: int,
    part_offsets: np.ndarray,
    between: tuple[int, int] | None,
) -> Iterator[pa.RecordBatch]:
    part, token_offset, n_docs = struct.unpack_from(_HEAD, body)
    reader = pa.BufferReader(body[_HEAD_BYTES:])

    def read_array(kind: str, count: int) -> np.ndarray:
        return np.frombuffer(reader.read(np.dtype(kind).itemsize * count), kind)

    doc_ids = read_array("<i8", n_docs)
    lengths = read_array("<u4", n_docs).astype(np.int64)
    doc_ids = pa.array(doc_ids, mask=read_array("?", n_docs))
    doc_offsets = np.append(0, np.cumsum(lengths))
    checkpoints = read_array("<u8", -(-doc_offsets[-1] // block))
    selected_indices = np.arange(n_docs)
    if between:
        in_range = pc.and_(
            pc.greater_equal(doc_ids, between[0]), pc.less_equal(doc_ids, between[1])
        )
        selected_indices = selected_indices[
            in_range.fill_null(False).to_numpy(zero_copy_only=False)
        ]
    if len(selected_indices):
        doc_offsets = doc_offsets[selected_indices[0] : selected_indices[-1] + 2]
        first_block = doc_offsets[0] // block
        ids = code.unpack(
            reader.read(),
            checkpoints[first_block : -(-doc_offsets[-1] // block)],
            block,
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(selected_indices),
                "part": np.full(len(selected_indices), part),
                "start": part_offsets[part] + token_offset + doc_offsets[:-1],
                "n_tokens": lengths[selected_indices],
                "ids": cut(
                    ids.astype("<u4", copy=False),
                    4 * (doc_offsets - first_block * block),
                ).cast(pa.binary()),
            }
        )


def _decode_files(
    slices: Iterator[list[pa.Array]], shared: Broadcast, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for contents, paths in slices:
        for content, path in zip(contents, paths.to_pylist()):
            for body in _iter_segments(path, memoryview(content.as_buffer())):
                yield from _decode_segment(body, *shared.value, between)


def _compute_part_offsets(parts: list[list]) -> np.ndarray:
    sizes = np.zeros(parts[-1][0] + 1 if parts else 0, np.int64)
    for part, *_, n_ids in parts:
        sizes[part] = n_ids
    return np.cumsum(sizes) - sizes


def _part_number_column() -> Column:
    return expr("try_cast(split_part(_metadata.file_name, '-', 2) AS INT)")


def _scan_part_files(
    spark: SparkSession,
    input_dir: str,
    parts: list[list],
    between: tuple[int, int] | None,
) -> DataFrame:
    """Scan the part files, pruned by ``between`` if given. Pruning and size validation use only the file listing."""
    files = spark.read.format("binaryFile").load(input_dir)
    if between:
        parts = [
            part
            for part in parts
            if part[1] is not None and part[1] <= between[1] and between[0] <= part[2]
        ]
        files = files.where(
            _part_number_column().between(parts[0][0], parts[-1][0])
            if parts
            else lit(False)
        )
    actual_sizes = dict(
        files.select(_part_number_column().alias("part"), "length")
        .groupBy("part")
        .sum("length")
        .collect()
    )
    for part, _, _, expected_size, _ in parts:
        if actual_sizes.get(part) != expected_size:
            raise ValueError(
                f"{input_dir} is damaged: part {part} has {actual_sizes.get(part, 0)} bytes instead of {expected_size}"
            )
    return files


def read_token_files(
    spark: SparkSession, input_dir: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``part``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``between`` is given, only documents in that
    inclusive ``doc_id`` range are read.
    """
    if not storage.exists(spark, f"{input_dir}/{CODEC_METADATA_FILE}"):
        raise FileNotFoundError(f"{input_dir} is missing or unfinished")
    metadata = json.loads(
        storage.read_text(spark, f"{input_dir}/{CODEC_METADATA_FILE}")
    )
    code = HuffmanCode(np.array(metadata["code_lengths"], np.uint8))
    parts = metadata["parts"]
    # The broadcast is small: one byte per vocabulary entry and one long per write task.
    shared = spark.sparkContext.broadcast(
        (code, metadata["block_ids"], _compute_part_offsets(parts))
    )
    files = _scan_part_files(spark, input_dir, parts, between)
    decode = partial(_decode_files, shared=shared, between=between)
    schema = "doc_id long, part long, start long, n_tokens long, ids binary"
    return map_arrow_partitions(files.select("content", "path"), decode, schema)


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, token count and CRC-32."""
    output_dir = output or storage.new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, Vocabulary.load()
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
