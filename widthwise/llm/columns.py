"""Helpers for computing columns on Arrow arrays in size-bounded slices of rows."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    substring,
    transform,
    when,
)

# Working memory is a small multiple of this size, or of the longest text if that is larger.
SLICE_BYTES = 2 * 1024 * 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str = "text") -> Column:
    """Normalize a text column for all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def slice_columns(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split the columns at row boundaries into slices holding about ``slice_bytes`` of the first column."""
    first_col = columns[0]
    lengths = (
        pc.list_value_length(first_col)
        if pa.types.is_list(first_col.type)
        else pc.binary_length(first_col)
    )
    row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*slice_starts, len(first_col)]):
        yield [column[start:end] for column in columns]


def _limit_arrow_batch_size() -> None:
    """Cap Arrow batches at two slices instead of the default 64 MiB, unless the session already sets a limit.

    Each batch and its result are held off-heap in both the JVM and Python, and the buffers are not released.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    for batch in batches:
        yield from slice_columns(batch.columns)
        pa.default_memory_pool().release_unused()


def map_arrow_partitions(
    df: DataFrame, function: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition, passing an iterator of slices with one Arrow array per column."""
    _limit_arrow_batch_size()
    return df.mapInArrow(lambda batches: function(_slice_batches(batches)), schema)


def map_arrow_slices(
    df: DataFrame, function: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``function`` to each slice, passing one Arrow array per column, and return the rows it yields."""
    return map_arrow_partitions(
        df, lambda slices: chain.from_iterable(starmap(function, slices)), schema
    )


def apply_arrow_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF, slice by slice, passing one Arrow array per input column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in slice_columns(batch.flatten(), slice_bytes):
                yield function(*columns)
            # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent index from 0 to ``n_lists - 1``. ``parent_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting same-named columns and keeping all others."""
    struct_col = temp_column_name()
    struct_df = df.withColumn(struct_col, struct)
    fields = {
        name: struct_df[struct_col][name]
        for name in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(struct_col)


def _splice_spans(
    code_points: Column,
    spans: Column,
    ends: Column,
    replacement: Callable[[Column], Column],
) -> Column:
    """Splice in the replacements. Starts and ``ends`` are sorted independently; text is kept where end <= next start."""

    def decode_range(start: Column, end: Column) -> Column:
        # Decoding strips one leading byte-order mark, so prepend one to preserve any in the text.
        segment = substring(code_points, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

    def splice_span(span: Column, index: Column) -> Column:
        prev_end = coalesce(get(ends, index - 1), lit(0))
        return when(
            prev_end <= span["start"],
            concat(decode_range(prev_end, span["start"]), replacement(span)),
        )

    suffix = decode_range(array_max(ends), (length(code_points) / 4).cast("int"))
    return concat(array_join(transform(spans, splice_span), ""), suffix)


def replace_spans(
    docs: DataFrame, spans: Column, replacement: Callable[[Column], Column]
) -> DataFrame:
    """Replace spans of ``text``, given as code point offsets and sorted by start, and update ``n_chars``.

    Overlapping spans are merged and use the first span's replacement. Null text stays null.
    UTF-32 allows random access by offset, so the run time is linear regardless of the number of spans.
    """
    utf32_col = temp_column_name()
    ends_col = temp_column_name()
    has_spans = size(spans) > 0
    prepared_df = docs.withColumns(
        {
            utf32_col: when(has_spans, encode(sanitize_text(), "UTF-32")),
            ends_col: sort_array(spans["end"]),
        }
    )
    spliced = _splice_spans(col(utf32_col), spans, col(ends_col), replacement)
    result_df = prepared_df.withColumn(
        "text", when(has_spans, spliced).otherwise(col("text").cast("string"))
    )
    result_df = result_df.drop(utf32_col, ends_col)
    if "n_chars" not in docs.columns:
        return result_df
    n_chars = when(has_spans, length("text")).otherwise(col("n_chars"))
    return result_df.withColumn(
        "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
    )
