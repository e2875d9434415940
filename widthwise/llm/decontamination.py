"""Find and remove benchmark passages, using one FM-index per shard of the training documents.

Texts are compared as sequences of alphanumeric words, with ASCII letters lowercased. Each task splits
its documents into shards of whole texts and indexes one shard at a time. It runs a backward search for
every window (word n-gram) of every benchmark item, locates the matches, and merges them into spans. The
benchmark is broadcast in blocks sized by byte count. Only matches are materialized between blocks.

Null or empty texts have no words, in both documents and benchmark, and a text larger than a shard is
indexed whole. An item shorter than a window counts as one window. An item with a null id still matches
words but is not listed, and duplicate ids are listed once. Duplicate documents get the same result, an
empty benchmark matches nothing, empty input gives no rows, and other columns do not affect matching.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from widthwise.llm.columns import (
    apply_arrow_udf,
    make_list_array,
    replace_spans,
    make_struct_array,
    temp_column_name,
    sanitize_text,
    with_fields,
)
from widthwise.llm.fm_index import FMIndex
from widthwise.llm.tables import read_table
from widthwise.llm.words import (
    ALPHANUMERIC_CLASSES,
    Words,
    to_code_point_offsets,
    owners,
    ranges,
    split_words,
    windows,
)
from widthwise.operators.lookup import LookupTable
from widthwise.sources.storage import materialize, materialize_with_metric

# Replaces a removed passage. It counts as a word, so the words on either side cannot form a new window.
OMISSION_MARKER = "\n…\n"

_SPANS_TYPE = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_MATCH_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"

# Symbols 0 and 1 are reserved as the shard and document terminators, respectively.
_FIRST_WORD_SYMBOL = 2


@dataclass(frozen=True)
class DecontaminationSettings:
    """Decontamination options. Only ``window_words`` affects the result; the byte sizes limit memory use."""

    window_words: int = 10
    shard_bytes: int = 2 * 1024 * 1024
    block_bytes: int = 8 * 1024 * 1024


def _build_benchmark_blocks(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> list[Callable[[], Broadcast]]:
    """Split the deduplicated items into blocks of about ``block_bytes``; return callables that broadcast their windows."""
    distinct_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    items_df, total_bytes = materialize_with_metric(
        distinct_df, expr("sum(octet_length(text) + 32)")
    )
    n_blocks = total_bytes // settings.block_bytes + 1

    def broadcast_block(block_id: int) -> Broadcast:
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).collect()
        words = split_words(
            pa.array([item.text for item in block], pa.string()),
            ALPHANUMERIC_CLASSES,
            lower=True,
        )
        word_ids, vocabulary = words.numbered()
        window_starts, window_lengths = windows(words.bounds, settings.window_words)
        item_ids = pa.array([item.item_id for item in block], pa.string())
        payload = (
            vocabulary,
            word_ids,
            window_starts,
            window_lengths,
            owners(words.bounds)[window_starts],
            item_ids,
        )
        return benchmark.sparkSession.sparkContext.broadcast(payload)

    return [partial(broadcast_block, block_id) for block_id in range(n_blocks)]


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent ranges of shard positions into contiguous word spans, grouped by text."""
    n_texts = len(words.bounds) - 1
    text_starts = words.bounds + np.arange(n_texts + 1)
    n_symbols = text_starts[-1] + 1
    is_covered = (
        np.cumsum(
            np.bincount(starts, minlength=n_symbols)
            - np.bincount(ends, minlength=n_symbols)
        )
        > 0
    )
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    byte_offsets = np.stack(
        [
            words.offsets[text_idx],
            words.starts[starts - text_idx],
            words.ends[ends - text_idx - 1],
        ]
    )
    text_offset, start, end = to_code_point_offsets(words.data, byte_offsets)
    spans = make_struct_array(
        first_word=(starts - text_starts[text_idx]).astype(np.int32),
        end_word=(ends - text_starts[text_idx]).astype(np.int32),
        start=(start - text_offset).astype(np.int32),
        end=(end - text_offset).astype(np.int32),
    )
    return make_list_array(spans, text_idx, n_texts)


def _search_shard(
    texts: pa.Array, prior_spans: pa.ListArray, block: Broadcast
) -> pa.Array:
    """Match one benchmark block against a shard and merge in the ``prior_spans`` from earlier blocks."""
    (
        item_vocabulary,
        item_word_ids,
        window_starts,
        window_lengths,
        window_item_idx,
        item_ids,
    ) = block.value
    words = split_words(texts, ALPHANUMERIC_CLASSES, lower=True)
    word_ids, vocabulary = words.numbered()
    symbols = np.append(
        np.insert(word_ids + _FIRST_WORD_SYMBOL, words.bounds[1:], 1), 0
    ).astype(np.int32)
    text_starts = words.bounds + np.arange(len(texts) + 1)
    index = FMIndex(symbols)

    item_symbols = (
        pc.add(pc.index_in(item_vocabulary, vocabulary), _FIRST_WORD_SYMBOL)
        .fill_null(-1)
        .to_numpy()
    )
    low, high = index.search(item_symbols[item_word_ids], window_starts, window_lengths)
    hits = np.flatnonzero(low < high)
    # Identical windows share a suffix array range, so deduplicate them across items and locate each once.
    phrases, hit_phrase_idx = np.unique(
        np.stack([low, high, window_lengths])[:, hits], axis=1, return_inverse=True
    )
    low, high, phrase_lengths = phrases
    phrase_idx = np.repeat(np.arange(len(low)), high - low)
    match_starts = index.locate(ranges(low, high - low))

    phrase_texts = pa.table(
        {
            "phrase": phrase_idx,
            "text": np.searchsorted(text_starts, match_starts, "right") - 1,
        }
    )
    phrase_items = pa.table(
        {
            "phrase": hit_phrase_idx.ravel(),
            "item_id": item_ids.take(window_item_idx[hits]),
        }
    ).drop_null()
    text_items = _distinct(phrase_texts).join(
        _distinct(phrase_items), "phrase", join_type="inner", use_threads=False
    )
    text_items = _distinct(text_items.select(["text", "item_id"])).sort_by("text")

    flat_prior = prior_spans.flatten()
    text_offsets = text_starts[pc.list_parent_indices(prior_spans).to_numpy()]
    spans = _merge_spans(
        words,
        np.concatenate(
            [match_starts, text_offsets + flat_prior.field("first_word").to_numpy()]
        ),
        np.concatenate(
            [
                match_starts + phrase_lengths[phrase_idx],
                text_offsets + flat_prior.field("end_word").to_numpy(),
            ]
        ),
    )
    matched_ids = make_list_array(
        text_items["item_id"].combine_chunks(),
        text_items["text"].to_numpy(),
        len(texts),
    )
    return make_struct_array(
        n_words=np.diff(words.bounds), spans=spans, item_ids=matched_ids
    )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return each document as a ``row`` struct, along with the ``_MATCH_SCHEMA`` fields and ``n_hit``."""
    *prior_blocks, last_block = _build_benchmark_blocks(benchmark, settings)
    rows_df = docs.select(
        struct("*").alias("row"), unhex(sha2(sanitize_text(), 256)).alias("digest")
    )
    prior_cols = {
        "earlier_spans": array().cast(_SPANS_TYPE),
        "earlier_ids": array().cast("array<string>"),
    }

    def search_block(df: DataFrame, block: Broadcast) -> DataFrame:
        inputs = (sanitize_text("row.text"), col("earlier_spans"))
        search_fn = partial(_search_shard, block=block)
        return with_fields(
            df,
            apply_arrow_udf(
                search_fn, _MATCH_SCHEMA, *inputs, slice_bytes=settings.shard_bytes
            ),
        )

    def materialize_hits(broadcast_block: Callable[[], Broadcast]) -> DataFrame:
        matches_df = search_block(
            rows_df.withColumns(prior_cols), block := broadcast_block()
        ).where("size(spans) > 0")
        hits_df = materialize(
            matches_df.select("digest", "spans", "item_ids").distinct()
        )
        block.destroy()
        return hits_df

    if prior_blocks:
        # Each distinct text has at most one row per block, which bounds the size of each group.
        prior_hits_df = (
            reduce(DataFrame.union, map(materialize_hits, prior_blocks))
            .groupBy("digest")
            .agg(
                flatten(collect_list("spans")).alias("earlier_spans"),
                flatten(collect_list("item_ids")).alias("earlier_ids"),
            )
        )
        rows_df = LookupTable(prior_hits_df, ["digest"]).join_sparse(
            rows_df, ["row.doc_id"], "left"
        )
        prior_cols = {
            name: coalesce(name, default) for name, default in prior_cols.items()
        }
    matches_df = search_block(rows_df.withColumns(prior_cols), last_block()).selectExpr(
        "row",
        "n_words",
        "spans",
        "array_sort(array_union(earlier_ids, item_ids)) AS item_ids",
    )
    return matches_df.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word)"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``spans`` for each row.

    Each span covers the word range ``[first_word, end_word)`` and the code point range
    ``[start, end)``. All offsets are zero-based.
    """
    matches_df = _search_documents(docs.select("doc_id", "text"), benchmark, settings)
    return matches_df.select("row.doc_id", "n_words", "n_hit", "item_ids", "spans")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Replace each contaminated span with ``OMISSION_MARKER`` and drop fully contaminated documents."""
    retained_df = _search_documents(docs, benchmark, settings).where(
        "n_hit = 0 OR n_hit < n_words"
    )
    spans_col = temp_column_name()
    annotated_df = retained_df.select("row.*", col("spans").alias(spans_col))
    return replace_spans(
        annotated_df, col(spans_col), lambda _: lit(OMISSION_MARKER)
    ).drop(spans_col)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contaminated words and matching benchmark items for each document."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS removal_spans",
    )
