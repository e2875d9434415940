"""Near-duplicate detection using SimHash fingerprints and a self-join over binary tries.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance ``d`` match on
at least one of ``d + 1`` bit blocks, so one trie is built per block, with that block as its prefix.
Subtrees with different prefixes can be searched independently, so Spark distributes them across tasks;
oversized subtrees are split recursively in the same way. Each task traverses pairs of nodes, tracks the
Hamming distance between their paths, and prunes a pair as soon as it exceeds ``d``.

Null texts and texts without words get fingerprint zero and are matched like any other. Long texts are
not truncated, and a bit set in exactly half the shingles is 0. Rows with a null ``doc_id`` sort last.
Duplicate rows share a group, empty input produces empty output, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from widthwise.llm.columns import apply_arrow_udf, sanitize_text
from widthwise.llm.tables import read_table
from widthwise.llm.words import NON_WHITESPACE_CLASSES, owners, split_words, windows
from widthwise.operators.components import (
    connected_components,
    compute_component_labels,
)
from widthwise.operators.lookup import LookupTable
from widthwise.sources.storage import materialize

SEED = 42
BITS = 64
# Approximate limit on the node pairs held in memory per trie level during traversal.
PAIRS_AT_ONCE = 50_000

_NULL_ID_SENTINEL = 2**63 - 1
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``subtree_rows`` limits the fingerprints per traversal and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 2
    subtree_rows: int = 100_000


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, NON_WHITESPACE_CLASSES, lower=True)
    word_list = pa.LargeListArray.from_arrays([0, len(words.values)], words.values)
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    starts, sizes = windows(words.bounds, shingle_words)
    shingles = map(
        joined.__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[starts + sizes] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )

    text_indices = owners(words.bounds)[starts]
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_close_pairs(
    leaves: np.ndarray, trie_offsets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of leaves within Hamming distance ``max_distance``, as arrays of shape (2, n).

    Consecutive ``trie_offsets`` delimit one trie, whose leaves must be distinct and sorted as unsigned
    integers. Each node is then a contiguous range of leaves, with those whose next bit is 0 first.
    """
    zero_prefix_sums = [
        np.concatenate(
            [[0], np.cumsum(leaves >> np.uint64(bit) & np.uint64(1) == 0)]
        ).astype(np.int32)
        for bit in range(BITS)
    ]
    start, end = trie_offsets[:-1], trie_offsets[1:]
    stack = [(BITS - 1, np.stack([start, end, start, end, np.zeros_like(start)]))]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        # When both nodes hold a single leaf, compare the fingerprints directly instead of descending.
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        leaf_pairs = pairs[[0, 2]][:, is_leaf_pair & (a != b)]
        yield leaf_pairs[
            :,
            np.bitwise_count(leaves[leaf_pairs[0]] ^ leaves[leaf_pairs[1]])
            <= max_distance,
        ]

        a, a_end, b, b_end, distances = pairs[:, ~is_leaf_pair]
        a_mid = a + zero_prefix_sums[bit][a_end] - zero_prefix_sums[bit][a]
        b_mid = b + zero_prefix_sums[bit][b_end] - zero_prefix_sums[bit][b]
        children = np.hstack(
            [
                [a, a_mid, b, b_mid, distances],
                [a_mid, a_end, b_mid, b_end, distances],
                [a, a_mid, b_mid, b_end, distances + 1],
                np.stack([a_mid, a_end, b, b_mid, distances + 1])[:, a != b],
            ]
        )
        a, a_end, b, b_end, distances = children
        children = children[:, (a < a_end) & (b < b_end) & (distances <= max_distance)]
        for offset in range(0, children.shape[1], PAIRS_AT_ONCE):
            stack.append((bit - 1, children[:, offset : offset + PAIRS_AT_ONCE]))


def _build_spanning_edges(subtrees: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the connected components of all matching pairs."""
    trie_offsets = subtrees.offsets.to_numpy().astype(np.int64)
    trie_offsets -= trie_offsets[0]
    leaves = subtrees.flatten().to_numpy().view(np.uint64)
    leaves = leaves[np.lexsort((leaves, owners(trie_offsets)))]
    labels = np.arange(len(leaves))
    for left, right in find_close_pairs(leaves, trie_offsets, max_distance):
        if (labels[left] != labels[right]).any():
            labels = compute_component_labels(len(leaves), labels[left], labels[right])[
                labels
            ]
    non_roots = np.flatnonzero(labels != np.arange(len(leaves)))
    signed_leaves = leaves.view(np.int64)
    return pa.record_batch(
        {"a": signed_leaves[non_roots], "b": signed_leaves[labels[non_roots]]}
    )


def _build_subtree_edges(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subtrees = batch.column("leaves")
        chunk_starts = np.flatnonzero(
            np.diff(
                subtrees.offsets.to_numpy()[:-1] // settings.subtree_rows, prepend=-1
            )
        )
        for start, end in pairwise([*chunk_starts, len(subtrees)]):
            yield _build_spanning_edges(subtrees[start:end], settings.max_distance)


def _extend_masks(masks: set[int], max_distance: int) -> dict[int, list[int]]:
    """Map each signed bitmask to ``max_distance + 1`` extensions, each adding one block of its unset bits."""

    def extend_mask(mask: int) -> list[int]:
        free_bits = [
            1 << bit if bit < BITS - 1 else -(1 << bit)
            for bit in range(BITS)
            if not mask >> bit & 1
        ]
        return [
            mask | sum(free_bits[block :: max_distance + 1])
            for block in range(max_distance + 1)
        ]

    return {mask: extend_mask(mask) for mask in masks}


def _partition_into_subtrees(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Group fingerprints into size-limited ``leaves`` arrays so that every matching pair shares at least one."""
    # More than 2**d distinct leaves must vary in more than d bits, so every split fixes additional bits.
    max_leaves = max(settings.subtree_rows, 2**settings.max_distance)
    pending, masks, parts = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        {0},
        [],
    )
    while masks:
        child_masks = _extend_masks(masks, settings.max_distance)
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in child_masks[mask])})"
            for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        bucketed = (bucketed.distinct() if parts else bucketed).selectExpr(
            "*", "fingerprint & mask AS path"
        )
        bucket_sizes = bucketed.groupBy("mask", "path").count()
        oversized = LookupTable(
            bucket_sizes.where(col("count") > max_leaves).drop("count"),
            ["mask", "path"],
        )
        if oversized.is_empty:
            parts.append(bucketed)
            break
        parts.append(oversized.join(bucketed, ["fingerprint"], "anti"))
        pending = materialize(oversized.join(bucketed, ["fingerprint"], "semi"))
        masks = {
            row.mask for row in oversized.table.select("mask").distinct().collect()
        }
    grouped = reduce(DataFrame.unionByName, parts).groupBy("mask", "path")
    return (
        grouped.agg(collect_set("fingerprint").alias("leaves"))
        .where("size(leaves) > 1")
        .select("leaves")
    )


def find_fingerprint_components(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for each fingerprint with a match. The input must be distinct."""
    edges = _partition_into_subtrees(fingerprints, settings).mapInArrow(
        partial(_build_subtree_edges, settings=settings), "a long, b long"
    )
    components = connected_components(
        edges.selectExpr("string(a) AS a", "string(b) AS b")
    )
    return components.selectExpr(
        "bigint(vertex) AS fingerprint", "bigint(component) AS component"
    )


def _row_key_columns() -> list[Column]:
    """Return key columns that distinguish rows even with null or duplicate ids. The smallest key is canonical."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ]


def _with_canonical_keys(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's key, its ``fingerprint`` and the smallest key in its group as ``winner``."""
    rows = materialize(
        docs.select(
            "doc_id",
            *_row_key_columns(),
            fingerprint(sanitize_text(), settings.shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            expr("min(struct(id, text_hash)) AS first"), expr("count(*) AS copies")
        )
    )
    components = find_fingerprint_components(
        fingerprints.select("fingerprint"), settings
    )
    duplicates = fingerprints.join(components, "fingerprint", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_keys = LookupTable(
        duplicates.groupBy("component").agg(F.min("first").alias("winner")),
        ["component"],
    )
    keys_by_fingerprint = LookupTable(
        canonical_keys.join(duplicates, ["fingerprint"]).select(
            "fingerprint", "winner"
        ),
        ["fingerprint"],
    )
    joined = keys_by_fingerprint.join(rows, ["id"], "left")
    return joined.withColumn("winner", expr("coalesce(winner, struct(id, text_hash))"))


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component)."""
    return _with_canonical_keys(docs, settings).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        f"nullif(winner.id, {_NULL_ID_SENTINEL}L) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    keys = ["id", "text_hash"]
    key_stats = (
        _with_canonical_keys(docs, settings)
        .groupBy(*keys)
        .agg(
            expr("bool_and(winner = struct(id, text_hash)) AS wins"),
            expr("count(*) AS copies"),
        )
    )
    duplicate_keys = LookupTable(
        key_stats.where("NOT wins OR copies > 1").drop("copies"), keys
    )
    rows = duplicate_keys.join_sparse(
        docs.select(*_row_key_columns(), struct("*").alias("row")), keys, "left"
    )
    deduplicated = rows.where("wins IS NULL").select("row")
    if not duplicate_keys.table.where("wins").isEmpty():
        canonical_rows = (
            rows.where("wins")
            .groupBy(*keys)
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row"))
    return deduplicated.select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a maximum Hamming distance of 2."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
