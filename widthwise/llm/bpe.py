"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue.

The distinct pre-tokens in a slice of texts form a single linked list of symbols. Each adjacent pair
in the vocabulary is queued in the bucket for its rank, and two find-first-set operations give the
lowest non-empty bucket. Stale entries are skipped and the rest are merged as a batch. A merge
therefore never scans a pre-token, so a million-byte pre-token costs no more per byte than a word.
Token ids match those of the tiktoken library for the same ranks, without special tokens.

Each task processes its own rows, with no shuffle. Null or empty texts produce no tokens, long texts are
not truncated, and ties in rank are merged leftmost first. Duplicate rows get identical encodings, empty
input gives empty output, and added columns overwrite existing columns of the same name.
"""

import base64
import hashlib
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from widthwise.llm.columns import (
    apply_arrow_udf,
    make_struct_array,
    sanitize_text,
    with_fields,
)
from widthwise.llm.tables import read_table
from widthwise.llm.words import cut, utf8

RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the rank files assume.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table: 1 for each byte that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_LEAD_BYTE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

# Larger slices amortize each queue operation over more pre-tokens.
ENCODE_SLICE_BYTES = 4 * 1024 * 1024


@cache
def _build_split_pattern() -> regex.Pattern:
    """Return ``PRE_TOKEN_PATTERN`` with characters unknown to tiktoken excluded from the letter and number classes.

    ``regex`` adopts new Unicode versions sooner than tiktoken does. Arrow's Unicode tables match tiktoken's.
    """
    first_planes = (
        np.r_[0:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", first_planes))
    unsupported = np.array(
        [
            *map(
                ord,
                alnum_chars.filter(
                    pc.invert(pc.utf8_is_alnum(alnum_chars))
                ).to_pylist(),
            )
        ]
    )
    if not len(unsupported):
        return PRE_TOKEN_PATTERN
    runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) != 1) + 1)
    excluded_ranges = "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
    source = regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{excluded_ranges}]]",
        PRE_TOKEN_PATTERN.pattern,
    )
    return regex.compile(source, regex.VERSION1)


class RankQueue:
    """Bucket queue of positions keyed by rank, with a two-level bitmap marking the non-empty buckets."""

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.leaves = [0] * (n_ranks // 256 + 1)
        self.root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping those with the sentinel rank ``n_ranks``."""
        has_rank = ranks < self.n_ranks
        ranks = ranks[has_rank]
        positions = positions[has_rank]
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        run_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            self.buckets.setdefault(rank, []).append(positions[start:end])
            self.leaves[rank >> 8] |= 1 << (rank & 255)
            self.root |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its positions."""
        root_bit = self.root & -self.root
        leaf_index = root_bit.bit_length() - 1
        leaf_bit = self.leaves[leaf_index] & -self.leaves[leaf_index]
        self.leaves[leaf_index] ^= leaf_bit
        if not self.leaves[leaf_index]:
            self.root ^= root_bit
        rank = (leaf_index << 8) + leaf_bit.bit_length() - 1
        return rank, np.concatenate(self.buckets.pop(rank))


def _drop_overlapping_pairs(left_pos: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as "aaaa". Input must be sorted."""
    overlaps = left_pos[1:] == next_pos[left_pos[:-1]]
    if not overlaps.any():
        return left_pos
    indices = np.arange(len(left_pos))
    return left_pos[
        (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps))) % 2 == 0
    ]


class Tokenizer:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.n_ranks = max(token_by_rank) + 1
        self.tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self.n_ranks)], pa.large_binary()
        )
        self.pattern = _build_split_pattern()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (2**62, self.n_ranks)]
        ).T.copy()

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        fields = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def _rank_of_pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self.n_ranks
        )

    def _merge_all(self, symbols: np.ndarray) -> None:
        """Apply all merges in place, setting merged-away symbols to -1. ``n_ranks`` separates the pre-tokens."""
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        # Rank of the pair starting at each position. A queue entry with a different rank is stale.
        pair_rank = np.append(
            self._rank_of_pair(symbols[:-1], symbols[1:]), self.n_ranks
        ).astype(np.int32)
        queue = RankQueue(self.n_ranks)
        queue.push(pair_rank, np.arange(len(symbols)))
        while queue.root:
            rank, lefts = queue.pop()
            pending = lefts[pair_rank[lefts] == rank]
            if not len(pending):
                continue
            pending.sort()
            lefts = _drop_overlapping_pairs(pending, next_pos)
            rights = next_pos[lefts]
            ends = next_pos[rights]
            merged = np.full(len(lefts), rank)
            # Rank the new pairs as if merging left to right, with only the preceding merges applied.
            prev_symbols = symbols[prev_pos[lefts]]
            prev_symbols[1:][lefts[1:] == ends[:-1]] = rank
            new_ranks = self._rank_of_pair(
                np.array([prev_symbols, merged]), np.array([merged, symbols[ends]])
            )
            if new_ranks.min() < rank:
                # In unusual vocabularies a merge creates a lower-ranked pair, which must go first. Requeue the rest.
                cutoff = (new_ranks < rank).any(axis=0).argmax() + 1
                lefts = lefts[:cutoff]
                rights = rights[:cutoff]
                ends = ends[:cutoff]
                new_ranks = new_ranks[:, :cutoff]
                pending = pending[pending >= ends[-1]]
                queue.push(np.full(len(pending), rank), pending)
            symbols[lefts], symbols[rights], pair_rank[rights] = rank, -1, self.n_ranks
            next_pos[lefts], prev_pos[ends] = ends, lefts
            changed_pos = np.array([prev_pos[lefts], lefts])
            pair_rank[lefts], pair_rank[changed_pos[0]] = new_ranks[1], new_ranks[0]
            queue.push(new_ranks.ravel(), changed_pos.ravel())

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token. Pre-tokens already in the vocabulary skip merging."""
        data, offsets = utf8(pre_tokens)
        symbols = self._byte_ids[np.frombuffer(data, np.uint8)]
        vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        symbols[np.repeat(in_vocab, np.diff(offsets))] = -1
        symbols[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]
        symbols = np.insert(symbols, offsets, self.n_ranks)
        symbols = symbols[symbols >= 0]
        self._merge_all(symbols)
        symbols = symbols[symbols >= 0]
        separators = np.flatnonzero(symbols == self.n_ranks)
        return cut(
            np.delete(symbols, separators).astype("<i4").tobytes(),
            4 * (separators - np.arange(len(separators))),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        A space before a visible character always starts a pre-token. Texts are split there first and
        deduplicated, so the regex runs once per distinct segment and merging once per distinct pre-token.
        """
        data, offsets = utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = np.frombuffer(
            data.translate(_IS_NON_SPACE_LEAD_BYTE), bool
        )[1:]
        is_boundary[:-1] &= np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = cut(data, boundaries).dictionary_encode()

        distinct = segments.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        matches = pa.array(
            map(self.pattern.findall, distinct),
            pa.list_(pa.large_string()),
            size=len(distinct),
        )
        pre_tokens = matches.flatten().cast(pa.large_binary()).dictionary_encode()
        packed_ids, byte_offsets = utf8(
            self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        packed_ids, byte_offsets = utf8(
            cut(packed_ids, byte_offsets[matches.offsets.to_numpy()]).take(
                segments.indices
            )
        )
        list_offsets = byte_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), np.frombuffer(packed_ids, "<i4")
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. A null list gives empty bytes; an unknown id raises an error."""
        tokens = self.tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, byte_offsets = utf8(tokens)
        list_offsets = np.cumsum(
            [0, *token_ids.value_lengths().fill_null(0).to_numpy()]
        )
        return cut(data, byte_offsets[list_offsets]).cast(pa.binary())


def encode_column(text: Column, tokenizer: Tokenizer) -> Column:
    return apply_arrow_udf(
        tokenizer.encode, "array<int>", text, slice_bytes=ENCODE_SLICE_BYTES
    )


def decode_column(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to binary rather than string, because a sequence may start or end mid-character."""
    return apply_arrow_udf(tokenizer.decode, "binary", token_ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` column and add ``token_ids`` and ``n_tokens``."""
    encoded_df = docs.withColumn("token_ids", encode_column(sanitize_text(), tokenizer))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values.to_pylist()], pa.string()
    )


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the ``encode_documents`` columns plus SHA-256 digests of the ids and decoded bytes, in a single pass.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` equals the digest of the text.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        packed_ids = cut(
            ids.values.to_numpy().astype("<u4").tobytes(),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        digests = {
            "ids_sha256": _sha256(packed_ids),
            "decoded_sha256": _sha256(tokenizer.decode(ids)),
        }
        return make_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **digests
        )

    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return with_fields(
        docs,
        apply_arrow_udf(
            encode_and_decode, schema, sanitize_text(), slice_bytes=ENCODE_SLICE_BYTES
        ),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests that verify the encode/decode round trip."""
    tokenized_df = round_trip_documents(
        read_table(spark, data_dir, "documents"), Tokenizer.load()
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
