"""Tokenize texts with a ``tokenizers`` JSON definition, producing one binary value of token ids per text.

Encoding a word with the library is much slower than a cache lookup. When a tokenizer is known to encode words
independently, each worker therefore encodes every distinct word once and caches its ids. Other tokenizers
encode whole texts. Both paths produce the same ids as the library.
"""

import json
import os
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from widthwise.llm.columns import apply_arrow_udf
from widthwise.llm.words import NON_WHITESPACE_CLASSES, cut, split_words, utf8

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Per-worker cache limits: entry count (no eviction) and word length in bytes. Uncached words are re-encoded per slice.
REMEMBERED_WORDS, REMEMBERED_BYTES = 600_000, 32
_WORDS_PER_CALL = 100
# Larger slices have a lower proportion of distinct words.
_SLICE_BYTES = 6 * 1024 * 1024

# Pipeline of a lowercasing BPE with end-of-word suffixes. It drops whitespace and splits letters from punctuation.
_END_OF_WORD_SUFFIX = "</w>"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_PUNCTUATION = ",.!?;:"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, its vocabulary size, and whether it encodes words independently."""

    definition: str
    size: int
    by_word: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from ``$TOKENIZER_DIR``, with truncation, padding and dropout disabled."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_bytes()
        )
        config |= {"truncation": None, "padding": None}
        config["model"].pop("dropout", None)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        by_word = (
            all(
                config[name] == expected
                for name, expected in _WORD_TOKENIZER_CONFIG.items()
            )
            and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and not any(
                character in _PUNCTUATION or character.isspace()
                for character in added_token_chars
            )
            and all(
                token["content"].startswith("<") for token in config["added_tokens"]
            )
        )
        definition = json.dumps(config)
        return cls(
            definition,
            max(tokenizers.Tokenizer.from_str(definition).get_vocab().values()) + 1,
            by_word,
        )


def get_id_dtype(n_ids: int) -> np.dtype:
    """Return a little-endian unsigned integer dtype wide enough for ``n_ids`` token ids."""
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


def _encode_texts(
    tokenizer: tokenizers.Tokenizer, texts: list[str], kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    ids_per_text = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    offsets = np.cumsum([0, *map(len, ids_per_text)])
    return np.fromiter(chain.from_iterable(ids_per_text), kind, offsets[-1]), offsets


def _split_ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return (
        cut(ids.tobytes(), offsets * ids.itemsize)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _encode_words(worker_state: dict, words: pa.Array, kind: np.dtype) -> np.ndarray:
    """Return each word's token ids. Alphabetic words are encoded in batches, then split at end-of-word tokens."""
    texts = words.cast(pa.large_string())
    tokenizer = worker_state["tokenizer"]
    is_batchable = pc.utf8_is_alpha(texts).to_numpy(zero_copy_only=False)
    texts = texts.to_numpy(zero_copy_only=False)
    encoded = np.empty(len(words), object)
    alpha_words = texts[is_batchable].tolist()
    batches = [
        " ".join(alpha_words[start : start + _WORDS_PER_CALL])
        for start in range(0, len(alpha_words), _WORDS_PER_CALL)
    ]
    ids, _ = _encode_texts(tokenizer, batches, kind)
    word_ends = np.flatnonzero(worker_state["ends_word"][ids]) + 1
    if len(word_ends) == len(alpha_words):
        encoded[is_batchable] = np.array(
            _split_ids_to_bytes(ids, np.append(0, word_ends)), object
        )
    else:
        # A word has several end-of-word tokens if one of its characters is not a letter after lowercasing,
        # or is not a letter according to the library. Fall back to encoding each word separately.
        is_batchable[:] = False
    encoded[~is_batchable] = np.array(
        _split_ids_to_bytes(
            *_encode_texts(tokenizer, texts[~is_batchable].tolist(), kind)
        ),
        object,
    )
    return encoded


def _encode_texts_by_word(
    worker_state: dict, texts: pa.Array, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = utf8(texts)
    punctuation_offsets = (
        np.flatnonzero(np.frombuffer(data.translate(_IS_PUNCTUATION), bool)[1:]) + 1
    )
    punctuation_offsets = punctuation_offsets[
        _IS_LETTER[np.frombuffer(data, np.uint8)[punctuation_offsets - 1]]
    ]
    words = split_words(
        cut(data, np.sort(np.concatenate([text_offsets, punctuation_offsets]))),
        NON_WHITESPACE_CLASSES,
    )
    word_indices, distinct_words = words.numbered()

    cache = worker_state["words"]
    keys = distinct_words.to_numpy(zero_copy_only=False)
    encoded = np.fromiter(map(cache.get, keys), object, len(keys))
    cache_misses = np.flatnonzero(np.equal(encoded, None))
    encoded[cache_misses] = _encode_words(
        worker_state, distinct_words.take(cache_misses), kind
    )
    cacheable = cache_misses[
        pc.binary_length(distinct_words).to_numpy()[cache_misses] <= REMEMBERED_BYTES
    ]
    cache.update(
        islice(zip(keys[cacheable], encoded[cacheable]), REMEMBERED_WORDS - len(cache))
    )

    id_bytes, byte_offsets = utf8(
        pa.array(encoded, pa.large_binary()).take(word_indices)
    )
    return (
        np.frombuffer(id_bytes, kind),
        byte_offsets[np.searchsorted(words.starts, text_offsets)] // kind.itemsize,
    )


def _tokenize(
    texts: pa.Array, shared: Broadcast, by_word: bool, end_id: int, kind: np.dtype
) -> pa.Array:
    # Workers reuse a broadcast value across tasks, so the state added to it here is reused too.
    worker_state = shared.value
    if "tokenizer" not in worker_state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(worker_state["definition"])
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True
        worker_state.update(words={}, ends_word=ends_word, tokenizer=tokenizer)
    if by_word:
        ids, offsets = _encode_texts_by_word(worker_state, texts, kind)
    else:
        ids, offsets = _encode_texts(worker_state["tokenizer"], texts.to_pylist(), kind)
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    return cut(
        terminated_ids.tobytes(), (offsets + np.arange(len(offsets))) * kind.itemsize
    ).cast(pa.binary())


def token_ids(
    spark: SparkSession,
    text: Column,
    vocabulary: Vocabulary,
    end_id: int,
    kind: np.dtype,
) -> Column:
    """Tokenize a non-null text column, appending ``end_id`` and adding no other special tokens."""
    shared = spark.sparkContext.broadcast({"definition": vocabulary.definition})
    tokenize = partial(
        _tokenize, shared=shared, by_word=vocabulary.by_word, end_id=end_id, kind=kind
    )
    return apply_arrow_udf(tokenize, "binary", text, slice_bytes=_SLICE_BYTES)
