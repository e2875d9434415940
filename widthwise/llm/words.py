"""Split a slice of texts into words without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)

# Lookup tables from UTF-8 byte to class. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(byte in _LETTERS_AND_DIGITS for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 + ALPHANUMERIC_CLASSES[byte] for byte in range(256)
)
LINE_CLASSES = bytes(byte != ord("\n") for byte in range(256))


def utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them. Values must not be null."""
    values = texts.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def cut(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array. This is the inverse of ``utf8``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def owners(group_offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_code_point_offsets(data: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. The words of text ``n`` are ``values[bounds[n] : bounds[n + 1]]``."""

    data: bytes
    offsets: np.ndarray
    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, class_table: bytes, lower: bool = False) -> Words:
    """Split texts into words using a byte class table, optionally lowercasing ASCII letters first."""
    data, offsets = utf8(texts)
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    word_runs = np.flatnonzero(is_word)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    return Words(
        data,
        offsets,
        cut(data, boundaries).filter(is_word),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def windows(bounds: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of every sliding window of ``window_size`` words.

    A text with fewer words yields a single shorter window, or none if it has no words.
    """
    n_words = np.diff(bounds)
    sizes = np.minimum(n_words, window_size)
    n_windows = np.where(n_words > 0, n_words - sizes + 1, 0)
    return ranges(bounds[:-1], n_windows), np.repeat(sizes, n_windows)
