"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A code must fit in one 32-bit word, and the decoding table must fit in a task's memory.
MAX_CODE_LENGTH = 24
_LENGTH_BITS = 5
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``; unused symbols get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the lower symbol
    gets the longer code. If only one symbol is used, it gets a one-bit code.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_symbols)} symbols in {max_bits} bits; the limit is {MAX_CODE_LENGTH} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        n_paired = len(weights) // 2 * 2
        weights = np.concatenate(
            [counts[used_symbols], weights[:n_paired:2] + weights[1:n_paired:2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by its code ``lengths``. Codes are assigned in order of length, then symbol."""

    lengths: np.ndarray

    @cached_property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _symbols(self) -> np.ndarray:
        used_symbols = np.flatnonzero(self.lengths)
        return used_symbols[np.argsort(self.lengths[used_symbols], kind="stable")]

    @cached_property
    def _slots(self) -> np.ndarray:
        """For each of ``_symbols``, the number of ``width``-bit strings that have its code as a prefix."""
        return 1 << (self.width - self.lengths[self._symbols].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = np.cumsum(self._slots) - self._slots
        return codes << (64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps each ``width``-bit string to its first symbol and that symbol's code length."""
        entries = self._symbols << _LENGTH_BITS | self.lengths[self._symbols]
        return np.pad(
            np.repeat(entries.astype(np.uint32), self._slots),
            (0, (1 << self.width) - self._slots.sum()),
        )

    def pack(self, symbols: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Encode ``symbols``, returning the MSB-first bitstream and the bit offset of each ``block`` of symbols."""
        if not len(symbols):
            return b"", np.zeros(0, np.uint64)
        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Codes are shorter than a word, so a code starts in every word and each code spans at most two words.
        shifts = bit_offsets.astype(np.uint8) & 31
        word_starts = np.flatnonzero(np.append(True, shifts[1:] < shifts[:-1]))
        word_pairs = np.bitwise_or.reduceat(
            self._codes.take(symbols) >> shifts, word_starts
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::block]

    def unpack(self, data: bytes, checkpoints: np.ndarray, block: int) -> np.ndarray:
        """Decode a row of ``block`` symbols from each checkpoint bit offset.

        All blocks are decoded in lockstep, with one table lookup per step. Values past the end of the data
        are undefined.
        """
        words = np.frombuffer(data, ">u4").astype(np.uint64)
        word_pairs = words << 32
        word_pairs[:-1] |= words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((block, len(checkpoints)), np.uint32)
        for step_entries in entries:
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            self._table.take(
                (lookahead >> (64 - self.width)).view(np.int64),
                out=step_entries,
                mode="clip",
            )
            bit_offsets += step_entries & _LENGTH_MASK
        return np.ascontiguousarray(entries.T) >> _LENGTH_BITS
