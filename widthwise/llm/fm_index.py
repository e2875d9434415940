"""FM-index over the word ids of one shard. All operations are vectorized over arrays of queries."""

import numpy as np

# Suffix array entries are stored only for text positions that are multiples of this interval.
SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. The last symbol must be the only 0."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_len, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[rows] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(16 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self.ones_before_word = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_idx = positions >> 6
        word = self.words[word_idx]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return word & mask != 0, self.ones_before_word[word_idx] + np.bitwise_count(
            word & mask - np.uint64(1)
        )


class FMIndex:
    """Burrows-Wheeler transform stored in a wavelet tree, plus a sampled suffix array.

    The tree is stored level by level and partitions on the least significant bit first. Its leaves are
    therefore sorted by symbol, so a descent ends directly at the row given by the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        self.size = len(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]
        self.levels = []
        bwt = symbols[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self.levels.append(BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows``, prepending ``symbols`` (by default, the preceding symbols in the text)."""
        for level, bit_vector in enumerate(self.levels):
            bits, ranks = bit_vector.read(rows)
            rows = np.where(
                bits if symbols is None else symbols >> level & 1,
                bit_vector.zeros + ranks,
                rows - ranks,
            )
        return rows

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase in ``symbols`` and return its half-open range of matching rows.

        Negative values denote symbols that do not occur in the text.
        """
        row_ranges = np.zeros((2, len(starts)), np.int64)
        row_ranges[1] = self.size
        active, n_steps = np.arange(len(starts)), 0
        while len(active):
            n_steps += 1
            symbol = symbols[starts[active] + lengths[active] - n_steps]
            row_ranges[:, active] = self._step_back(
                row_ranges[:, active], np.maximum(symbol, 0)
            ) * (symbol >= 0)
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > n_steps)
            ]
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to the nearest sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_idx = self.sampled.read(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_idx[is_sampled]] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._step_back(rows[~is_sampled])
        return positions
