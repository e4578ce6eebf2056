"""FM-index over one shard of passages, with search vectorized across thousands of query passages.

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform in a wavelet tree, at
about ``log2(vocabulary)`` bits per word, plus the longest common prefix (LCP) array and each sorted suffix's owner.
Matching statistics follow Ohlebusch, Gog and Kuegel (2010).
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


class WaveletTree:
    """Wavelet tree in the pointerless wavelet matrix layout, with one packed bit vector per level.

    Levels run from the least to the most significant bit, so the final order is a stable sort by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._low_bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(packed).astype(np.int64)
            self._levels.append(
                (
                    packed,
                    np.cumsum(popcounts) - popcounts,
                    len(is_set) - popcounts.sum(),
                )
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position."""
        for bit, (packed, ones_before, n_zeros) in enumerate(self._levels):
            block = positions >> 6
            rank1 = ones_before.take(block) + np.bitwise_count(
                packed.take(block) & self._low_bits.take(positions & 63)
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (n_zeros + rank1 - rank0)
        return positions * (symbols >> len(self._levels) == 0)


class FMIndex:
    """FM-index where passage ``i`` is ``symbols[bounds[i]:bounds[i + 1]]`` and belongs to ``owners[i]``.

    All symbols must be positive.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols, bounds[1:], SEPARATOR)
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._wider_start = _previous_smaller_indices(self._common)
        self._wider_end = (
            len(text) - _previous_smaller_indices(self._common[::-1])[::-1]
        )
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        owner_ranks = owner_ranks.astype(np.min_scalar_type(len(owners)))
        self._first_owner = _RangeMinSparseTable(
            np.repeat(owner_ranks, np.diff(bounds) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        owner_cutoffs: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query passages.

        Passage ``i`` only matches text whose owner is less than ``owner_cutoffs[i]``. Its search stops early once no
        match can reach ``threshold``, so shorter lengths may be reported as 0.
        """
        lengths = np.zeros(len(symbols), np.int32)
        query_start, pos, owner_limit = (
            bounds[:-1],
            bounds[1:] - 1,
            np.searchsorted(self._owners, owner_cutoffs),
        )
        match_len, start, end = (
            np.zeros_like(pos),
            np.zeros_like(pos),
            np.full_like(pos, len(self._common) - 1),
        )
        while (
            active := np.flatnonzero(
                (pos >= query_start) & (match_len + pos - query_start + 1 >= threshold)
            )
        ).size:
            query_start, pos, owner_limit, match_len, start, end = (
                values[active]
                for values in (query_start, pos, owner_limit, match_len, start, end)
            )
            next_start, next_end = self._transform.sorted_rank(
                symbols[pos], np.stack([start, end])
            )
            can_extend = next_start < next_end
            can_extend[can_extend] = (
                self._first_owner.between(next_start[can_extend], next_end[can_extend])
                < owner_limit[can_extend]
            )
            is_resolved = can_extend | (match_len == 0)

            # If a match cannot extend left, fall back to its longest more frequent prefix (the parent LCP interval).
            boundary = np.where(self._common[start] >= self._common[end], start, end)
            match_len = np.where(can_extend, match_len + 1, self._common[boundary])
            start = np.where(can_extend, next_start, self._wider_start[boundary])
            end = np.where(can_extend, next_end, self._wider_end[boundary])
            lengths[pos[is_resolved]] = match_len[is_resolved]
            pos = pos - is_resolved
        return lengths


class _RangeMinSparseTable:
    """Sparse table for range minimum queries, storing the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(
                row[: -(1 << level)], row[1 << level :], out=next_row[: -(1 << level)]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array over its ``len(text) + 1`` boundaries.

    Separators are treated as distinct, so matches never span one and the longest passage bounds the doubling rounds.
    """
    is_separator = text == SEPARATOR
    rank = np.where(
        is_separator, np.cumsum(is_separator), text + is_separator.sum()
    ).astype(np.int32)
    ranks, all_unique = [], False
    while not all_unique:
        prefix_len = 1 << len(ranks)
        ranks.append(rank)
        rank_pairs = rank.astype(np.int64) << 32
        rank_pairs[:-prefix_len] |= rank[prefix_len:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=0) > 0
        rank = np.empty_like(rank)
        all_unique = is_new_rank.all()
        rank[suffix_array] = np.cumsum(is_new_rank, dtype=np.int32)

    lcp = np.zeros(len(text) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]).astype(
            np.int32
        ) << level
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks)))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    nearest = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values)
    while (pending := pending[values[nearest[pending]] >= values[pending]]).size:
        nearest[pending] = nearest[nearest[pending]]
    return nearest
