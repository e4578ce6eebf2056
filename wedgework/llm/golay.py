"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, so flipping one bit leaves it within distance 4
of that codeword. List decoding with radius 4, which returns one or six codewords, therefore gives a shared codeword
for any two words that differ in at most one bit.

Each fingerprint is split into three segments. If two fingerprints differ in two bits, some segment is identical and
its cyclic successor differs in at most one bit. Each key combines an exact segment with one codeword of its successor.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2
CODE_BITS, DATA_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0xC75
LIST_RADIUS, LIST_SIZE = 4, 6
N_SEGMENTS = 3


class GolayDecoder:
    """List decoder backed by a lookup table from each syndrome to its error patterns of up to four bits."""

    def __init__(self):
        error_positions = (
            bits
            for weight in range(LIST_RADIUS + 1)
            for bits in combinations(range(CODE_BITS), weight)
        )
        patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
        self._errors = np.zeros((1 << CHECK_BITS, LIST_SIZE), np.int64)
        self._n_errors = np.zeros(1 << CHECK_BITS, np.int64)
        for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
            self._errors[syndrome, self._n_errors[syndrome]] = pattern
            self._n_errors[syndrome] += 1

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return a row per 23-bit word with the 12-bit indices of codewords within distance 4, padded with -1."""
        syndromes = _compute_syndromes(words)
        indices = (words[:, None] ^ self._errors[syndromes]) >> CHECK_BITS
        return np.where(
            np.arange(LIST_SIZE) < self._n_errors[syndromes, None], indices, -1
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of keys per fingerprint, padded with -1. Pairs within ``MAX_DISTANCE`` bits share a key."""
        unsigned = fingerprints.astype(np.uint64)
        segments = [
            (unsigned >> n * CODE_BITS & (1 << CODE_BITS) - 1).astype(np.int64)
            for n in range(N_SEGMENTS)
        ]
        prefixes = [
            (n << CODE_BITS | segment[:, None]) << DATA_BITS
            for n, segment in enumerate(segments)
        ]
        successors = segments[1:] + segments[:1]
        return np.hstack(
            [
                prefix | self.nearby_codewords(successor)
                for prefix, successor in zip(prefixes, successors)
            ]
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, treated as a polynomial over GF(2), modulo the generator polynomial."""
    for shift in reversed(range(DATA_BITS)):
        words = words ^ (words >> shift + CHECK_BITS & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words
