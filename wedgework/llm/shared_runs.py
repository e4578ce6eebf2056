"""Exact search for contiguous runs of term codes shared between texts and a fixed list of phrases.

Windows are looked up by rolling hash and then verified word by word, so there are no false negatives or positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wedgework.llm.words import lengths_to_offsets, mix64, expand_ranges

PAIRS_AT_ONCE = 1 << 16


class SharedRunFinder(NamedTuple):
    """A rolling-hash index over phrases.

    Phrase ``i`` is ``codes[bounds[i]:bounds[i + 1]]``. ``windows`` maps each window width to its sorted hashes and
    their start offsets.
    """

    codes: np.ndarray
    bounds: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, phrases: Sequence[Sequence[int]], min_words: int) -> SharedRunFinder:
        """Index ``phrases``, none of which may be empty. A run must cover ``min_words`` or a whole shorter phrase."""
        codes = np.fromiter(chain.from_iterable(phrases), np.int32)
        lengths = np.fromiter(map(len, phrases), np.int64)
        offsets = lengths_to_offsets(lengths)
        widths = np.minimum(lengths, min_words)
        prefix_sums = _prefix_hashes(codes)
        windows = {}
        for width in np.unique(widths).tolist():
            starts = expand_ranges(
                offsets[:-1][widths == width], lengths[widths == width] - width + 1
            )
            hashes = prefix_sums[starts + width] - prefix_sums[starts]
            windows[width] = np.sort(hashes), starts[np.argsort(hashes)]
        return cls(codes, offsets, windows)

    def find(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bounded batches of ``text_idx, phrase_idx, first_word, length``, with one row per maximal run.

        Each phrase's runs are yielded in text order.
        """
        if not self.windows:
            return
        prefix_sums = _prefix_hashes(codes)
        for width, (phrase_hashes, starts) in self.windows.items():
            hashes = prefix_sums[width:] - prefix_sums[:-width]
            hits = np.flatnonzero(
                pc.is_in(pa.array(hashes), pa.array(phrase_hashes)).to_numpy(
                    zero_copy_only=False
                )
            )
            low, high = (
                np.searchsorted(phrase_hashes, hashes[hits], side)
                for side in ("left", "right")
            )
            pair_offsets = lengths_to_offsets(high - low)
            for start in range(0, pair_offsets[-1], PAIRS_AT_ONCE):
                hit_idx, offset = _locate_in_ranges(
                    np.arange(start, min(start + PAIRS_AT_ONCE, pair_offsets[-1])),
                    pair_offsets,
                )
                runs = self._follow(
                    codes, offsets, hits[hit_idx], starts[low[hit_idx] + offset]
                )
                yield runs[runs[:, -1] >= width]

    def _follow(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        text_pos: np.ndarray,
        phrase_pos: np.ndarray,
    ) -> np.ndarray:
        """Extend the match at each pair of positions. Pairs that only continue an earlier run get length 0."""
        (text_idx, first_word), (phrase_idx, phrase_word) = _locate_in_ranges(
            text_pos, offsets
        ), _locate_in_ranges(phrase_pos, self.bounds)
        max_lengths = np.minimum(
            offsets[text_idx + 1] - text_pos, self.bounds[phrase_idx + 1] - phrase_pos
        )
        lengths = np.zeros_like(text_pos)
        active = np.flatnonzero(
            (first_word == 0)
            | (phrase_word == 0)
            | (codes[text_pos - 1] != self.codes[phrase_pos - 1])
        )
        while active.size:
            active = active[
                codes[text_pos[active] + lengths[active]]
                == self.codes[phrase_pos[active] + lengths[active]]
            ]
            lengths[active] += 1
            active = active[lengths[active] < max_lengths[active]]
        return np.column_stack([text_idx, phrase_idx, first_word, lengths])


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Return prefix sums of the hashed codes. A window's hash is the difference between two sums."""
    return np.append(np.uint64(0), np.cumsum(mix64(codes.astype(np.uint64) + 1)))


def _locate_in_ranges(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the range containing each position, and the position's offset within that range."""
    range_idx = np.searchsorted(offsets, positions, "right") - 1
    return range_idx, positions - offsets[range_idx]
