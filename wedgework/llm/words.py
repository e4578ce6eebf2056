"""Utilities for tokenizing and hashing Arrow text batches inside tasks, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Peak memory is a small multiple of this size or of the longest text, whichever is larger.
TARGET_BATCH_BYTES = 3 << 20
CACHED_WORDS, LONGEST_CACHED_WORD = 1 << 18, 64

T = TypeVar("T")
TextKernel = Callable[[pa.Array], pa.Array]


def make_text_udf(
    make_kernel: Callable[[], TextKernel], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over a text column. Each task calls ``make_kernel`` once; nulls become empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for chunk in _pieces(texts):
                yield kernel(texts[chunk].fill_null(""))

    return F.arrow_udf(apply, result_type)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about ``TARGET_BATCH_BYTES`` in its ``text`` column."""
    for batch in batches:
        for chunk in _pieces(batch["text"]):
            yield batch[chunk]


def _pieces(texts: pa.Array) -> list[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // TARGET_BATCH_BYTES, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def cached_per_word(function: Callable[[str], T]) -> Callable[[str], T]:
    """Wrap ``function`` in an LRU cache. Very long words bypass the cache to keep memory bounded."""
    cached = lru_cache(CACHED_WORDS)(function)
    return lambda word: (
        cached(word) if len(word) <= LONGEST_CACHED_WORD else function(word)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into ``(words, offsets)``, where text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's dictionary index and the dictionary of distinct words."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    codes, dictionary = dictionary_encode_words(words)
    hashes = map(
        xxhash.xxh3_64_intdigest,
        dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(dictionary))[codes]


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the output of ``split_words`` back into texts, with a single space between words."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words.cast(pa.string())), " "
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``start:start + length``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
