"""Vectorized word splitting and n-gram hashing. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    flatten_bytes,
    splitmix64,
    sliding_uint64,
    bounds_to_run_ids,
    concat_ranges,
    slice_texts,
)
from fleetlens.llm.tasks import make_arrow_udf

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans:
    """Word positions in a batch of texts. ``starts`` and ``ends`` index ``data``; ``bounds`` delimits each text's words."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = self._in_word()
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self._forced_breaks()] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def _in_word(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def _forced_breaks(self) -> np.ndarray:
        return self.text_bounds

    @cached_property
    def strings(self) -> pa.Array:
        """The bytes of each word."""
        return to_binary_array(
            self.data[self._in_word()], counts_to_bounds(self.ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return (indices, vocabulary). Only identical words share an index."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte blocks."""
        block_counts = (self.ends - self.starts + 7) // 8
        block_indices = concat_ranges(0, block_counts)
        positions = np.repeat(self.starts, block_counts) + 8 * block_indices
        remaining_bytes = np.repeat(self.ends, block_counts) - positions
        blocks = (
            sliding_uint64(self.data)[positions]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return np.add.reduceat(
            splitmix64(blocks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO),
            counts_to_bounds(block_counts)[:-1],
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word n-gram, and the offsets that delimit each text's n-grams.

        A text with fewer than ``n`` words has a single n-gram of all its words. A text with no words has none.
        """
        # Zero-pad after each text so that n-grams do not cross text boundaries.
        padded_hashes = np.zeros(
            len(self.starts) + (len(self.counts) + 1) * (n - 1), np.uint64
        )
        padded_hashes[
            np.arange(len(self.starts)) + bounds_to_run_ids(self.bounds) * (n - 1)
        ] = self.hashes
        window_hashes = np.zeros(len(padded_hashes) - (n - 1), np.uint64)
        for offset in range(n):
            window_hashes *= _GOLDEN_RATIO
            window_hashes += padded_hashes[offset : offset + len(window_hashes)]
        ngram_counts = np.maximum(self.counts - (n - 1), self.counts > 0)
        text_starts = self.bounds[:-1] + np.arange(len(ngram_counts)) * (n - 1)
        return splitmix64(
            window_hashes[concat_ranges(text_starts, ngram_counts)]
        ), counts_to_bounds(ngram_counts)


def word_count(text: Column | str) -> Column:
    """Count the words in each text. Returns 0 for null."""

    @make_arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    WordSpans(texts[batch_slice]).counts
                    for batch_slice in slice_texts(texts)
                ]
            )
        )

    return count_words(text)


def split_into_word_chunks(text_col: str, size: int) -> Column:
    """Split each text into chunks of ``size`` words. The last chunk may be shorter.

    Concatenating the chunks restores the text. A null text produces a single null chunk.
    """

    def split_batch(texts: pa.Array) -> Iterator[list[bytes] | None]:
        words = WordSpans(texts)
        for (word_start, word_end), (byte_start, byte_end) in zip(
            pairwise(words.bounds), pairwise(words.text_bounds)
        ):
            split_points = [
                byte_start,
                *words.starts[word_start + size : word_end : size],
                byte_end,
            ]
            yield (
                [
                    words.data[start:end].tobytes()
                    for start, end in pairwise(split_points)
                ]
                if len(split_points) > 2
                else None
            )

    @make_arrow_udf("array<binary>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text_chunks
                for batch_slice in slice_texts(texts)
                for text_chunks in split_batch(texts[batch_slice])
            ],
            pa.list_(pa.binary()),
        )

    # Only texts long enough to exceed ``size`` words are sent to Python, and only those that were split are sent back.
    chunks = split_texts(F.when(F.octet_length(text_col) > 2 * size, F.col(text_col)))
    return F.coalesce(chunks.cast("array<string>"), F.array(text_col))
