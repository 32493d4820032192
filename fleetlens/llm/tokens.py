"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    concat_ranges,
    slice_texts,
)
from fleetlens.llm.tasks import make_arrow_udf
from fleetlens.llm.words import WordSpans

# Concatenated token ids, and the offsets that delimit each text's ids.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Number of words whose token ids each worker caches, at about 40 bytes per word. Does not affect results.
_WORD_CACHE_SIZE = 2**20

_WORD_BATCH_BYTES = 2**22
_TEXT_BATCH_BYTES = 2**15
_WORDS_PER_LINE = 64


class Tokenizer:
    """A tokenizer loaded from a local JSON file and shipped to the executors. Appends ``end_id`` to each document.

    Set ``by_word`` if the tokenizer drops whitespace and never merges a letter with a period or comma. Each
    distinct word is then encoded once, which is several times faster. As a check, one text per slice is also
    encoded whole, and a mismatch raises an error.
    """

    def __init__(self, path: str | os.PathLike, end_id: int, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        max_id = max(
            end_id,
            *tokenizers.Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def ids(self, text_col: str) -> Column:
        """Return each text's token ids plus the end id, packed as binary ``id_type`` values. Null is treated as empty."""

        @make_arrow_udf("binary")
        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = pa.concat_arrays(
                [
                    self._encode(texts[batch_slice])
                    for batch_slice in slice_texts(texts, _WORD_BATCH_BYTES)
                ]
            )
            # Otherwise Arrow retains its hash table memory for the worker's lifetime, through all later stages.
            pa.default_memory_pool().release_unused()
            return ids

        return encode_texts(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(self._definition)
        ids, bounds = encoder.by_word(texts) if self._by_word else encoder.whole(texts)
        if self._by_word and not np.array_equal(
            ids[: bounds[1]], encoder.whole(texts[:1])[0]
        ):
            raise ValueError(
                "this tokenizer gives other ids word by word; turn by_word off"
            )
        terminated_ids = np.insert(ids.astype(self.id_type), bounds[1:], self._end_id)
        return to_binary_array(terminated_ids, bounds + np.arange(len(bounds)))


class _Encoder:
    """Per-worker tokenizer that caches the ids of the first words it sees, which soon include the frequent ones."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._known = _concat_encoded([])
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._last_ids = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token.endswith(suffix or ())
        ]

    def whole(self, texts: pa.Array) -> EncodedBatch:
        return _concat_encoded(
            self._encode_slice(texts[batch_slice])
            for batch_slice in slice_texts(texts, _TEXT_BATCH_BYTES)
        )

    def _encode_slice(self, texts: pa.Array) -> EncodedBatch:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )

    def _in_lines(self, words: pa.Array) -> EncodedBatch:
        """Encode alphabetic words joined into lines, at half the cost, if each has exactly one end-of-word token."""
        if self._last_ids and len(words):
            lines = pa.ListArray.from_arrays(
                [*range(0, len(words), _WORDS_PER_LINE), len(words)], words
            )
            ids, _ = self.whole(pc.binary_join(lines, b" "))
            word_ends = np.flatnonzero(np.isin(ids, self._last_ids)) + 1
            if len(word_ends) == len(words):
                return ids, np.concatenate([[0], word_ends])
        return self.whole(words)

    def by_word(self, texts: pa.Array) -> EncodedBatch:
        words = _PunctuationSplitWords(texts)
        word_ids, vocabulary = words.numbered()
        cache_to_vocab = (
            pc.index_in(self._words, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        vocab_to_cache = np.full(len(vocabulary) + 1, -1)
        vocab_to_cache[cache_to_vocab] = np.arange(len(cache_to_vocab))
        misses = np.flatnonzero(vocab_to_cache[:-1] < 0)
        is_alpha = np.array(
            [
                word.decode(errors="replace").isalpha()
                for word in vocabulary.take(misses).tolist()
            ],
            bool,
        )
        alpha_misses = misses[is_alpha]
        other_misses = misses[~is_alpha]
        misses = np.concatenate([alpha_misses, other_misses])
        vocab_to_cache[misses] = len(self._words) + np.arange(len(misses))
        encoded = self._in_lines(vocabulary.take(alpha_misses)), self.whole(
            vocabulary.take(other_misses)
        )
        ids, bounds = _concat_encoded([self._known, *encoded])
        if (
            len(self._words) < _WORD_CACHE_SIZE
            and self._words.nbytes < 32 * _WORD_CACHE_SIZE
        ):
            self._words, self._known = pa.concat_arrays(
                [self._words, vocabulary.take(misses)]
            ), (ids, bounds)
        starts = bounds[vocab_to_cache[:-1]]
        ends = bounds[vocab_to_cache[:-1] + 1]
        token_counts = (ends - starts)[word_ids]
        return (
            ids[concat_ranges(starts[word_ids], token_counts)],
            counts_to_bounds(token_counts)[words.bounds],
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


class _PunctuationSplitWords(WordSpans):
    """Word spans that also split before a period or comma that follows a lowercase ASCII letter."""

    def _forced_breaks(self) -> np.ndarray:
        punct_positions = np.flatnonzero(
            (self.data == ord(".")) | (self.data == ord(","))
        )
        prev_bytes = self.data[punct_positions - 1]
        return np.concatenate(
            [
                self.text_bounds,
                punct_positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))],
            ]
        )


def _concat_encoded(batches: Iterable[EncodedBatch]) -> EncodedBatch:
    ids, bounds = zip((np.zeros(0, np.uint32), np.zeros(1, np.int64)), *batches)
    return np.concatenate(ids), counts_to_bounds(
        np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
    )
