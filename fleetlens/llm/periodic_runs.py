"""Finding and collapsing the loops in which a text says the same words over and over.

In a run of period ``q``, each word but the last ``q`` equals the one ``q`` further on. A run has a least length, so
it cannot avoid a grid of positions with that many of these between them. The grids thin out as the period grows, and
add up to a harmonic sum of about ``n log n`` candidates. Each is extended both ways through a
:class:`~fleetlens.llm.recompression.RunLengthGrammar`, which is exact and needs neither hashes nor a suffix array.

Runs never cross documents, so the work is done where the text lies and nothing is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlens.llm.arrays import (
    counts_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    slice_by_size,
    slice_texts,
)
from fleetlens.llm.recompression import BACKWARD, FORWARD, RunLengthGrammar
from fleetlens.llm.tasks import Batches, map_batches
from fleetlens.llm.words import WordSpans

_RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"

# Short texts are batched into a single grammar, up to this many bytes.
_GRAMMAR_BYTES = 2**20
_CANDIDATES_PER_BATCH = 2**18


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Finds runs of at least ``min_length`` words that repeat their smallest period at least ``min_repeats`` times.

    Runs are maximal: extending one in either direction breaks its period. Runs of different periods may overlap or nest.
    """

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_length < 2 or self.min_repeats < 2:
            raise ValueError("a run needs at least two words and two repeats")

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

        Each run has a ``start``, ``length`` and ``period`` in words. Runs are sorted by start, then period.
        ``collapsed`` drops every word past the first period of any run and joins the rest with single spaces.

        Null and empty texts have no words or runs and collapse to an empty string. Long texts are searched in full,
        with no limit on the period. Rows are processed independently, including those with null or duplicate ids.
        Other columns are ignored, and empty input returns no rows.
        """

        def detect_runs(batches: Batches) -> Batches:
            for batch in batches:
                yield from (
                    self._search(batch[row_slice])
                    for row_slice in slice_texts(batch["text"], _GRAMMAR_BYTES)
                )

        runs_df = map_batches(
            docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text"),
            detect_runs,
            _RUNS_SCHEMA,
        )
        return runs_df.withColumn("collapsed", runs_df.collapsed.cast("string"))

    def _search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans(batch["text"])
        starts, ends, periods = self._runs(words)
        run_counts = np.diff(np.searchsorted(starts, words.bounds))
        fields = [
            starts - np.repeat(words.bounds[:-1], run_counts),
            ends - starts,
            periods,
        ]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

        start_counts, end_counts = (
            np.bincount(endpoints, minlength=len(words.starts) + 1)
            for endpoints in (starts + periods, ends)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        retained_words = pa.ListArray.from_arrays(
            counts_to_bounds(keep_mask)[words.bounds], words.strings.filter(keep_mask)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "runs": pa.ListArray.from_arrays(counts_to_bounds(run_counts), runs),
                "collapsed": pc.binary_join(retained_words, b" "),
            }
        )

    def _runs(self, words: WordSpans) -> np.ndarray:
        """Return the starts, ends and periods of all runs in batch-level word offsets, sorted by start and period."""
        # Insert a unique sentinel before and after each text so matches stop at document boundaries.
        word_ids, vocabulary = words.numbered()
        symbols = np.insert(
            word_ids, words.bounds, len(vocabulary) + np.arange(len(words.bounds))
        )
        grammar = RunLengthGrammar(symbols)

        # Build one sampling grid for each text and each period short enough to fit in it.
        max_periods = words.counts // self.min_repeats
        text_indices = bounds_to_run_ids(counts_to_bounds(max_periods))
        periods = concat_ranges(1, max_periods)
        strides = np.maximum(self.min_length, self.min_repeats * periods) - periods
        grid_sizes = (words.counts[text_indices] - periods) // strides

        runs = np.zeros((3, 0), np.int64)
        for grid_slice in slice_by_size(grid_sizes, _CANDIDATES_PER_BATCH):
            text_idx, period, stride = (
                np.repeat(column[grid_slice], grid_sizes[grid_slice])
                for column in (text_indices, periods, strides)
            )
            position = (
                words.bounds[text_idx]
                + text_idx
                + concat_ranges(1, grid_sizes[grid_slice]) * stride
            )
            matches = np.flatnonzero(symbols[position] == symbols[position + period])
            text_idx, period, stride, position = (
                column[matches] for column in (text_idx, period, stride, position)
            )
            backward_len = grammar.extensions(
                position - 1, position + period - 1, BACKWARD
            )
            forward_len = grammar.extensions(position, position + period, FORWARD)
            word_idx = position - text_idx - 1
            new_runs = np.stack(
                [word_idx - backward_len, word_idx + forward_len + period, period]
            )[:, backward_len + forward_len >= stride]
            runs = _deduplicate_runs(np.hstack([runs, new_runs]))
        return runs[:, np.lexsort([runs[2], runs[0]])]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per (start, end). Multiples of a period match the same run (Fine and Wilf, 1965)."""
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, run_bounds(*sorted_runs[:2])[:-1]]
