"""Find maximal repeats in one task's strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import (
    counts_to_bounds,
    flatten_bytes,
    splitmix64,
    sliding_uint64,
    concat_ranges,
    run_bounds,
    slice_by_size,
)

# Sentinel for the start of a string or for differing preceding bytes. In both cases a repeat cannot be extended left.
LEFT_DIVERSE = -1

_OCCURRENCE_BATCH_SIZE = 2**19


class RepeatGroups(NamedTuple):
    """Occurrences grouped by repeat. ``bounds`` holds group offsets into the other arrays, which are per occurrence."""

    bounds: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def compute_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` bytes (at least 8). Each pass doubles the hashed width."""
    hashes = splitmix64(sliding_uint64(data))
    hashed_width = 8
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = (
            hashes[:-step] * (0x9E3779B97F4A7C15 * (2 * hashed_width + 1) % 2**64)
            + hashes[step:]
        )
        hashed_width += step
    return hashes[: max(len(data) - width + 1, 0)]


def find_maximal_repeats(
    strings: pa.Array, copy_counts: np.ndarray, min_length: int
) -> Iterator[RepeatGroups]:
    """Yield every maximal repeat of at least ``min_length`` bytes, with all of its occurrences.

    ``copy_counts`` is the number of identical copies each string represents. No string may be shorter than ``min_length``.
    """
    data, bounds = flatten_bytes(strings)
    suffix_counts = np.diff(bounds) - (min_length - 1)
    string_ids = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    offsets = concat_ranges(0, suffix_counts)
    positions = bounds[string_ids] + offsets
    left_bytes = np.where(offsets == 0, np.int16(LEFT_DIVERSE), data[positions - 1])

    candidates = find_candidate_suffixes(
        compute_window_hashes(data, min_length)[positions],
        left_bytes,
        copy_counts[string_ids],
    )
    text = data.tobytes()
    suffixes = [
        text[start:end]
        for start, end in zip(
            positions[candidates].tolist(), bounds[string_ids[candidates] + 1].tolist()
        )
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffix_array, suffixes = candidates[order], [suffixes[index] for index in order]

    # A suffix of a duplicated string forms its own interval, with a depth equal to its length.
    leaf_depths = np.where(
        copy_counts[string_ids[suffix_array]] > 1,
        bounds[string_ids[suffix_array] + 1] - positions[suffix_array],
        0,
    )
    lcp = [common_prefix_length(*pair, min_length) for pair in pairwise(suffixes)]
    intervals = iter_left_diverse_intervals(
        [*lcp, 0], left_bytes[suffix_array].tolist(), leaf_depths.tolist()
    )
    lengths, start_ranks, sizes = np.fromiter(intervals, (np.int64, 3)).T
    for batch_slice in slice_by_size(sizes, _OCCURRENCE_BATCH_SIZE):
        occurrences = suffix_array[
            concat_ranges(start_ranks[batch_slice], sizes[batch_slice])
        ]
        yield RepeatGroups(
            counts_to_bounds(sizes[batch_slice]),
            string_ids[occurrences],
            offsets[occurrences],
            np.repeat(lengths[batch_slice], sizes[batch_slice]),
        )


def iter_left_diverse_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int], leaf_depths: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield (depth, start rank, size) for each left-diverse interval.

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i`` and ``i + 1``, and ``left_bytes[i]`` is the
    byte before suffix ``i``. The stack holds the open intervals, each with the byte that precedes all of its suffixes
    so far, or ``LEFT_DIVERSE`` if they differ.
    """
    stack = [(0, 0, LEFT_DIVERSE)]
    for rank, (next_lcp, left_byte, leaf_depth) in enumerate(
        zip(lcp, left_bytes, leaf_depths)
    ):
        start_rank = rank
        if leaf_depth > stack[-1][0]:
            stack.append((leaf_depth, rank, left_byte))
        while stack[-1][0] > next_lcp:
            depth, start_rank, interval_byte = stack.pop()
            if left_byte != interval_byte or left_byte == LEFT_DIVERSE:
                left_byte = LEFT_DIVERSE
                yield depth, start_rank, rank + 1 - start_rank
        depth, top_start_rank, interval_byte = stack[-1]
        if depth < next_lcp:
            stack.append((next_lcp, start_rank, left_byte))
        elif left_byte != interval_byte:
            stack[-1] = (depth, top_start_rank, LEFT_DIVERSE)


def find_candidate_suffixes(
    prefix_hashes: np.ndarray, left_bytes: np.ndarray, copy_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of the suffixes that need sorting: those whose prefix is repeated and left-diverse.

    Hash collisions can only add false positives.
    """
    order = np.argsort(prefix_hashes)
    bounds = run_bounds(prefix_hashes[order])
    min_left, max_left = (
        ufunc.reduceat(left_bytes[order], bounds[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    is_repeated = np.add.reduceat(copy_counts[order], bounds[:-1]) > 1
    return order[
        np.repeat(
            is_repeated & ((min_left != max_left) | (min_left == LEFT_DIVERSE)),
            np.diff(bounds),
        )
    ]


def common_prefix_length(first: bytes, second: bytes, min_length: int) -> int:
    """Return the length of the longest common prefix, or 0 if it is shorter than ``min_length``."""
    if first[:min_length] != second[:min_length]:
        return 0
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8
