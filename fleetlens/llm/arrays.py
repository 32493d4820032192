"""NumPy and Arrow idioms for the work that operators do inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so that temporary arrays stay in the processor's cache.
SLICE_BYTES = 2**18


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start, as many as its count, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all keys stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changes)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers or flags; 0 for an empty run."""
    return np.diff(counts_to_bounds(values)[bounds])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices of a total size up to ``limit``. A larger element gets a slice of its own."""
    bounds, start = counts_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the bounds of each. A null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of values, without copying them."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts that hold about ``size`` bytes, and no more rows than that."""
    return slice_by_size(np.diff(flatten_bytes(texts)[1]) + 1, size)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Numeric columns without nulls, as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
