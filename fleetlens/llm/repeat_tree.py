"""Longest common prefix (LCP) interval tree over suffixes that are too long to shuffle, built from coarse to fine.

This is sparse suffix sorting (I, Kärkkäinen and Kempa, 2014) with a radix of 32. The tree is a table of *edges*. An
edge leaves a ``node`` at some ``depth`` and aggregates all suffixes below it: it stores the first suffix's position
and text ``size``, the suffix count (``copies``), and the preceding byte (``left``) if all suffixes share it.

Each pass reads fixed-size blocks from every edge and sorts a node's edges by their block hashes. A stack-based scan of
the sorted array then inserts a node wherever adjacent edges share a prefix. The next pass does the same within the
first mismatching block, and the final pass compares raw bytes. The cost therefore scales with the number of suffixes,
not with repeat length or the number of matching pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    columns,
    flatten_bytes,
    bounds_to_run_ids,
    concat_ranges,
    slice_texts,
)
from fleetlens.llm.suffix_array import (
    LEFT_DIVERSE,
    common_prefix_length,
    compute_window_hashes,
)
from fleetlens.llm.tasks import Batches, chunks, map_batches, schema_to_ddl
from fleetlens.operators.bloom import bloom_prefilter
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import (
    Lookup,
    join_lookups,
    get_input_bytes,
    get_shuffle_partitions,
)
from fleetlens.storage.scratch import materialize, materialize_bucketed

# Takes concatenated text bytes and returns a function mapping (suffix starts, depths, text ends) to suffix keys.
KeyReader = Callable[
    [np.ndarray], Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Array]
]

_TEXT_KEY = ["doc_id", "variant"]
_POSITION_COLUMNS = [*_TEXT_KEY, "start"]
_EDGE_COLUMNS = [*_POSITION_COLUMNS, "size", "copies", "left"]

_MIN_BLOCK_SIZE = 64
_RADIX = 32
_EDGES_PER_BATCH = 2**12
_BYTES_PER_BUCKET = 2**25


class BucketedTexts:
    """Texts (``doc_id``, ``variant``, ``bytes``) in a bucketed table, so repeated joins do not reshuffle them."""

    def __init__(self, texts: DataFrame):
        self._buckets = max(
            get_shuffle_partitions(texts.sparkSession),
            get_input_bytes(texts) // _BYTES_PER_BUCKET,
        )
        distinct = texts.repartition(self._buckets, *_TEXT_KEY).dropDuplicates(
            _TEXT_KEY
        )
        self._texts = materialize_bucketed(distinct, _TEXT_KEY, self._buckets)

    def with_keys(self, suffixes: DataFrame, reader: KeyReader) -> DataFrame:
        """Deduplicate suffixes (rows with a position and ``depth``) and add a ``key``. Each text is joined only once."""
        value_columns = [name for name in suffixes.columns if name not in _TEXT_KEY]

        def read_keys(batches: Batches) -> Batches:
            for texts in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_texts(batch["bytes"])
            ):
                data, bounds = flatten_bytes(texts["bytes"])
                rows, read = pa.RecordBatch.from_struct_array(
                    texts["rows"].flatten()
                ), reader(data)
                row_text_idx = bounds_to_run_ids(
                    counts_to_bounds(texts["rows"].value_lengths().to_numpy())
                )
                for offset in range(0, len(rows), _EDGES_PER_BATCH):
                    chunk, text_idx = (
                        column[offset : offset + _EDGES_PER_BATCH]
                        for column in (rows, row_text_idx)
                    )
                    starts, depths = columns(chunk, "start", "depth")
                    keys = read(bounds[text_idx] + starts, depths, bounds[text_idx + 1])
                    text_keys = texts.select(_TEXT_KEY).take(text_idx)
                    yield pa.record_batch(
                        [*text_keys.columns, *chunk.columns, keys],
                        [*_TEXT_KEY, *value_columns, "key"],
                    )

        partitioned = suffixes.repartition(self._buckets, *_TEXT_KEY)
        by_text = partitioned.groupBy(_TEXT_KEY).agg(
            F.collect_set(F.struct(*value_columns)).alias("rows")
        )
        joined = by_text.withColumn("rows", F.sort_array("rows")).join(
            self._texts.hint("merge"), _TEXT_KEY
        )
        return map_batches(
            joined,
            read_keys,
            f"{schema_to_ddl(suffixes.select(*_TEXT_KEY, *value_columns))}, key binary",
        )


class RepeatTree:
    """Find the maximal repeats in ``texts`` that begin at the candidate positions in ``starts``.

    Each start has a position, its text's ``size``, the preceding byte (``left``), and a hash of its first
    ``min_length`` bytes (``node``). ``starts`` must include every position of each node it contains. Duplicate rows
    count once.
    """

    def __init__(self, texts: BucketedTexts, starts: DataFrame, min_length: int):
        self._texts = texts
        self._suffixes = materialize(
            starts.selectExpr("*", "1L AS copies", f"{min_length}L AS depth")
        )

    def repeats(self) -> DataFrame:
        """Return one row per repeat: the position of its first occurrence, its ``length`` and ``occurrences`` count."""
        block_sizes = [_MIN_BLOCK_SIZE]
        max_suffix_length = self._suffixes.selectExpr(
            "zeroifnull(max(size - start))"
        ).first()[0]
        while block_sizes[0] * _RADIX < max_suffix_length:
            block_sizes.insert(0, block_sizes[0] * _RADIX)
        edges = candidate_edges = self._suffixes
        for block in block_sizes:
            # Edges with less than one block of text remaining pass through unchanged.
            has_block = F.expr(f"size - start - depth >= {block}")
            edges = union_by_name(
                [
                    edges.filter(~has_block),
                    materialize(
                        self._refined(candidate_edges.filter(has_block), block)
                    ),
                ]
            )
            candidate_edges = bloom_prefilter(
                edges, materialize(_left_diverse_nodes(edges).select("node")), ["node"]
            )
        return _left_diverse_nodes(self._refined(candidate_edges, 1)).selectExpr(
            "first.*", "depth AS length", "occurrences"
        )

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence: its position, and the repeat's ``length`` and ``first`` position."""
        repeats = materialize(self.repeats().withColumnRenamed("length", "depth"))
        suffixes = self._suffixes.select(*_POSITION_COLUMNS, "node")
        depths = materialize(
            repeats.join(suffixes, _POSITION_COLUMNS).select("node", "depth").distinct()
        )
        candidates = join_lookups(suffixes, Lookup(depths, "node"), how="inner")
        prefixes = materialize(
            self._texts.with_keys(candidates, _make_digest_reader).dropna()
        )
        first_occurrences = materialize(
            prefixes.join(repeats, [*_POSITION_COLUMNS, "depth"]).select(
                "key", F.struct(*_POSITION_COLUMNS).alias("first")
            )
        )
        return join_lookups(
            prefixes, Lookup(first_occurrences, "key"), how="inner"
        ).selectExpr("first", "depth AS length", *_POSITION_COLUMNS)

    def _refined(self, edges: DataFrame, block: int) -> DataFrame:
        """Run one refinement pass, inserting a node wherever sibling edges share a prefix of whole blocks."""
        keyed = self._texts.with_keys(
            edges.select("node", "depth", *_EDGE_COLUMNS),
            partial(_make_block_reader, size=block),
        )
        # Only edges with the same first block can share a new node, so the others need not be co-partitioned.
        digit = 8 if block > 1 else 1
        partition_key = F.expr(
            f"if(length(key) = 0, xxhash64(doc_id, start), xxhash64(substring(key, 1, {digit})))"
        )
        sorted_edges = keyed.repartition("node", partition_key).sortWithinPartitions(
            "node", "key"
        )
        schema = ", ".join(f"{name} long" for name in [*_EDGE_COLUMNS, "node", "depth"])
        scanned = map_batches(
            sorted_edges,
            partial(_scan, block=block, digit=digit),
            f"{schema}, prefix binary",
        )
        node = F.expr("if(length(prefix) = 0, node, xxhash64(node, depth, prefix))")
        return scanned.withColumns(
            {"node": node, "variant": F.col("variant").cast("int")}
        ).drop("prefix")


def _left_diverse_nodes(edges: DataFrame) -> DataFrame:
    """Return branching nodes whose suffixes differ in their preceding byte. Only these can lead to a maximal repeat."""
    return (
        edges.groupBy("node", "depth")
        .agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
            F.sum("copies").alias("occurrences"),
            F.expr(
                f"count(*) > 1 AND (min(left) != max(left) OR min(left) = {LEFT_DIVERSE}) AS is_maximal"
            ),
        )
        .filter("is_maximal")
    )


def byte_before_and_prefix(data: np.ndarray) -> Callable:
    """Return a key reader for the preceding byte (undefined at the start of a text) and the next ``depth`` bytes."""
    return lambda starts, depths, _: to_binary_array(
        data[concat_ranges(starts - 1, depths + 1)], counts_to_bounds(depths + 1)
    )


def _make_block_reader(data: np.ndarray, size: int) -> Callable:
    digits, max_digits = (
        (compute_window_hashes(data, size), _RADIX)
        if size > 1
        else (data, _MIN_BLOCK_SIZE)
    )

    def read(starts: np.ndarray, depths: np.ndarray, ends: np.ndarray) -> pa.Array:
        counts = np.minimum((ends - starts - depths) // size, max_digits)
        return to_binary_array(
            digits[
                np.repeat(starts + depths, counts) + size * concat_ranges(0, counts)
            ],
            counts_to_bounds(counts),
        )

    return read


def _make_digest_reader(data: np.ndarray) -> Callable:
    def read(starts: np.ndarray, depths: np.ndarray, ends: np.ndarray) -> pa.Array:
        spans = zip(starts.tolist(), (starts + depths).tolist(), ends.tolist())
        digests = [
            sha256(data[start:stop]).digest()[:16] if stop <= end else None
            for start, stop, end in spans
        ]
        return pa.array(digests, pa.binary())

    return read


def _scan(batches: Batches, block: int, digit: int) -> Batches:
    """Yield each input edge and an edge per new node, with the ``prefix`` from the original node to its new parent."""
    rows = chain.from_iterable(
        zip(
            *(
                column.tolist()
                for column in columns(batch, "node", "depth", "key", *_EDGE_COLUMNS)
            )
        )
        for batch in batches
    )
    edges = (
        (*edge, node, depth + len(prefix) // digit * block, prefix)
        for (node, depth), siblings in groupby(rows, itemgetter(0, 1))
        for prefix, edge in _iter_lcp_intervals(
            ((row[2], row[3:]) for row in siblings), digit
        )
    )
    for chunk in chunks(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))),
            [*_EDGE_COLUMNS, "node", "depth", "prefix"],
        )


def _iter_lcp_intervals(
    edges: Iterator[tuple[bytes, tuple]], digit: int
) -> Iterator[tuple[bytes, tuple]]:
    """Traverse the LCP intervals of key-sorted edges bottom-up, yielding ``(parent prefix, edge)`` pairs.

    The stack holds only the open intervals, each with its depth and a running aggregate of its edges.
    """
    stack = []
    for (key, edge), (next_key, _) in pairwise(chain(edges, [(b"", None)])):
        lcp = common_prefix_length(key, next_key, digit) // digit * digit
        while stack and stack[-1][0] > lcp:
            depth, interval_stats = stack.pop()
            yield key[:depth], edge
            edge = _merge_edge_stats(interval_stats, edge)
        yield key[:lcp], edge
        if stack and stack[-1][0] == lcp:
            edge = _merge_edge_stats(stack.pop()[1], edge)
        stack.append((lcp, edge))


def _merge_edge_stats(edge: tuple, other_edge: tuple) -> tuple:
    (*position, copies, left), (*other_position, other_copies, other_left) = (
        edge,
        other_edge,
    )
    return (
        *min(position, other_position),
        copies + other_copies,
        left if left == other_left else LEFT_DIVERSE,
    )
