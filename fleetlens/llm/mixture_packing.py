"""Pack tokens into context windows that each match the target source mixture.

Each source is a queue of documents. Deficit round-robin (Shreedhar and Varghese, 1996) interleaves the queues into
one token stream, which is split into windows. Each round credits a queue with its share of a window. The queue then
emits as many whole tokens as its credit covers and carries the remainder, its *deficit*, into the next round.

A queue's cumulative credit depends only on the number of rounds. Each task can therefore compute the deficits at
its first window independently, and the parallel output is identical to a sequential run. Scheduling uses only the
document lengths. The token ids are shuffled once and then split into chunks according to the schedule.
"""

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    columns,
    flatten_bytes,
    concat_ranges,
    run_bounds,
)
from fleetlens.llm.tasks import Batches, map_batches, map_groups
from fleetlens.llm.tokens import Tokenizer
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.joins import (
    NullSafeLookup,
    join_lookups,
    get_shuffle_partitions,
)
from fleetlens.operators.ordering import aggregate_preceding_rows
from fleetlens.storage.scratch import materialize

_COPIES_PER_BATCH = 2**20

_ASSIGNMENT_SCHEMA = "task long, queue long, ahead long, row_no long"
_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset")
_CHUNKS_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


class Queues(NamedTuple):
    """Each queue's token count and per-round credit, which is ``quantum / unit`` tokens."""

    sizes: list[int]
    quanta: list[int]
    unit: int

    def sent_after(self, rounds: int) -> list[int]:
        return [
            min(size, rounds * quantum // self.unit)
            for size, quantum in zip(self.sizes, self.quanta)
        ]

    def round_of(self, queue: int, token_idx: int) -> int:
        """Return the 1-based round in which a queue emits the given token."""
        return -(-(token_idx + 1) * self.unit // self.quanta[queue])

    def position(self, queue: int, token_idx: int) -> int:
        """Return the token's 0-based position in the interleaved stream."""
        rounds = self.round_of(queue, token_idx)
        return (
            sum(self.sent_after(rounds)[:queue])
            + token_idx
            + sum(self.sent_after(rounds - 1)[queue + 1 :])
        )

    def stretches(self, queue: int, token_indices: np.ndarray, size: int) -> np.ndarray:
        """Return the index of the ``size``-token stream segment that contains each given token of a queue.

        Queues are served in order, so tokens between two tokens of the same segment need no position lookup.
        """
        unique_indices, inverse = np.unique(token_indices, return_inverse=True)
        segments = np.empty_like(unique_indices)
        segments[[0, -1]] = [
            self.position(queue, token_idx) // size
            for token_idx in unique_indices[[0, -1]].tolist()
        ]
        stack = [(0, len(unique_indices) - 1)]
        while stack:
            low, high = stack.pop()
            if segments[low] == segments[high]:
                segments[low:high] = segments[low]
            elif (middle := (low + high) // 2) > low:
                segments[middle] = (
                    self.position(queue, int(unique_indices[middle])) // size
                )
                stack += [(low, middle), (middle, high)]
        return segments[inverse]


class DeficitRoundRobin:
    """Deficit round-robin scheduler, initialized to its state after the first ``position`` tokens of the stream."""

    def __init__(self, queues: Queues, position: int):
        last_round = max(
            queues.round_of(queue, size - 1) for queue, size in enumerate(queues.sizes)
        )
        rounds = (
            bisect_right(
                range(last_round + 1),
                position,
                key=lambda n_rounds: sum(queues.sent_after(n_rounds)),
            )
            - 1
        )
        self.sent = queues.sent_after(rounds)
        self._deficits = [
            rounds * quantum - sent * queues.unit
            for quantum, sent in zip(queues.quanta, self.sent)
        ]
        self._queues = queues
        self._turn = len(queues.sizes)
        self.fill(position - sum(self.sent))

    def fill(self, budget: int) -> list[int]:
        """Schedule the next ``budget`` tokens and return each queue's cumulative ``sent`` count."""
        sizes, _, unit = self._queues
        budget = min(budget, sum(sizes) - sum(self.sent))
        while budget:
            if self._turn == len(sizes):
                self._start_round(budget)
            queue = self._turn
            n_eligible = min(
                self._deficits[queue] // unit, sizes[queue] - self.sent[queue]
            )
            n_tokens = min(n_eligible, budget)
            self._deficits[queue] -= n_tokens * unit
            self.sent[queue] += n_tokens
            budget -= n_tokens
            # A turn interrupted by a window boundary resumes in the next window.
            self._turn += n_tokens == n_eligible
        return list(self.sent)

    def _start_round(self, budget: int) -> None:
        """Credit as many rounds at once as are guaranteed to fit, since rounds shrink as queues are exhausted."""
        sizes, quanta, unit = self._queues
        active_quanta = [
            quantum
            for quantum, size, sent in zip(quanta, sizes, self.sent)
            if sent < size
        ]
        rounds = max(1, (budget - len(active_quanta)) * unit // sum(active_quanta))
        self._deficits = [
            deficit + rounds * quantum
            for deficit, quantum in zip(self._deficits, quanta)
        ]
        self._turn = 0


@dataclass(frozen=True)
class MixturePacker:
    """Packs every token exactly once into sequences of ``window`` tokens. Only the last sequence can be shorter.

    By default, each source's target is its share of all tokens, the only mixture that holds through the final
    window. The ``max_queues`` largest sources then get a dedicated queue, and the rest share one. ``weights``
    overrides the targets with an integer weight per source, and ``other_weight`` applies to the shared queue of
    unlisted sources. When a queue is exhausted, its share is redistributed proportionally among the others.

    Documents are queued in a pseudorandom order derived from ``seed`` and their ids. The result is independent of
    both the input partitioning and ``windows_per_task``.
    """

    window: int = 4096
    weights: Mapping[str | None, int] | None = None
    other_weight: int = 1
    max_queues: int = 256
    windows_per_task: int = 1024
    seed: int = 0

    def __post_init__(self):
        settings = [
            self.window,
            self.other_weight,
            self.max_queues,
            self.windows_per_task,
        ]
        if not all(
            isinstance(value, int) and value > 0
            for value in [*settings, *(self.weights or {}).values()]
        ):
            raise ValueError(
                "the window, the weights and the numbers of queues and windows must be positive integers"
            )

    def pack(self, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Tokenize ``docs`` (``doc_id``, ``source``, ``text``), split them into chunks and assign these to sequences.

        Returns one row per chunk: ``doc_id``, ``source``, ``doc_tokens``, ``start`` and ``length`` (within the
        document), ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian uint32 token ids).

        Null or empty text yields only the EOS token, and long text spans as many sequences as needed. A null source
        is treated as a regular source. Rows with null or duplicate ids are packed too: ties are ordered by a hash of
        their tokens, and exact duplicates are spread across their queue. Other columns are ignored, and empty input
        returns no rows.
        """
        token_ids = tokenizer.ids("text").alias("ids")
        tokenized_df = materialize(
            docs.select(
                F.col("doc_id").cast("long"), F.col("source").cast("string"), token_ids
            ).selectExpr(
                "*",
                f"length(ids) div {tokenizer.id_type.itemsize} AS doc_tokens",
                f"xxhash64({self.seed}, doc_id, source, ids) AS draw",
                "monotonically_increasing_id() AS row_no",
            )
        )
        placements_df = self._schedule(
            _shuffle_duplicates(
                tokenized_df.select("row_no", "source", "doc_tokens", "draw")
            )
        )
        by_row_df = placements_df.groupBy("row_no").agg(
            F.sort_array(F.collect_list(F.struct(*_PLACEMENT_COLUMNS))).alias("places")
        )
        joined_df = tokenized_df.join(by_row_df, "row_no").select(
            "doc_id", "source", "doc_tokens", "places", "ids"
        )
        return map_batches(
            joined_df,
            partial(_split_into_chunks, id_type=tokenizer.id_type),
            _CHUNKS_SCHEMA,
        )

    def _schedule(self, docs: DataFrame) -> DataFrame:
        """Return the ``row_no`` and placement columns of every chunk."""
        dedicated_sources, queues = self._queues(docs)
        queue_ids_df = create_literal_df(
            docs.sparkSession, enumerate(dedicated_sources), "queue long, source string"
        )
        queued_df = join_lookups(docs, NullSafeLookup(queue_ids_df, "source")).fillna(
            len(dedicated_sources), ["queue"]
        )
        # Bucket each queue's prefix sum by the leading bits of the hash to spread a skewed source across all tasks.
        bucket = F.shiftright(
            "draw", 62 - get_shuffle_partitions(docs.sparkSession).bit_length()
        )
        lengths_df = queued_df.selectExpr(
            "row_no", "queue", "draw", "doc_tokens", "doc_tokens AS ahead"
        )
        offsets_df = aggregate_preceding_rows(
            lengths_df, ["queue"], ["draw", "row_no"], bucket, ahead=F.sum
        ).fillna(0, ["ahead"])
        assignments_df = map_batches(
            offsets_df.drop("draw"), partial(self._deal, queues), _ASSIGNMENT_SCHEMA
        )
        schema = ", ".join(f"{name} long" for name in ("row_no", *_PLACEMENT_COLUMNS))
        return map_groups(
            assignments_df,
            ["task"],
            ["queue", "ahead"],
            partial(self._fill_windows, queues),
            schema,
        )

    def _queues(self, docs: DataFrame) -> tuple[list[str | None], Queues]:
        """Return the sources with a dedicated queue, by descending weight, and all queues, with the shared one last."""
        sources_df = materialize(
            docs.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
        )
        if self.weights is None:
            dedicated_df = sources_df.orderBy(F.desc("tokens"), "source").limit(
                self.max_queues
            )
        else:
            configured_df = create_literal_df(
                docs.sparkSession, zip(self.weights), "source string"
            )
            dedicated_df = join_lookups(
                sources_df, NullSafeLookup(configured_df, "source"), how="left_semi"
            ).orderBy("source")
        sizes = dict(dedicated_df.collect())
        other_size = sources_df.agg(F.zeroifnull(F.sum("tokens"))).first()[0] - sum(
            sizes.values()
        )
        source_weights, other_weight = (
            (sizes, other_size)
            if self.weights is None
            else (self.weights, self.other_weight)
        )
        dedicated_sources = sorted(sizes, key=source_weights.get, reverse=True)
        queues = [
            (sizes[source], source_weights[source]) for source in dedicated_sources
        ] + [(other_size, other_weight)] * (other_size > 0)
        weights = [weight for _, weight in queues]
        return dedicated_sources, Queues(
            [size for size, _ in queues],
            [self.window * weight for weight in weights],
            sum(weights),
        )

    def _deal(self, queues: Queues, batches: Batches) -> Batches:
        """Assign each document to every task from the one that emits its first token to the one that emits its last."""
        tokens_per_task = self.window * self.windows_per_task
        for batch in batches:
            queue_ids, doc_starts, sizes, row_numbers = columns(
                batch.sort_by("queue"), "queue", "ahead", "doc_tokens", "row_no"
            )
            for queue_rows in (
                np.arange(start, stop)
                for start, stop in pairwise(run_bounds(queue_ids))
            ):
                endpoints = np.concatenate(
                    [
                        doc_starts[queue_rows],
                        doc_starts[queue_rows] + sizes[queue_rows] - 1,
                    ]
                )
                first_task, last_task = queues.stretches(
                    int(queue_ids[queue_rows[0]]), endpoints, tokens_per_task
                ).reshape(2, -1)
                task_ids = concat_ranges(first_task, last_task - first_task + 1)
                doc_idx = np.repeat(queue_rows, last_task - first_task + 1)
                assignments = {
                    "task": task_ids,
                    "queue": queue_ids[doc_idx],
                    "ahead": doc_starts[doc_idx],
                    "row_no": row_numbers[doc_idx],
                }
                yield pa.record_batch(assignments)

    def _fill_windows(
        self, queues: Queues, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Batches:
        """Run the scheduler over each task's windows and split its queues at window and document boundaries."""
        for task_rows in (batch[start:stop] for start, stop in pairwise(bounds)):
            first_window = task_rows["task"][0].as_py() * self.windows_per_task
            n_windows = min(
                self.windows_per_task,
                -(-sum(queues.sizes) // self.window) - first_window,
            )
            scheduler = DeficitRoundRobin(queues, first_window * self.window)
            sent = np.array(
                [scheduler.fill(budget) for budget in [0] + [self.window] * n_windows]
            )
            token_counts = np.diff(sent, axis=0)
            offsets = np.cumsum(token_counts, axis=1) - token_counts

            queue_ids, all_doc_starts, row_numbers = columns(
                task_rows, "queue", "ahead", "row_no"
            )
            for queue_start, queue_stop in pairwise(run_bounds(queue_ids)):
                window_bounds, doc_starts = (
                    sent[:, queue_ids[queue_start]],
                    all_doc_starts[queue_start:queue_stop],
                )
                chunk_bounds = np.union1d(
                    window_bounds, doc_starts[doc_starts > window_bounds[0]]
                )
                doc_idx, window_idx = (
                    np.searchsorted(starts, chunk_bounds[:-1], "right") - 1
                    for starts in (doc_starts, window_bounds)
                )
                offset = (
                    offsets[window_idx, queue_ids[queue_start]]
                    + chunk_bounds[:-1]
                    - window_bounds[window_idx]
                )
                placement = [
                    chunk_bounds[:-1] - doc_starts[doc_idx],
                    np.diff(chunk_bounds),
                    first_window + window_idx,
                    offset,
                ]
                yield pa.record_batch(
                    [row_numbers[queue_start + doc_idx], *placement],
                    ["row_no", *_PLACEMENT_COLUMNS],
                )

    def sequences(self, chunks_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Aggregate chunks into ``sequence_id``, ``n_tokens``, ``offsets`` (for an attention mask) and ``ids``.

        The ids are padded to the window size unless the token count is a power of two. Empty input returns no rows.
        """
        grouped_df = chunks_df.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        padded_size = F.expr(
            f"4 * int(if(bit_count(n_tokens) = 1, n_tokens, {self.window}))"
        )
        ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast("binary")
        padded_ids = F.rpad(ids, padded_size, F.lit(pad_id.to_bytes(4, "little")))
        return grouped_df.select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            padded_ids.alias("ids"),
        )


def _shuffle_duplicates(docs: DataFrame) -> DataFrame:
    """Rehash the sort key of each extra copy of a row so duplicates do not cluster in the same windows and task."""
    if docs.groupBy("draw").count().filter("count > 1").isEmpty():
        return docs
    bucket = F.expr(f"row_no div {_COPIES_PER_BATCH}")
    numbered_df = aggregate_preceding_rows(
        docs.selectExpr("*", "1L AS earlier"),
        ["draw"],
        ["row_no"],
        bucket,
        earlier=F.sum,
    )
    sort_key = F.expr("if(earlier IS NULL, draw, xxhash64(draw, earlier))")
    return materialize(numbered_df.withColumn("draw", sort_key).drop("earlier"))


def _split_into_chunks(batches: Batches, id_type: np.dtype) -> Batches:
    """Emit one row per chunk. Chunks cover each document contiguously and in order, so the ids only need new offsets."""
    for batch in batches:
        placements = batch["places"].flatten()
        parent_docs = batch.select(["doc_id", "source", "doc_tokens"]).take(
            batch["places"].value_parent_indices()
        )
        ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
        chunk_ids = to_binary_array(
            ids, counts_to_bounds(placements.field("length").to_numpy())
        )
        yield pa.record_batch(
            [*parent_docs.columns, *placements.flatten(), chunk_ids],
            [*parent_docs.column_names, *_PLACEMENT_COLUMNS, "ids"],
        )
