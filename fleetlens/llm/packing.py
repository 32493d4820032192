"""Pack documents into training sequences using best-fit bin packing with conflicts.

As in best-fit packing (Ding et al., 2024), only documents longer than a sequence are split, and chunks are placed
in order of decreasing difficulty. Here each chunk goes to the tightest compatible bin: one that contains no
duplicate of the chunk and no incompatible source, and that stays within the limit on distinct sources.

Chunks are hash-partitioned into shards, and each shard is packed independently. Every shard therefore holds a
representative sample of sources and clusters regardless of skew, and wastes about one more bin than a global packer.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.linking import digest
from fleetlens.llm.tasks import Batches, map_groups, schema_to_ddl
from fleetlens.llm.words import split_into_word_chunks, word_count
from fleetlens.operators.joins import ShuffleLookup, join_lookups
from fleetlens.operators.ordering import number_duplicates
from fleetlens.storage.scratch import materialize

_PLACEMENT_COLUMNS = ("doc_id", "copy", "start", "size", "bin_id", "offset", "source")


class Item(NamedTuple):
    """A chunk to pack. ``source`` and ``cluster`` are single-bit masks; ``avoids`` masks the incompatible sources."""

    size: int
    source: int
    cluster: int
    avoids: int


def pack_best_fit(
    items: Iterable[Item], capacity: int, max_sources: int
) -> Iterator[tuple[int, int]]:
    """Pack the items in order and yield each one's bin id and offset. Ties go to the oldest bin."""
    open_bins: list[tuple[int, int, int, int]] = (
        []
    )  # Sorted (residual, bin_id, source_mask, cluster_mask) tuples
    n_bins = 0
    for item in items:
        for idx in range(bisect_left(open_bins, (item.size,)), len(open_bins)):
            residual, bin_id, source_mask, cluster_mask = open_bins[idx]
            conflicts = cluster_mask & item.cluster or source_mask & item.avoids
            if not conflicts and (source_mask | item.source).bit_count() <= max_sources:
                del open_bins[idx]
                break
        else:
            residual = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_id, capacity - residual
        if residual > item.size:
            insort(
                open_bins,
                (
                    residual - item.size,
                    bin_id,
                    source_mask | item.source,
                    cluster_mask | item.cluster,
                ),
            )


@dataclass(frozen=True)
class ConflictPacker:
    """Packs documents into bins of ``capacity`` tokens, with at most ``max_sources`` sources per bin.

    Sources paired in ``incompatible`` never share a bin. Each shard holds about ``shard_rows`` chunks.
    """

    capacity: int = 2048
    max_sources: int = 4
    incompatible: Collection[tuple[str | None, str | None]] = ()
    shard_rows: int = 8192

    def __post_init__(self):
        if min(self.capacity, self.max_sources, self.shard_rows) < 1:
            raise ValueError(
                "the capacity, the sources per bin and the rows per shard must be positive"
            )

    def pack(self, docs: DataFrame, size: Column, cluster: Column) -> DataFrame:
        """Pack every token of ``docs`` (``doc_id``, ``source``). Rows with the same ``cluster`` never share a bin.

        Returns one row per chunk: ``doc_id``, ``copy`` (0-based index among duplicate rows), ``start`` and ``size``
        (token range within the document), ``bin_id``, ``offset`` (within the bin) and ``source``.

        A null cluster never conflicts, and a null source is treated as a regular source. A document with a null or
        zero size yields one empty chunk with a null bin. Rows with null ids are packed too. Ties are broken by content,
        so the result is independent of partitioning. Other columns are ignored, and empty input returns no rows.
        """
        input_df = docs.select(
            "doc_id",
            "source",
            size.cast("long").alias("tokens"),
            cluster.alias("cluster"),
        )
        return self._place(input_df).select(*_PLACEMENT_COLUMNS)

    def pack_texts(self, docs: DataFrame, cluster: Column) -> DataFrame:
        """Like :meth:`pack`, but count words as tokens and also return each chunk's ``text``.

        Concatenating a document's chunks in order reproduces its text, including whitespace. A text with no words,
        even a null one, is returned unchanged in a single chunk. The text digest is the join key, so ids need not be
        unique. Packing runs without the text column, and texts are deduplicated before they are shuffled.
        """
        text_digest = F.when(F.col("text").isNotNull(), digest("text"))
        texts_df = docs.select(
            "doc_id",
            "source",
            "text",
            cluster.alias("cluster"),
            text_digest.alias("digest"),
        )
        placements_df = materialize(
            self._place(texts_df.withColumn("tokens", word_count("text")).drop("text"))
        )
        chunk_texts_df = (
            texts_df.select(
                "digest",
                F.posexplode(split_into_word_chunks("text", self.capacity)).alias(
                    "number", "part"
                ),
            )
            .selectExpr(
                "digest", f"bigint(number) * {self.capacity} AS start", "part AS text"
            )
            .dropDuplicates(["digest", "start"])
        )
        return join_lookups(
            placements_df, ShuffleLookup(chunk_texts_df, "digest", "start")
        ).select(*_PLACEMENT_COLUMNS, "text")

    def _place(self, input_df: DataFrame) -> DataFrame:
        """Split rows into chunks by their ``tokens`` count and assign each to a bin. Other columns pass through."""
        chunks_df = (
            number_duplicates(input_df, "copy")
            .withColumn(
                "start",
                F.expr(
                    f"explode(sequence(0, greatest(tokens - 1, 0), {self.capacity}))"
                ),
            )
            .withColumn(
                "size", F.expr(f"least(greatest(tokens - start, 0), {self.capacity})")
            )
            .select(
                "doc_id",
                "copy",
                "start",
                "size",
                *input_df.drop("doc_id", "tokens").columns,
            )
        )
        n_shards = chunks_df.count() // self.shard_rows + 1
        sharded_df = chunks_df.filter("size > 0").withColumn(
            "shard", F.pmod(F.xxhash64(*chunks_df.columns), F.lit(n_shards))
        )
        schema = f"{schema_to_ddl(sharded_df)}, bin long, offset long"
        packed_df = map_groups(
            sharded_df, ["shard"], chunks_df.columns, self._pack_shards, schema
        )
        placements_df = packed_df.withColumn(
            "bin_id", F.col("bin") * n_shards + F.col("shard")
        )
        return placements_df.unionByName(
            chunks_df.filter("size = 0"), allowMissingColumns=True
        )

    def _pack_shards(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        for shard in (
            self._hardest_first(batch[start:stop]) for start, stop in pairwise(bounds)
        ):
            bins, offsets = zip(
                *pack_best_fit(self._items(shard), self.capacity, self.max_sources)
            )
            yield shard.append_column("bin", pa.array(bins)).append_column(
                "offset", pa.array(offsets)
            )

    def _hardest_first(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Sort chunks by descending difficulty: fraction of a bin used plus fraction of bins blocked by duplicates.

        Sorting by size alone would place the many copies of a short text after the bins are full, so each would open
        a new bin. Chunks that fill a whole bin are not counted as duplicates, since they block no usable bin.
        """
        sizes = shard["size"].to_numpy()
        clusters = shard["cluster"].to_pylist()
        cluster_counts = Counter(compress(clusters, sizes < self.capacity))
        duplicate_counts = np.array(
            [
                0 if cluster is None else max(cluster_counts[cluster] - 1, 0)
                for cluster in clusters
            ]
        )
        difficulty = (
            sizes / self.capacity + duplicate_counts * self.capacity / sizes.sum()
        )
        return shard.take(np.argsort(-difficulty, kind="stable"))

    def _items(self, shard: pa.RecordBatch) -> Iterator[Item]:
        """Yield an item per chunk. Bits are assigned per shard to keep masks small at any source or cluster cardinality."""
        sizes, sources, clusters = (
            shard[name].to_pylist() for name in ("size", "source", "cluster")
        )
        source_bits = _assign_bitmasks(sources)
        cluster_bits = _assign_bitmasks(clusters) | {None: 0}
        conflict_masks = defaultdict(int)
        for source_a, source_b in self.incompatible:
            conflict_masks[source_a] |= source_bits.get(source_b, 0)
            conflict_masks[source_b] |= source_bits.get(source_a, 0)
        for size, source, cluster in zip(sizes, sources, clusters):
            yield Item(
                size, source_bits[source], cluster_bits[cluster], conflict_masks[source]
            )


def sequences(chunks_df: DataFrame) -> DataFrame:
    """Aggregate the output of :meth:`ConflictPacker.pack_texts` into one row per bin, ready for a data loader.

    Returns ``bin_id``, ``size`` and ``pieces``, a sorted array of (``offset``, ``doc_id``, ``text``). The offsets mark
    attention mask boundaries. Empty chunks belong to no bin, so each row has at most ``capacity`` words.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    return (
        chunks_df.filter("size > 0")
        .groupBy("bin_id")
        .agg(F.sum("size").alias("size"), sorted_chunks.alias("pieces"))
    )


def _assign_bitmasks(values: list) -> dict:
    return {value: 1 << bit for bit, value in enumerate(dict.fromkeys(values))}
