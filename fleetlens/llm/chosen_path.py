"""Jaccard similarity self-join on word n-grams using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each text is embedded as a set of 128 MinHash values. A run starts with all sets in one bucket and splits it
recursively: a bucket samples ``1 / threshold`` signature positions on average, and the sets with the same value at a
sampled position form a child bucket. A pair at the threshold therefore shares one child in expectation, while less
similar pairs are quickly separated. Small buckets are searched by brute force. Runs are repeated until a pair at the
threshold is found with the target recall at the maximum bucket depth observed.

Candidate pairs are verified against the full n-gram sets, so no link is below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import linking
from fleetlens.llm.arrays import (
    counts_to_bounds,
    columns,
    flatten_bytes,
    splitmix64,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    slice_by_size,
    slice_texts,
)
from fleetlens.llm.tasks import Batches, make_arrow_udf, map_batches, map_groups
from fleetlens.llm.words import WordSpans
from fleetlens.operators.bloom import bloom_prefilter
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.storage.scratch import materialize

NUM_MINHASHES = 128

# Number of splits that a task applies locally before bucket sizes are recomputed.
SPLITS_PER_SHUFFLE = 4

_MEMBER_SAMPLE_SIZE = 64
_NGRAMS_PER_BATCH = 2048
_PATHS_PER_BATCH = 2**17


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links texts whose sets of word ``n``-grams have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    Buckets of up to ``bucket_rows`` sets need no further splitting. A bucket that is still larger after ``max_depth``
    splits, or whose sets are too similar for splitting to help, is searched exhaustively in blocks.

    A text with fewer than ``n`` words is a single n-gram. Null texts and texts without words are never linked. Long
    texts are not truncated. Rows are treated as separate records regardless of id, so repeated rows are duplicates of
    each other. Columns other than ``doc_id`` and ``text`` do not affect matching, and empty input produces no rows.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_rows: int = linking.BUCKET_ROWS
    block_rows: int = linking.BLOCK_ROWS
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self):
        if self.n < 1 or not 0.3 <= self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, the threshold from 0.3 to 1, and the recall between 0 and 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for each input row.

        ``n_links`` is the number of other rows similar to this one, including exact duplicates. ``class_id`` is the
        smallest id in the row's connected component, and ``kept`` is true if that is the row's own id.
        """
        return self._classify(docs).selectExpr(
            "id AS doc_id", "n_links", "class_id", "id <=> class_id AS kept"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the smallest id per duplicate class, preserving all columns regardless of their names.

        Link counts are not needed here, so the cost of a dense cluster of near-duplicates is roughly linear in its size.
        """
        representatives = self._classify(docs, count_links=False).filter(
            "id <=> class_id AND digest = class_digest"
        )
        keyed_rows = docs.select(
            _row_key("doc_id", linking.digest("text")), F.struct("*").alias("row")
        )
        matched_rows = keyed_rows.join(
            representatives.select(_row_key("id", "digest")), "key", "left_semi"
        )
        return matched_rows.dropDuplicates(["key"]).select("row.*")

    def runs_needed(self, depth: int) -> int:
        """Return the minimum number of runs that reaches the target recall if all buckets are at ``depth``.

        A run's first split is sampled once for all pairs, so its variance does not average out over a corpus. Only
        its guaranteed children are counted.
        """
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        match_counts = np.arange(NUM_MINHASHES + 1)
        collision_prob = np.where(match_counts >= self._least_agreement, 1.0, 0.0)
        for extra_prob in [extra_child_prob] * (depth - 1) + [0]:
            miss_prob = 1 - collision_prob * match_counts / NUM_MINHASHES
            collision_prob = 1 - miss_prob**min_children * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return next(
            runs
            for runs in count(1)
            if self._agreement_chances @ (1 - collision_prob) ** runs <= 1 - self.recall
        )

    @property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching MinHash values for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
                for k in range(NUM_MINHASHES + 1)
            ]
        )

    @property
    def _least_agreement(self) -> int:
        """Minimum MinHash matches for a pair to be verified. This cutoff uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    def _classify(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        texts = docs.select(
            F.col("doc_id").alias("id"), linking.digest("text").alias("digest"), "text"
        )
        sketch = _minhash_signature("text", self.n, self.seed)
        rows = materialize(
            texts.select(
                "id",
                "digest",
                sketch.alias("sketch"),
                F.octet_length("text").alias("bytes"),
            )
        )
        nodes = linking.build_distinct_nodes(
            rows.filter("sketch IS NOT NULL"), "sketch", "bytes"
        )
        sketches = nodes.selectExpr("node", "sketch AS payload")
        sketch_factory = partial(_make_sketch_predicate, least=self._least_agreement)
        jaccard_factory = partial(
            _make_jaccard_predicate, n=self.n, threshold=self.threshold
        )
        members = self._buckets(sketches)
        clusters = (
            None
            if count_links
            else self._dense_parts(members, nodes, texts, jaccard_factory)
        )
        groups = linking.find_candidate_groups(
            members, sketches, sketch_factory, self.bucket_rows, clusters
        )
        candidate_texts = _attach_text_payloads(
            nodes.join(groups, "node", "left_semi"), texts
        )
        links = linking.verify_links(
            groups, nodes, candidate_texts, jaccard_factory, self.block_rows, clusters
        )
        return linking.assign_duplicate_classes(
            rows.select("id", "digest"), nodes, links
        )

    def _dense_parts(
        self,
        members: DataFrame,
        nodes: DataFrame,
        texts: DataFrame,
        predicate_factory: linking.PairPredicateFactory,
    ) -> DataFrame | None:
        """Cluster the members of large buckets around a few pivots, or return ``None`` if no bucket is large.

        Texts are prefiltered so that only those in large buckets are shuffled.
        """
        large_members = members.filter(
            F.col("size") > min(linking.LARGE_BUCKET_ROWS, self.bucket_rows)
        )
        if large_members.isEmpty():
            return None
        member_nodes = materialize(
            nodes.select("node", "first_id", "digest").join(
                large_members, "node", "left_semi"
            )
        )
        member_texts = bloom_prefilter(
            texts, member_nodes.selectExpr("first_id AS id"), ["id"]
        )
        return linking.cluster_by_pivots(
            large_members,
            nodes,
            _attach_text_payloads(member_nodes, member_texts),
            predicate_factory,
            self.block_rows,
        )

    def _buckets(self, sketches: DataFrame) -> DataFrame:
        """Return the leaf bucket members of all runs. Deeper buckets miss more pairs, so they require more runs."""
        leaves, runs_done, depth_reached = [], 0, SPLITS_PER_SHUFFLE
        while (runs_required := self.runs_needed(depth_reached)) > runs_done:
            roots = F.array(
                *(
                    F.xxhash64(F.lit(self.seed), F.lit(run))
                    for run in range(runs_done, runs_required)
                )
            )
            levels = list(self._descend(sketches, roots))
            leaves += levels
            runs_done, depth_reached = runs_required, max(
                depth_reached, len(levels) * SPLITS_PER_SHUFFLE
            )
        return union_by_name(leaves)

    def _descend(self, sketches: DataFrame, roots: Column) -> Iterator[DataFrame]:
        """Split buckets repeatedly, yielding the members of the leaf buckets after each shuffle."""
        frontier = sketches.withColumn("buckets", roots)
        split = partial(_split_buckets, fan_out=1 / self.threshold)
        is_large = F.col("size") > self.bucket_rows
        for depth in count(SPLITS_PER_SHUFFLE, SPLITS_PER_SHUFFLE):
            assignments = materialize(
                map_batches(frontier, split, "bucket long, node long")
            )
            buckets = linking.find_candidate_buckets(assignments, kept_apart=is_large)
            members = materialize(
                join_lookups(assignments, Lookup(buckets, "bucket"), how="inner")
            )
            if depth >= self.max_depth or buckets.filter(is_large).isEmpty():
                yield members
                return
            splittable = Lookup(
                self._mixed_buckets(members.filter(is_large), sketches), "bucket"
            )
            yield join_lookups(members, splittable, how="left_anti")
            if splittable.frame.isEmpty():
                return
            pending_by_node = join_lookups(
                members, splittable, how="left_semi"
            ).groupBy("node")
            frontier = pending_by_node.agg(
                F.collect_list("bucket").alias("buckets")
            ).join(sketches, "node")

    def _mixed_buckets(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the buckets dissimilar enough that another round of splits would retain under 25% of their pairs.

        Splitting highly similar sets would only replicate them across more buckets. Mean similarity is estimated from
        a sample, which affects how a bucket is searched but not which of its members are searched.
        """
        sample = members.filter(
            F.pmod(F.xxhash64("bucket", "node"), "size") < _MEMBER_SAMPLE_SIZE
        ).join(sketches, "node")
        means = map_groups(
            sample,
            ["bucket"],
            ["node"],
            _mean_similarities,
            "bucket long, similarity double",
        )
        return materialize(
            means.filter(
                (F.col("similarity") / self.threshold) ** SPLITS_PER_SHUFFLE < 0.25
            )
        )


def _attach_text_payloads(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per ``node``, with its text as the ``payload`` column."""
    return (
        nodes.select("node", _row_key("first_id", "digest"))
        .join(
            texts.select(_row_key("id", "digest"), F.col("text").alias("payload")),
            "key",
        )
        .select("node", "payload")
        .dropDuplicates(["node"])
    )


def _row_key(row_id: str, digest: Column | str) -> Column:
    """Build a join key that identifies a row across scans. Using a struct makes the join null-safe on the id."""
    return F.named_struct(F.lit("id"), row_id, F.lit("digest"), digest).alias("key")


def _minhash_signature(text_col: str, n: int, seed: int) -> Column:
    """Compute ``NUM_MINHASHES`` 16-bit MinHash values over a text's n-grams, or null if it has no words."""
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=NUM_MINHASHES, dtype=np.uint32)
        | 1
    )

    def sketch_slice(texts: pa.Array) -> Iterator[bytes | None]:
        ngrams, bounds = WordSpans(texts).ngrams(n)
        hashes = ngrams.astype(np.uint32)
        has_words = np.diff(bounds) > 0
        starts = bounds[:-1][has_words]
        minima = np.column_stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        sketches = iter(minima.astype(np.uint16))
        return (
            next(sketches).tobytes() if has_sketch else None for has_sketch in has_words
        )

    @make_arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                sketch
                for chunk in slice_texts(texts)
                for sketch in sketch_slice(texts[chunk])
            ],
            pa.binary(),
        )

    return minhash(text_col)


def _signature_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, NUM_MINHASHES)


def _split_buckets(batches: Batches, fan_out: float) -> Batches:
    """Assign each set to the descendants of its ``buckets``. The sampled positions depend only on the bucket id."""
    for batch in batches:
        signatures = _signature_matrix(batch["payload"])
        (nodes,) = columns(batch, "node")
        path_counts = batch["buckets"].value_lengths().to_numpy()
        for chunk in slice_by_size(
            path_counts, int(_PATHS_PER_BATCH / fan_out**SPLITS_PER_SHUFFLE)
        ):
            buckets = batch["buckets"][chunk].flatten().to_numpy().view(np.uint64)
            row_indices = np.repeat(
                np.arange(chunk.start, chunk.stop), path_counts[chunk]
            )
            for _ in range(SPLITS_PER_SHUFFLE):
                child_counts = (fan_out + (splitmix64(buckets) >> 32) / 2**32).astype(
                    np.int64
                )
                samples = splitmix64(
                    np.repeat(buckets, child_counts)
                    + concat_ranges(1, child_counts).view(np.uint64)
                )
                row_indices = np.repeat(row_indices, child_counts)
                buckets = splitmix64(
                    samples ^ signatures[row_indices, samples % NUM_MINHASHES]
                )
            yield pa.record_batch(
                {"bucket": buckets.view(np.int64), "node": nodes[row_indices]}
            )


def _mean_similarities(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    samples = np.split(_signature_matrix(batch["payload"]), bounds[1:-1])
    means = [
        np.mean(signatures == np.roll(signatures, 1, axis=0)) for signatures in samples
    ]
    yield pa.record_batch(
        {"bucket": batch["bucket"].take(bounds[:-1]), "similarity": means}
    )


def _make_sketch_predicate(sketches: pa.Array, least: int) -> linking.PairPredicate:
    signatures = _signature_matrix(sketches)
    return (
        lambda left, right: (signatures[left, None] == signatures[right]).sum(
            axis=2, dtype=np.uint8
        )
        >= least
    )


def _make_jaccard_predicate(
    texts: pa.Array, n: int, threshold: float
) -> linking.PairPredicate:
    """Build an exact Jaccard predicate that multiplies the text-by-n-gram incidence matrix by its transpose."""
    ngrams, bounds = WordSpans(texts).ngrams(n)
    order = np.argsort(ngrams, kind="stable")
    ngrams, text_indices = ngrams[order], bounds_to_run_ids(bounds)[order]
    distinct_indices = run_bounds(ngrams, text_indices)[:-1]
    ngrams, text_indices = ngrams[distinct_indices], text_indices[distinct_indices]
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    # Only n-grams that occur in more than one text get a matrix column.
    doc_freqs = np.diff(run_bounds(ngrams))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    column_bounds = counts_to_bounds(doc_freqs[doc_freqs > 1])

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros((len(left), len(right)))
        for start in range(0, len(column_bounds) - 1, _NGRAMS_PER_BATCH):
            chunk_bounds = column_bounds[start : start + _NGRAMS_PER_BATCH + 1]
            incidence = np.zeros((len(texts), len(chunk_bounds) - 1), np.float32)
            incidence[
                text_indices[chunk_bounds[0] : chunk_bounds[-1]],
                bounds_to_run_ids(chunk_bounds),
            ] = 1
            intersection += incidence[left] @ incidence[right].T
        return (
            intersection / (set_sizes[left, None] + set_sizes[right] - intersection)
            >= threshold
        )

    return is_similar
