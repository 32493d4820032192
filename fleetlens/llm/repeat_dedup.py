"""Exact substring deduplication using suffix arrays over a partitioned corpus.

A suffix array of the whole corpus is too large for one machine, so suffixes are partitioned by content. Every *window*
of ``min_length`` bytes selects an *anchor* (a minimizer): its substring, 32 bytes by default, with the smallest hash.
Equal windows select equal anchors. Consecutive windows usually share one, and the bytes of such a run are a *fragment*.

1. Anchors are counted over the corpus. A fragment whose anchor occurs once cannot repeat and is never shuffled.
2. Identical fragments are combined before the shuffle, so a passage in a billion documents is sorted once.
3. All fragments of an anchor go into one enhanced suffix array, whose LCP interval tree gives the maximal repeats.
4. If an anchor has too many distinct fragments for one task, they are split and repartitioned by longer keys.

Hashes are used only for partitioning. Removal is decided by comparing the bytes themselves.

Listing repeats at their full length requires only their start positions. In that case fragments are identified by
64-bit digests, and bytes are fetched only for anchors with differing fragments, since no maximal repeat starts inside
a copied passage. The start positions are then passed to a :class:`~fleetlens.llm.repeat_tree.RepeatTree`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    columns,
    flatten_bytes,
    splitmix64,
    sliding_uint64,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    slice_by_size,
    slice_texts,
)
from fleetlens.llm.repeat_tree import RepeatTree, BucketedTexts, byte_before_and_prefix
from fleetlens.llm.suffix_array import (
    LEFT_DIVERSE,
    RepeatGroups,
    find_maximal_repeats,
    find_candidate_suffixes,
    compute_window_hashes,
)
from fleetlens.llm.tasks import Batches, map_batches, map_groups
from fleetlens.operators.bloom import bloom_prefilter
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.storage.scratch import materialize, materialize_with_cleanup

# A corpus position, in sort order. The variant is a hash of the text that distinguishes rows with the same id.
_POSITION_COLUMNS = ["doc_id", "variant", "start"]

# The key that identifies a fragment without its bytes, and the schema of its windows (node is the window's hash).
_CONTENT_KEY = ["bucket", "digest"]
_WINDOW_SCHEMA = "bucket long, digest long, offset long, left long, node long"

_FRAGMENT_BYTES_PER_BATCH = 2**22


class _FragmentLevel(NamedTuple):
    """Fragments at one split level: all ``occurrences``, the ``distinct`` ones, and those ``sorted`` at this level.

    Each fragment has a ``bucket``, ``bytes``, a position, a ``lead`` (the offset of its anchor from its start), and
    the number of ``copies`` it represents.
    """

    occurrences: DataFrame
    distinct: DataFrame
    sorted: DataFrame


@dataclass(frozen=True)
class RepeatDedup:
    """Find repeated substrings of at least ``min_length`` UTF-8 bytes in a table of ``doc_id`` and ``text``.

    Matches never cross documents, but may overlap within one. An anchor with more than ``bucket_rows`` distinct
    fragments is split. Null texts are treated as empty, and long texts are not truncated. Rows with a null id are
    excluded from matching. Duplicate rows count as one document; rows that share only the id are ordered by text
    hash. Other columns are ignored, and empty input produces no rows.
    """

    min_length: int = 100
    bucket_rows: int = 8192

    def __post_init__(self):
        if self.min_length < 8 or self.bucket_rows < 1:
            raise ValueError(
                "repeats must have at least 8 bytes, and buckets at least one row"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove every byte covered by a non-first occurrence of a repeat, matching against the original input.

        Returns, for each row, ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and exclusive ``end`` of each maximal
        removed run) and ``kept``, the remaining bytes. A span may begin or end inside a multibyte character.
        """
        texts = _texts(docs)
        removed_spans = materialize_with_cleanup(
            docs.sparkSession, lambda: self._later_spans(texts)
        )
        gap_expr = "substring(bytes, int(after) + 1, int(before - after))"
        gaps_expr = f"zip_with(array(0L) || spans.end, spans.start || array(n_bytes), (after, before) -> string({gap_expr}))"
        return (
            texts.join(removed_spans, ["doc_id", "variant"], "left")
            .selectExpr(
                "doc_id",
                "bytes",
                "bigint(length(bytes)) AS n_bytes",
                "coalesce(spans, array()) AS spans",
            )
            .selectExpr(
                "doc_id",
                "n_bytes",
                "spans",
                f"binary(array_join({gaps_expr}, '')) AS kept",
            )
        )

    def _later_spans(self, texts: DataFrame) -> DataFrame:
        """Return each document's ``spans`` to remove: duplicate fragments, and later repeats within first copies."""
        span_dfs = []
        for level in self._levels(texts):
            fragment_spans = level.occurrences.selectExpr(
                *_POSITION_COLUMNS, "start + length(bytes) AS end"
            )
            span_dfs.append(
                fragment_spans.join(level.distinct, _POSITION_COLUMNS, "left_anti")
            )
            span_dfs.append(
                self._scan(
                    level,
                    self._later_occurrences,
                    "doc_id long, variant int, start long, end long",
                )
            )
        schema = "doc_id long, variant int, spans array<struct<start: long, end: long>>"
        return map_groups(
            union_by_name(span_dfs),
            ["doc_id", "variant"],
            [],
            _group_spans_by_document,
            schema,
        )

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return one row per maximal repeat: ``first_doc_id``, ``first_start``, ``length`` and ``occurrences`` count.

        A repeat is maximal if extending it in either direction would lose an occurrence. There are never more maximal
        repeats than bytes, even in periodic text.
        """
        first_position_exprs = ("doc_id AS first_doc_id", "start AS first_start")
        return (
            self._tree(docs)
            .repeats()
            .selectExpr(*first_position_exprs, "length", "occurrences")
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`repeats` with the ``doc_id`` and ``start`` of every occurrence instead of a count.

        Repeats nest, so a passage repeated ``k`` times in a row produces about ``k * k / 2`` rows.
        """
        first_position_exprs = (
            "first.doc_id AS first_doc_id",
            "first.start AS first_start",
        )
        return (
            self._tree(docs)
            .occurrences()
            .selectExpr(*first_position_exprs, "length", "doc_id", "start")
        )

    def _tree(self, docs: DataFrame) -> RepeatTree:
        """Build the repeat tree, applying the start offsets found in a fragment's first copy to all of its copies."""
        texts_with_id = _texts(docs).filter("doc_id IS NOT NULL")
        fingerprints = materialize_with_cleanup(
            docs.sparkSession, lambda: self._varied_outlines(texts_with_id)
        )
        texts = BucketedTexts(
            bloom_prefilter(texts_with_id, fingerprints, ["doc_id", "variant"])
        )
        start_windows = materialize_with_cleanup(
            docs.sparkSession, lambda: self._beginnings(fingerprints, texts)
        )
        window_occurrences = join_lookups(
            fingerprints, Lookup(start_windows, *_CONTENT_KEY), how="inner"
        )
        starts = window_occurrences.selectExpr(
            "doc_id", "variant", "start + offset AS start", "size", "left", "node"
        )
        return RepeatTree(texts, starts, self.min_length)

    def _varied_outlines(self, texts: DataFrame) -> DataFrame:
        """Return fragment fingerprints (no bytes) for anchors whose fragments differ in content or preceding byte."""
        schema = "bucket long, digest long, length long, doc_id long, variant int, size long, start long"
        fingerprints = map_batches(texts, self._outline_fragments, schema)
        anchors = fingerprints.groupBy("bucket").agg(
            F.expr("min(digest) != max(digest) AS varies")
        )
        multi_digest_buckets = materialize(anchors.filter("varies").select("bucket"))
        candidates = materialize(
            bloom_prefilter(fingerprints, multi_digest_buckets, ["bucket"])
        )
        return join_lookups(
            candidates, Lookup(multi_digest_buckets, "bucket"), how="left_semi"
        )

    def _beginnings(self, fingerprints: DataFrame, texts: BucketedTexts) -> DataFrame:
        """Return the left-diverse windows of the distinct fragments, possibly with a few false positives.

        A window is left-diverse if it is not always preceded by the same byte. An anchor's fragments are compared in
        one task, except in oversized buckets, whose windows go through a Spark aggregation instead.
        """
        first_occurrence = F.min(
            F.struct(*_POSITION_COLUMNS, F.col("length").alias("depth"))
        ).alias("first")
        distinct = materialize(
            fingerprints.groupBy(_CONTENT_KEY)
            .agg(first_occurrence)
            .select(*_CONTENT_KEY, "first.*")
        )
        oversized_buckets = materialize(
            distinct.groupBy("bucket").count().filter(F.col("count") > self.bucket_rows)
        )

        def read_fragments(how: str) -> DataFrame:
            keyed = texts.with_keys(
                join_lookups(distinct, Lookup(oversized_buckets, "bucket"), how=how),
                byte_before_and_prefix,
            )
            return keyed.selectExpr(*_CONTENT_KEY, "start = 0 AS opens_text", "key")

        start_windows = map_groups(
            read_fragments("left_anti"),
            ["bucket"],
            [],
            self._diverse_windows,
            _WINDOW_SCHEMA,
        )
        if oversized_buckets.isEmpty():
            return start_windows
        windows = map_batches(
            read_fragments("left_semi"),
            lambda batches: map(self._windows, batches),
            _WINDOW_SCHEMA,
        )
        nodes = windows.groupBy("node").agg(
            F.expr(
                f"min(left) != max(left) OR min(left) = {LEFT_DIVERSE} AS is_diverse"
            )
        )
        diverse_nodes = materialize(nodes.filter("is_diverse").select("node"))
        return union_by_name(
            [start_windows, bloom_prefilter(windows, diverse_nodes, ["node"])]
        )

    def _levels(self, texts: DataFrame) -> Iterator[_FragmentLevel]:
        """Yield the fragments that may repeat, then progressively shorter pieces of those in oversized buckets."""
        texts_with_id = texts.filter("doc_id IS NOT NULL")
        fragments = materialize_with_cleanup(
            texts.sparkSession, lambda: self._recurring_fragments(texts_with_id)
        )
        occurrences = fragments.selectExpr("*", "1L AS copies")
        max_windows = self.min_length - self._anchor_length + 1
        while True:
            distinct = materialize(
                occurrences.groupBy("bucket", "lead", "bytes")
                .agg(
                    F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
                    F.sum("copies").alias("copies"),
                )
                .select("bucket", "lead", "bytes", "copies", "first.*")
            )
            oversized_buckets = materialize(
                distinct.groupBy("bucket")
                .count()
                .filter(F.col("count") > self.bucket_rows)
            )
            if max_windows == 1 or oversized_buckets.isEmpty():
                yield _FragmentLevel(occurrences, distinct, distinct)
                return
            yield _FragmentLevel(
                occurrences,
                distinct,
                join_lookups(
                    distinct, Lookup(oversized_buckets, "bucket"), how="left_anti"
                ),
            )
            max_windows = max(max_windows // 8, 1)
            occurrences = self._pieces(
                join_lookups(
                    distinct, Lookup(oversized_buckets, "bucket"), how="left_semi"
                ),
                max_windows,
            )

    def _recurring_fragments(self, texts: DataFrame) -> DataFrame:
        """Return the fragments whose anchors occur more than once.

        Singleton anchors are found and excluded instead, as that needs only an aggregation, which hot keys do not skew.
        """
        singleton_anchors = materialize(
            map_batches(
                texts.select("doc_id", "bytes"),
                self._list_anchors,
                "anchor long, doc_id long",
            )
            .groupBy("anchor")
            .agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
            .filter("count = 1")
            .groupBy("doc_id")
            .agg(F.collect_list("anchor").alias("solitary"))
        )
        schema = (
            "bucket long, lead long, bytes binary, doc_id long, variant int, start long"
        )
        return map_batches(
            texts.join(singleton_anchors, "doc_id", "left"), self._cut_fragments, schema
        )

    def _pieces(self, fragments: DataFrame, max_windows: int) -> DataFrame:
        """Split fragments into pieces of up to ``max_windows`` windows, banded by ``lead`` (distance to the anchor).

        All windows in a band cover the same substring around the anchor, which becomes their new, longer bucket key.
        """
        first_offset = f"greatest(lead - band * {max_windows} - {max_windows - 1}, 0)"
        last_offset = f"least(lead - band * {max_windows}, spare)"
        shared_substring = f"substring(bytes, lead - band * {max_windows} + 1, {self.min_length - max_windows + 1})"
        return (
            fragments.withColumn("spare", F.length("bytes") - self.min_length)
            .withColumn(
                "band",
                F.expr(
                    f"explode(sequence((lead - spare) div {max_windows}, lead div {max_windows}))"
                ),
            )
            .selectExpr(
                f"xxhash64(band, {shared_substring}) AS bucket",
                f"lead - {first_offset} AS lead",
                f"substring(bytes, {first_offset} + 1, {last_offset} - {first_offset} + {self.min_length}) AS bytes",
                "doc_id",
                "variant",
                f"start + {first_offset} AS start",
                "copies",
            )
        )

    @property
    def _anchor_length(self) -> int:
        return max(8, self.min_length * 32 // 100)

    def _anchored_runs(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each fragment's text index, its start and end in ``data``, and its anchor's position and hash."""
        hashes = compute_window_hashes(data, self._anchor_length)
        # Pack the position into the low bits so that a sliding minimum finds each window's leftmost smallest hash.
        minimizers = hashes & 0xFFFFFFFF00000000 | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        anchors_per_window = self.min_length - self._anchor_length + 1
        while width < anchors_per_window:
            step = min(width, anchors_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        split_points = np.union1d(
            run_bounds(minimizers), bounds[bounds < len(minimizers)]
        )
        text_idx = np.searchsorted(bounds, split_points[:-1], "right") - 1
        starts = split_points[:-1]
        ends = np.minimum(split_points[1:] + self.min_length - 1, bounds[text_idx + 1])
        has_window = ends - starts >= self.min_length
        anchors = (minimizers[starts[has_window]] & 0xFFFFFFFF).view(np.int64)
        return (
            text_idx[has_window],
            starts[has_window],
            ends[has_window],
            anchors,
            hashes[anchors].view(np.int64),
        )

    def _list_anchors(self, batches: Batches) -> Batches:
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["bytes"])
        ):
            text_idx, *_, hashes = self._anchored_runs(*flatten_bytes(texts["bytes"]))
            yield pa.record_batch(
                {"anchor": hashes, "doc_id": texts["doc_id"].take(text_idx)}
            )

    def _cut_fragments(self, batches: Batches) -> Batches:
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["bytes"])
        ):
            data, bounds = flatten_bytes(texts["bytes"])
            runs = self._anchored_runs(data, bounds)
            is_recurring = ~np.isin(runs[-1], texts["solitary"].flatten().to_numpy())
            text_idx, starts, ends, anchors, hashes = (
                column[is_recurring] for column in runs
            )
            content = data.tobytes()
            for chunk in slice_by_size(ends - starts, _FRAGMENT_BYTES_PER_BATCH):
                fragments = [
                    content[start:end]
                    for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                yield pa.record_batch(
                    {
                        "bucket": hashes[chunk],
                        "lead": anchors[chunk] - starts[chunk],
                        "bytes": pa.array(fragments, pa.binary()),
                        "doc_id": texts["doc_id"].take(text_idx[chunk]),
                        "variant": texts["variant"].take(text_idx[chunk]),
                        "start": starts[chunk] - bounds[text_idx[chunk]],
                    }
                )

    def _outline_fragments(self, batches: Batches) -> Batches:
        """Fingerprint each fragment together with its preceding byte, or a per-text sentinel at the start of a text."""
        for texts in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["bytes"])
        ):
            data, bounds = flatten_bytes(texts["bytes"])
            text_idx, starts, ends, _, hashes = self._anchored_runs(data, bounds)
            doc_id, variant = (
                column[text_idx] for column in columns(texts, "doc_id", "variant")
            )
            sentinels = splitmix64(
                splitmix64(doc_id.astype(np.uint64)) + variant.astype(np.uint64)
            ) | np.uint64(2**63)
            left_context = np.where(
                starts == bounds[text_idx], sentinels, data[starts - 1]
            )
            digests = splitmix64(left_context) + (ends - starts).astype(np.uint64)
            words = sliding_uint64(data)
            for offset in range(0, (ends - starts).max(initial=0), 8):
                digests = (
                    splitmix64(digests) ^ words[np.minimum(starts + offset, ends - 8)]
                )
            yield pa.record_batch(
                {
                    "bucket": hashes,
                    "digest": digests.view(np.int64),
                    "length": ends - starts,
                    "doc_id": doc_id,
                    "variant": variant,
                    "size": np.diff(bounds)[text_idx],
                    "start": starts - bounds[text_idx],
                }
            )

    def _windows(self, fragments: pa.RecordBatch) -> pa.RecordBatch:
        """Explode fragments into windows. Each ``key`` must hold the preceding byte, then the fragment's bytes."""
        data, bounds = flatten_bytes(fragments["key"])
        counts = np.diff(bounds) - self.min_length
        offsets = concat_ranges(0, counts)
        positions = concat_ranges(bounds[:-1] + 1, counts)
        bucket, digest, at_text_start = (
            np.repeat(column, counts)
            for column in columns(fragments, *_CONTENT_KEY, "opens_text")
        )
        left = np.where(
            at_text_start & (offsets == 0), np.int64(LEFT_DIVERSE), data[positions - 1]
        )
        nodes = compute_window_hashes(data, self.min_length)[positions].view(np.int64)
        return pa.record_batch(
            {
                "bucket": bucket,
                "digest": digest,
                "offset": offsets,
                "left": left,
                "node": nodes,
            }
        )

    def _diverse_windows(self, fragments: pa.RecordBatch, _: np.ndarray) -> Batches:
        windows = self._windows(fragments)
        yield windows.take(
            np.sort(
                find_candidate_suffixes(
                    *columns(windows, "node", "left"), np.ones(len(windows), int)
                )
            )
        )

    def _scan(
        self,
        level: _FragmentLevel,
        build_output: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Build suffix arrays over whole buckets and apply ``build_output`` to the repeat groups found."""

        def scan_suffix_arrays(batch: pa.RecordBatch, _: np.ndarray) -> Batches:
            fragments = batch.sort_by(
                [(name, "ascending") for name in _POSITION_COLUMNS]
            )
            for repeats in find_maximal_repeats(
                fragments["bytes"], fragments["copies"].to_numpy(), self.min_length
            ):
                # Fragments are sorted by corpus position, so this key puts the occurrences in corpus order too.
                sort_keys = repeats.strings << 32 | repeats.offsets
                earliest = np.minimum.reduceat(sort_keys, repeats.bounds[:-1])[
                    bounds_to_run_ids(repeats.bounds)
                ]
                yield build_output(fragments, repeats, sort_keys == earliest)

        return map_groups(level.sorted, ["bucket"], [], scan_suffix_arrays, schema)

    @staticmethod
    def _later_occurrences(
        fragments: pa.RecordBatch, repeats: RepeatGroups, is_first: np.ndarray
    ) -> pa.RecordBatch:
        """Return the merged byte spans of all occurrences except the first in each group."""
        fragment_idx, offsets, lengths = (column[~is_first] for column in repeats[1:])
        fragment_idx, offsets, ends = _merged(fragment_idx, offsets, offsets + lengths)
        doc_id, variant, start = (
            column[fragment_idx] for column in columns(fragments, *_POSITION_COLUMNS)
        )
        return pa.record_batch(
            {
                "doc_id": doc_id,
                "variant": variant,
                "start": start + offsets,
                "end": start + ends,
            }
        )


def _texts(docs: DataFrame) -> DataFrame:
    content = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS bytes"
    )
    return content.withColumn("variant", F.hash("bytes"))


def _merged(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each key, and return them sorted by key and start."""
    starts = np.sort(keys << 32 | starts)
    ends = np.sort(keys << 32 | ends)
    gap_before = np.ones(len(starts) + 1, bool)
    gap_before[1:-1] = starts[1:] > ends[:-1]
    starts = starts[gap_before[:-1]]
    ends = ends[gap_before[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _group_spans_by_document(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    doc_idx, starts, ends = _merged(
        bounds_to_run_ids(bounds), *columns(batch, "start", "end")
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    keys = batch.select(["doc_id", "variant"]).take(bounds[:-1])
    yield keys.append_column(
        "spans", pa.ListArray.from_arrays(run_bounds(doc_idx), spans)
    )
