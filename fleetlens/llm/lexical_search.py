"""Exact top-k BM25 search using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

The index is partitioned by document into shards of a few megabytes, so building it needs no shuffle and posting lists
stay bounded even for a term that occurs in every document. A search joins blocks of queries to the posting lists of
their terms, and each task sorts a shard's posting lists by impact.

Scoring a document marks its position in every posting list as seen. A list's *best position* is the end of its fully
seen prefix, which may be far past the last position read. The impacts just after the best positions give an upper
bound on the score of any unseen document, and the scan resumes from there. It stops once that bound is strictly below
the k-th score, since a tied document could still win on id. The k-th score carries over between shards.
"""

import math
import secrets
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    flatten_bytes,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    run_sums,
    slice_by_size,
)
from fleetlens.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    iter_group_aligned_batches,
)
from fleetlens.llm.words import WordSpans
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import top_n_per_group
from fleetlens.storage.scratch import materialize

SHARD_BYTES = 2**23
_MAX_DOCS_PER_SHARD = 2**16

# One row per shard and term: ``docs`` holds 16-bit shard-local document numbers and ``counts`` 32-bit term frequencies.
# The empty term is the shard's document list. Its counts are document lengths, and it is the only row with ``doc_ids``.
_INDEX_SCHEMA = "shard long, term binary, df long, occurrences long, docs binary, counts binary, doc_ids array<long>"
_DOC_LIST_TERM = b""

_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()),
    np.uint8,
)


class TokenizedTerms(WordSpans):
    """Text tokenized into runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased."""

    def _in_word(self) -> np.ndarray:
        return _IS_TERM_BYTE[self.data]

    @cached_property
    def strings(self) -> pa.Array:
        return to_binary_array(
            _LOWERCASE_TABLE[self.data[self._in_word()]],
            counts_to_bounds(self.ends - self.starts),
        )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index of all terms in ``docs`` (``doc_id``, ``text``). It can be persisted and reused.

    The index stores no corpus-wide statistics, so new documents can be indexed separately and appended.

    Rows with a null id or no terms (such as null or empty text) are neither indexed nor counted. Long texts are not
    truncated, and duplicate rows are indexed as separate documents. Extra columns are ignored, and empty input
    returns an empty index.
    """

    def index_shards(batches: Batches) -> Batches:
        for batch in batches:
            sizes = np.maximum(
                np.diff(flatten_bytes(batch["text"])[1]),
                shard_bytes // _MAX_DOCS_PER_SHARD + 1,
            )
            for shard_slice in slice_by_size(sizes, shard_bytes):
                yield from _index_shard(batch[shard_slice])

    # A shard's id is the row number of its first row. The random salt avoids id collisions between separate builds.
    row_no = f"monotonically_increasing_id() ^ {secrets.randbits(63)}L AS row_no"
    rows = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "binary(text) AS text", row_no
    )
    return materialize(map_batches(rows, index_shards, _INDEX_SCHEMA))


def _index_shard(rows: pa.RecordBatch) -> Batches:
    def encode_postings(
        terms: pa.Array,
        bounds: np.ndarray,
        docs: np.ndarray,
        counts: np.ndarray,
        ids: pa.Array,
    ) -> Batches:
        yield pa.record_batch(
            {
                "shard": pa.repeat(rows["row_no"][0], len(terms)),
                "term": terms,
                "df": np.diff(bounds),
                "occurrences": run_sums(counts, bounds),
                "docs": to_binary_array(docs.astype("<u2"), bounds),
                "counts": to_binary_array(counts.astype("<u4"), bounds),
                "doc_ids": ids,
            }
        )

    terms = TokenizedTerms(rows["text"])
    lengths = terms.counts[terms.counts > 0]
    doc_ids = rows["doc_id"].filter(terms.counts > 0)
    all_docs = np.arange(len(lengths))
    doc_list = pa.ListArray.from_arrays([0, len(lengths)], doc_ids)
    yield from encode_postings(
        pa.array([_DOC_LIST_TERM]),
        np.array([0, len(lengths)]),
        all_docs,
        lengths,
        doc_list,
    )

    token_ids, vocabulary = terms.numbered()
    postings, counts = np.unique(
        token_ids * _MAX_DOCS_PER_SHARD + np.repeat(all_docs, lengths),
        return_counts=True,
    )
    term_ids, docs = np.divmod(postings, _MAX_DOCS_PER_SHARD)
    yield from encode_postings(
        vocabulary,
        run_bounds(term_ids),
        docs,
        counts,
        pa.nulls(len(vocabulary), doc_list.type),
    )


class TopKDocuments:
    """The running top-k documents for one query, ordered by score descending, then id ascending."""

    def __init__(self, size: int):
        self._size = size
        self.scores = self.doc_ids = np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """The minimum score that can still enter the top k."""
        return self.scores[-1] if len(self.scores) == self._size else 1

    def admit(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        if (eligible := scores >= self.bar).any():
            scores = np.concatenate([self.scores, scores[eligible]])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[eligible]])
            top_indices = np.lexsort([doc_ids, -scores])[: self._size]
            self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


class ImpactLists:
    """Concatenated posting lists from one shard, each sorted by descending impact, with positions indexed by document."""

    def __init__(
        self,
        bounds: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        doc_ids: np.ndarray,
    ):
        self._bounds = bounds
        self._list_at = bounds_to_run_ids(bounds)
        self._doc_ids = doc_ids
        order = np.argsort((self._list_at << 32) - impacts)
        self._doc_at = docs[order]
        self._impact_at = impacts[order]
        self._positions = np.argsort(self._doc_at, kind="stable")
        self._position_counts = np.bincount(docs, minlength=len(doc_ids))
        self._position_bounds = counts_to_bounds(self._position_counts)

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> int:
        """Update ``top_k`` with every document that could enter it, and return the number of documents scored.

        Each document is scored at most once. Each pass reads the unseen positions just after every best position.
        The scan length doubles on each pass, which keeps the number of passes logarithmic.
        """
        list_weights = np.zeros(len(self._bounds), np.int64)
        list_weights[list_ids] = weights
        seen = bytearray(len(self._doc_at))
        is_seen = np.frombuffer(seen, bool)
        cursors, ends, scan_length, num_scored = (
            self._bounds[list_ids],
            self._bounds[list_ids + 1],
            1,
            0,
        )
        while weights @ self._impact_at[cursors] >= top_k.bar:
            scanned = concat_ranges(cursors, np.minimum(scan_length, ends - cursors))
            docs = np.unique(self._doc_at[scanned[~is_seen[scanned]]])
            counts = self._position_counts[docs]
            doc_positions = self._positions[
                concat_ranges(self._position_bounds[docs], counts)
            ]
            is_seen[doc_positions] = True
            term_scores = (
                list_weights[self._list_at[doc_positions]]
                * self._impact_at[doc_positions]
            )
            top_k.admit(
                np.add.reduceat(term_scores, counts_to_bounds(counts)[:-1]),
                self._doc_ids[docs],
            )

            cursors = np.array(
                [seen.find(0, *span) for span in zip(cursors.tolist(), ends.tolist())]
            )
            has_unseen = cursors >= 0
            cursors, ends, weights = (
                cursors[has_unseen],
                ends[has_unseen],
                weights[has_unseen],
            )
            scan_length = 2 * scan_length
            num_scored = num_scored + len(docs)
        return num_scored


@dataclass(frozen=True)
class BestPositionSearch:
    """Finds each query's ``top`` documents by BM25, using integer scores so that ties are exact.

    For N documents with L terms in total, a term with document frequency df has the weight
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n terms has the length norm
    ``m = 100 - b_percent + b_percent n N div L``, and a term with frequency tf in it has the impact
    ``10^9 tf div (1000 tf + k1_tenths m)``. The score is the sum of weight times impact over the query's terms,
    including repeats. Each shard is read once per block of about ``block_queries`` queries.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_queries: int = 1024

    def __post_init__(self):
        if (
            self.top < 1
            or self.block_queries < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top and block_queries must be positive, k1 not negative, and b from 0 to 100 percent"
            )

    def search(self, index: DataFrame, queries: DataFrame) -> DataFrame:
        """Rank the documents indexed by :func:`build_index` for each row of ``queries`` (``item_id``, ``text``).

        Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Only positive scores are returned, and ties
        go to the smaller id. Null or empty text matches nothing, and long text is not truncated. Each row is a
        separate query, even if its id is null or duplicated. Extra columns are ignored, and empty input returns no rows.
        """
        tokenized = materialize(
            queries.select(
                "item_id",
                F.monotonically_increasing_id().alias("query"),
                _tokenize("text"),
            )
        )
        n_docs, n_terms = (
            index.filter(F.col("term") == _DOC_LIST_TERM)
            .groupBy()
            .sum("df", "occurrences")
            .fillna(0)
            .first()
        )
        postings = join_lookups(
            index.drop("occurrences"),
            Lookup(self._demand(index, tokenized, n_docs), "term"),
            how="inner",
        )
        sorted_postings = postings.repartition("block", "shard").sortWithinPartitions(
            "block", "shard", "term"
        )
        search_shards = partial(self._search_shards, n_docs=n_docs, n_terms=n_terms)
        hits = map_batches(
            sorted_postings, search_shards, "query long, doc_id long, score long"
        )
        ranked = top_n_per_group(
            hits, ["query"], [F.desc("score"), "doc_id"], self.top, "rank"
        )
        return ranked.join(tokenized, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _demand(self, index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
        """Return each ``term`` a query ``block`` needs, including the document list, with its queries and weights."""
        term_counts = materialize(
            queries.selectExpr("query", "explode(terms) AS term")
            .groupBy("query", "term")
            .count()
        )
        idf_weights = materialize(
            join_lookups(
                index.select("term", "df"),
                Lookup(term_counts.select("term").distinct(), "term"),
                how="left_semi",
            )
            .groupBy("term")
            .agg(
                F.expr(
                    f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(df) + 1))) AS weight"
                )
            )
            .filter("weight > 0")
        )
        num_blocks = math.ceil(queries.count() / self.block_queries)
        block_terms = (
            join_lookups(term_counts, Lookup(idf_weights, "term"), how="inner")
            .groupBy(
                F.pmod(F.xxhash64("query"), max(num_blocks, 1)).alias("block"), "term"
            )
            .agg(
                F.expr(
                    "collect_list(struct(query, weight * count AS weight)) AS serves"
                )
            )
        )
        doc_list_terms = index.sparkSession.range(num_blocks).select(
            F.col("id").alias("block"), F.lit(_DOC_LIST_TERM).alias("term")
        )
        return materialize(union_by_name([block_terms, doc_list_terms]))

    def _search_shards(self, batches: Batches, n_docs: int, n_terms: int) -> Batches:
        """Yield the top-k documents for each block's queries across all shards in this partition."""
        for _, shards in groupby(
            _iter_shards(batches), lambda shard: shard["block"][0].as_py()
        ):
            top_k_by_query = defaultdict(partial(TopKDocuments, self.top))
            for shard in shards:
                impact_lists, term_queries = (
                    self._impact_lists(shard[:1], shard[1:], n_docs, n_terms),
                    shard["serves"][1:],
                )
                query, weights = (
                    column.to_numpy() for column in term_queries.flatten().flatten()
                )
                list_ids, query_order = bounds_to_run_ids(
                    counts_to_bounds(term_queries.value_lengths().to_numpy())
                ), np.argsort(query)
                for indices in (
                    query_order[start:stop]
                    for start, stop in pairwise(run_bounds(query[query_order]))
                ):
                    impact_lists.search(
                        list_ids[indices],
                        weights[indices],
                        top_k_by_query[query[indices[0]]],
                    )
            for query, top_k in top_k_by_query.items():
                query_ids = np.full(len(top_k.scores), query)
                yield pa.record_batch(
                    {"query": query_ids, "doc_id": top_k.doc_ids, "score": top_k.scores}
                )

    def _impact_lists(
        self,
        doc_list: pa.RecordBatch,
        postings: pa.RecordBatch,
        n_docs: int,
        n_terms: int,
    ) -> ImpactLists:
        lengths, term_freqs = (
            flatten_bytes(rows["counts"])[0].view("<u4").astype(np.int64)
            for rows in (doc_list, postings)
        )
        b = self.b_percent
        docs = flatten_bytes(postings["docs"])[0].view("<u2")
        norms = np.array(
            [100 - b + b * length * n_docs // n_terms for length in lengths.tolist()],
            np.int64,
        )
        impacts = (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms[docs])
        )
        return ImpactLists(
            counts_to_bounds(postings["df"].to_numpy()),
            docs,
            impacts,
            doc_list["doc_ids"].flatten().to_numpy(),
        )


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block and shard. The first row of each is the shard's document list."""
    for batch, bounds in iter_group_aligned_batches(batches, ["block", "shard"]):
        yield from (batch[start:stop] for start, stop in pairwise(bounds))


def _tokenize(text_col: str) -> Column:
    @make_arrow_udf("array<binary>")
    def split_terms(texts: pa.Array) -> pa.Array:
        terms = TokenizedTerms(texts)
        return pa.ListArray.from_arrays(terms.bounds, terms.strings)

    return split_terms(F.col(text_col).cast("binary")).alias("terms")
