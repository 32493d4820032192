import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.arrays import counts_to_bounds
from fleetlens.llm.lexical_search import (
    BestPositionSearch,
    ImpactLists,
    TopKDocuments,
    build_index,
)
from fleetlens.llm.queries import benchmark_search
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_matches_expected_sql, sort_rows, collect_sorted


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_ranking(rows, items, top=20):
    docs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in rows
        if doc_id is not None and tokenize(text)
    ]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)

    def bm25_score(counts, terms):
        norm = 75 + 25 * counts.total() * len(docs) // n_terms
        idf_weights = (
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        )
        return sum(
            w * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
            for w, term in zip(idf_weights, terms)
        )

    for item_id, terms in ((item_id, tokenize(text)) for item_id, text in items):
        top_docs = sorted(
            (-bm25_score(counts, terms), doc_id) for doc_id, counts in docs
        )[:top]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score < 0
        )


def run_search(spark, rows, items, shard_bytes=2**20, **options):
    queries = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    return collect_sorted(
        BestPositionSearch(**options).search(
            build_index(make_documents_df(spark, rows), shard_bytes), queries
        )
    )


def search_impact_matrix(impacts, top):
    """Run a top-k search over a term-by-document impact matrix, with all term weights set to 1."""
    term_ids, doc_ids = np.nonzero(impacts)
    bounds = counts_to_bounds(np.bincount(term_ids))
    top_k = TopKDocuments(top)
    impact_lists = ImpactLists(
        bounds, doc_ids, impacts[term_ids, doc_ids], np.arange(impacts.shape[1])
    )
    return (
        impact_lists.search(
            np.unique(term_ids), np.ones_like(np.unique(term_ids)), top_k
        ),
        top_k,
    )


def test_corpus_ranking_matches_exhaustive_scoring(spark, corpus):
    assert (
        assert_matches_expected_sql(
            benchmark_search(spark, corpus), corpus, "benchmark_search"
        )
        == 800
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=1, max_size=40),
    st.integers(1, 5),
)
def test_early_termination_preserves_top_k_and_tie_breaking(rows, top):
    _, top_k = search_impact_matrix(np.array(rows).T, top)
    expected = sorted(
        (-sum(row), doc_id) for doc_id, row in enumerate(rows) if any(row)
    )[:top]
    assert list(zip(-top_k.scores, top_k.doc_ids)) == expected


def test_best_position_bound_terminates_earlier_than_last_read_bound():
    # The list heads sum to 180, but scoring those documents also reveals the second position of each list.
    n_scored, top_k = search_impact_matrix(
        np.array([[90, 80, *[5] * 100], [70, 90, *[5] * 100]]), top=2
    )
    assert n_scored == 2 and top_k.doc_ids.tolist() == [1, 0]


@pytest.mark.parametrize("shard_bytes, block_queries", [(300, 4), (2**20, 1000)])
def test_ranking_is_independent_of_shard_and_block_size(
    spark, without_broadcasts, shard_bytes, block_queries
):
    rng = random.Random(5)
    vocabulary = [*"abcdefgh", "Été", "ÉTÉ", "X1", "x1"]
    texts = [
        "all " + "-".join(rng.choices(vocabulary, k=rng.randint(0, 6)))
        for _ in range(330)
    ]
    rows = [*zip(rng.sample(range(-500, 500), 450), [*texts[30:], *["all a b"] * 150])]
    items = [*enumerate(texts[:30]), (30, "all")]
    actual = run_search(
        spark, rows, items, shard_bytes, top=7, block_queries=block_queries
    )
    assert actual == sort_rows(brute_force_ranking(rows, items, top=7))


def test_incrementally_appended_index_matches_full_ranking(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 25, 20 + doc_id)) for doc_id in range(40)]
    items = [(1, generate_text(3, 15))]
    for batch in (rows[:30], rows[30:]):
        build_index(make_documents_df(spark, batch)).write.mode("append").parquet(
            str(tmp_path / "index")
        )
    queries = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    results_df = BestPositionSearch().search(
        spark.read.parquet(str(tmp_path / "index")), queries
    )
    assert collect_sorted(results_df) == sort_rows(brute_force_ranking(rows, items))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "rare"),
        *[(4, "rare twin")] * 2,
        (5, long_text),
        (6, "twin " * 70_000),
    ]
    items = [
        (1, None),
        (2, ""),
        (None, "RARE rare"),
        *[(3, "twin_the")] * 2,
        (4, "unknown"),
        (5, long_text[:100_000]),
    ]
    assert run_search(spark, rows, items) == sort_rows(brute_force_ranking(rows, items))


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    rows = [(doc_id, "common") for doc_id in range(1000)]
    assert run_search(spark, rows, [(1, "common")]) == []


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, "")], [(1, "word")])],
)
def test_handles_empty_input(spark, rows, items):
    assert run_search(spark, rows, items) == []
