import pytest

from fleetlens.llm import linking
from fleetlens.llm.chosen_path import ChosenPathJoin
from fleetlens.llm.queries import similar_documents
from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted


@pytest.fixture
def depths(monkeypatch):
    """Record the depth passed to each ``ChosenPathJoin.runs_needed`` call."""

    def spy_runs_needed(join, depth, original=ChosenPathJoin.runs_needed):
        recorded_depths.append(depth)
        return original(join, depth)

    recorded_depths = []
    monkeypatch.setattr(ChosenPathJoin, "runs_needed", spy_runs_needed)
    return recorded_depths


def expected_components(rows, threshold=0.8):
    def ngrams(text):
        words = split_words(text)
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left, right):
        passes_size_filter = (
            left
            and right
            and min(len(left), len(right)) / max(len(left), len(right)) >= threshold
        )
        return (
            passes_size_filter
            and (overlap := len(left & right)) / (len(left) + len(right) - overlap)
            >= threshold
        )

    return sort_rows(
        brute_force_components(
            [(doc_id, ngrams(text)) for doc_id, text in rows], is_similar
        )
    )


def test_similar_documents_matches_brute_force(spark, corpus, corpus_texts):
    expected = expected_components(corpus_texts)
    assert collect_sorted(similar_documents(spark, corpus)) == expected
    assert sum(not kept for *_, kept in expected) > 50


def test_handles_nulls_duplicates_and_extreme_text_lengths(spark):
    long_text = generate_text(1, 200_000)
    typical_text = generate_text(2, 60)
    texts = [
        None,
        None,
        "",
        " \n",
        "one two",
        "one\ttwo ",
        "one two three",
        long_text,
        replace_random_words(long_text, 1, 50),
        "x" * 10**6,
    ]
    rows = [
        *enumerate(texts),
        (20, typical_text),
        (20, typical_text),
        (None, typical_text),
        (20, generate_text(3, 60)),
        (None, generate_text(4, 60)),
    ]
    assert collect_sorted(
        ChosenPathJoin().classes(make_documents_df(spark, rows))
    ) == expected_components(rows)


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(300):
        words = [f"w{pair}x{i}" for i in range(54)]
        rows += enumerate(map(" ".join, (words, words[:44], words[11:])), 3 * pair)
    actual = collect_sorted(
        ChosenPathJoin().classes(make_documents_df(spark, rows)), "doc_id", "n_links"
    )
    assert actual == [(doc_id, int(doc_id % 3 < 2)) for doc_id, _ in rows]


def test_finds_all_links_in_oversized_buckets_dense_clusters_and_chains(
    spark, without_broadcasts, depths
):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    chain_words = generate_text(3, 700).split(" ")
    cluster = [replace_random_words(base_text, seed, seed % 4) for seed in range(120)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(100 + seed, 25)}" for seed in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    rows = list(enumerate(cluster + boilerplate_texts + chain))
    join = ChosenPathJoin(bucket_rows=24, block_rows=16, max_depth=8)
    assert collect_sorted(
        join.classes(make_documents_df(spark, rows))
    ) == expected_components(rows)
    assert max(depths) == 8


def test_dense_cluster_is_not_split_further(spark, depths):
    rows = [
        (seed, replace_random_words(generate_text(1, 200), seed, 1))
        for seed in range(100)
    ]
    assert collect_sorted(
        ChosenPathJoin(bucket_rows=24).classes(make_documents_df(spark, rows))
    ) == expected_components(rows)
    assert max(depths) == 4


def test_deduplicate_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (7, None),
        (None, generate_text(2, 50)),
        (9, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = ChosenPathJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(
        [rows[1], *rows[3:]]
    )


def test_cluster_contraction_preserves_transitive_links_and_unlinked_documents(
    spark, without_broadcasts
):
    chain_words = generate_text(1, 400).split(" ")
    chain = [" ".join(chain_words[start : start + 120]) for start in range(0, 200, 8)]
    dense_cluster, sparse_cluster = (
        [replace_random_words(chain[0], seed, seed % edits) for seed in range(90)]
        for edits in (3, 7)
    )
    chain_end_cluster, neighbors = (
        [replace_random_words(text, seed, 1) for seed in range(40)]
        for text in (chain[-1], sparse_cluster[6])
    )
    rows = [
        *enumerate(
            chain_end_cluster + dense_cluster + sparse_cluster + chain + neighbors
        ),
        (None, replace_random_words(chain[0], 999, 1)),
    ]
    expected = [(doc_id,) for doc_id, _, _, kept in expected_components(rows) if kept]
    deduplicated = ChosenPathJoin(
        bucket_rows=24, block_rows=16, max_depth=4
    ).deduplicate(make_documents_df(spark, rows))
    assert (
        collect_sorted(deduplicated, "doc_id") == expected and 20 < len(expected) < 90
    )


def test_shuffled_rows_scale_linearly_with_near_duplicates(spark, monkeypatch):
    def spy_map_groups(df, *args, original=linking.map_groups):
        row_counts[-1] += df.count()
        return original(df, *args)

    row_counts, text = [], generate_text(1, 120)
    monkeypatch.setattr(linking, "map_groups", spy_map_groups)
    for size in (600, 1200):
        row_counts.append(0)
        docs = make_documents_df(
            spark, [(seed, replace_random_words(text, seed, 1)) for seed in range(size)]
        )
        assert collect_sorted(
            ChosenPathJoin(bucket_rows=64, block_rows=64).deduplicate(docs), "doc_id"
        ) == [(0,)]
    assert row_counts[1] < 2.4 * row_counts[0]


def test_handles_empty_input(spark):
    assert ChosenPathJoin().classes(make_documents_df(spark, [])).count() == 0


def test_runs_needed_increases_with_recall_and_depth():
    assert (
        ChosenPathJoin(recall=0.9).runs_needed(4)
        < ChosenPathJoin().runs_needed(4)
        < ChosenPathJoin().runs_needed(8)
    )
    with pytest.raises(ValueError):
        ChosenPathJoin(recall=1)
