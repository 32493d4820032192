import random
from collections import Counter
from itertools import combinations

import pytest

from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.itemsets import find_frequent_itemsets
from fleetlens.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, collect_sorted


@pytest.mark.parametrize("threshold", [0.25, 0.6])
def test_similar_sets_match_brute_force_jaccard(spark, without_broadcasts, threshold):
    rng = random.Random(5)
    base_sets = [rng.sample(range(10, 400), rng.randint(2, 60)) for _ in range(8)]
    sets = [
        {1, 2, *(item for item in rng.choice(base_sets) if rng.random() < 0.8)}
        for _ in range(70)
    ]
    # Add exact duplicates, tiny sets, and a pair whose Jaccard similarity equals the higher threshold.
    sets += [sets[0]] * 30 + [
        sets[1],
        {1},
        {1},
        {1, 2},
        {501, 502, 503},
        {501, 502, 503, 504, 505},
    ]
    expected = [
        (id_a, id_b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    df = create_literal_df(spark, rows + rows[:50], "owner bigint, item bigint")
    assert_same_rows(
        collect_sorted(find_similar_sets(df, threshold, piece_size=8)), expected
    )


def test_frequent_itemsets_respect_max_size_with_large_baskets(spark):
    rng = random.Random(6)
    baskets = [set(rng.sample(range(25), rng.randint(1, 5))) for _ in range(97)] + [
        set(range(40))
    ] * 3
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, rows * 2, "basket int, item int"), 0.05, 3, max_size=3
    )
    expected = {items: count for items, count in counts.items() if count >= 5}
    assert {len(items) for items in expected} == {2, 3}
    assert {tuple(row.items): row.baskets for row in itemsets_df.collect()} == expected


@pytest.mark.parametrize("max_size", [2, 9])
def test_itemset_support_counts_duplicate_baskets_for_any_max_size(
    spark, without_broadcasts, max_size
):
    rng = random.Random(8)
    baskets = [set(rng.sample("abcdefghij", rng.randint(1, 6))) for _ in range(60)] + [
        set("acegi")
    ] * 30
    sizes = range(2, max_size + 1)
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, rows, "basket int, item string"), 0.1, 3, max_size
    )
    expected = {items: count for items, count in counts.items() if count >= 9}
    assert {tuple(row.items): row.baskets for row in itemsets_df.collect()} == expected
