"""Level-wise frequent itemset mining.

Each row represents the baskets that contain a frequent ``prefix`` followed, in sorted order, by the items in ``rest``.
Itemsets are counted map-side, so only partial counts are shuffled. Items that do not extend a prefix to a frequent
itemset are pruned from ``rest`` before the next level, which prevents combinatorial explosion on a few large baskets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups, get_shuffle_partitions
from fleetlens.storage.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: float, min_baskets: int, max_size: int
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` items from ``basket`` and ``item`` rows.

    Returns the sorted ``items`` with their ``baskets`` count, ``support`` and ``lift``. Infrequent items are dropped
    before baskets are assembled, so no basket exceeds the mean basket size divided by ``min_support``.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    frequent_items = Lookup(
        materialize(
            basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
        ),
        "item",
    )

    suffixes = _extend_prefixes(
        _deduplicate_baskets(
            join_lookups(basket_items, frequent_items, how="left_semi")
        )
    )
    levels = [_find_frequent_extensions(suffixes, min_count)]
    while len(levels) + 1 < max_size and not levels[-1].isEmpty():
        suffixes = _extend_prefixes(_pruned(suffixes, levels[-1]))
        levels.append(_find_frequent_extensions(suffixes, min_count))

    itemsets = union_by_name(levels).selectExpr(
        "array_append(prefix, item) AS items", "baskets"
    )
    support = F.col("baskets") / total_baskets
    return (
        join_lookups(
            materialize(itemsets.selectExpr("*", "explode(items) AS item")),
            frequent_items,
        )
        .groupBy("items", "baskets")
        .agg(
            support.alias("support"),
            (support / F.product(F.col("count") / total_baskets)).alias("lift"),
        )
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Merge identical baskets into one row with a count and an empty prefix.

    The result is small but expensive to process, so it is repartitioned to spread the work across all tasks.
    """
    baskets = basket_items.groupBy("basket").agg(
        F.expr("sort_array(collect_list(item)) AS rest")
    )
    distinct_baskets = materialize(
        baskets.groupBy("rest").agg(F.expr("count(*) AS baskets"))
    )
    repartitioned = distinct_baskets.repartition(
        get_shuffle_partitions(basket_items.sparkSession), "rest"
    )
    return repartitioned.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "baskets")


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Append each item of ``rest`` in turn to ``prefix``, keeping the items after it as the new ``rest``."""
    return (
        suffixes.selectExpr("*", "posexplode(rest) AS (place, item)")
        .filter("place + 1 < size(rest)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
    )


def _find_frequent_extensions(suffixes: DataFrame, min_count: int) -> DataFrame:
    """Return each ``prefix`` and ``item`` pair that co-occurs in at least ``min_count`` baskets."""
    candidates = suffixes.withColumn("item", F.explode("rest")).groupBy(
        "prefix", "item"
    )
    return materialize(
        candidates.agg(F.expr("sum(baskets) AS baskets")).filter(
            F.col("baskets") >= min_count
        )
    )


def _pruned(suffixes: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune each ``rest`` to the items that extend its prefix to a frequent itemset."""
    items_by_prefix = materialize(
        extensions.groupBy("prefix").agg(F.collect_list("item").alias("useful"))
    )
    return join_lookups(
        suffixes, Lookup(items_by_prefix, "prefix"), how="inner"
    ).selectExpr(
        "prefix", "sort_array(array_intersect(rest, useful)) AS rest", "baskets"
    )
