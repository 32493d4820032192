"""An exact Jaccard similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When each set's items are sorted by ascending frequency, two similar sets must share an item in their prefixes.
Only the prefixes are joined, so items that appear in nearly every set produce no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import Lookup, join_lookups, get_shuffle_partitions
from fleetlens.operators.ordering import aggregate_preceding_rows
from fleetlens.storage.scratch import materialize

# Approximate maximum number of set items held in one row. Larger sets are processed in chunks.
DEFAULT_CHUNK_SIZE = 4096


def find_similar_sets(
    members: DataFrame, threshold: float, piece_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Find pairs of sets, given as ``owner`` and ``item`` rows, with a Jaccard similarity of at least ``threshold``.

    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    members = materialize(members.select("owner", "item").distinct())
    # Deduplicate identical sets so each is searched once, with its smallest owner as the representative.
    signatures = materialize(
        members.groupBy("owner").agg(
            F.expr("count(*) AS size"),
            F.expr(
                "struct(bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS signature"
            ),
        )
    )
    unique_sets = signatures.groupBy("signature", "size").agg(
        F.expr("min(owner) AS owner"), F.expr("count(*) AS copies")
    )
    set_items = join_lookups(
        members, Lookup(unique_sets.select("owner", "size"), "owner"), how="inner"
    )
    ranked = materialize(_rank_items(set_items, piece_size))
    candidates = materialize(_generate_candidate_pairs(ranked, least))
    similar_pairs = _count_shared_items(candidates, ranked, piece_size).filter(
        _meets_threshold(least, "shared", "size_a", "size_b")
    )
    identical_pairs = unique_sets.filter("copies > 1").selectExpr(
        "owner AS owner_a",
        "owner AS owner_b",
        "size AS size_a",
        "size AS size_b",
        "size AS shared",
    )
    return _expand_duplicate_sets(
        materialize(union_by_name([similar_pairs, identical_pairs])),
        signatures,
        unique_sets,
    )


def _meets_threshold(least: Fraction, overlap: str, size_a: str, size_b: str) -> Column:
    """Check in integer arithmetic whether sets with these sizes and overlap reach the similarity ``least``."""
    return F.expr(
        f"({overlap}) * {least.denominator} >= ({size_a} + {size_b} - ({overlap})) * {least.numerator}"
    )


def _rank_items(set_items: DataFrame, piece_size: int) -> DataFrame:
    """Add ``remaining``: the number of items in the set from this one onward, in ascending frequency order."""
    frequencies = Lookup(
        set_items.groupBy("item").agg(F.expr("count(*) AS frequency")), "item"
    )
    items = join_lookups(set_items, frequencies).selectExpr(
        "*", "pmod(hash(item), 256) AS lot", "1L AS rarer"
    )
    bucket = F.when(F.col("size") > piece_size, F.struct("frequency", "lot"))
    ranked = aggregate_preceding_rows(
        items, ["owner"], ["frequency", "lot", "item"], bucket, rarer=F.sum
    )
    return ranked.selectExpr(
        "owner", "size", "item", "size - coalesce(rarer, 0) AS remaining"
    )


def _generate_candidate_pairs(ranked: DataFrame, least: Fraction) -> DataFrame:
    """Return pairs, smaller set first, that share a prefix item with enough items remaining to reach the threshold."""
    index_prefix = ranked.filter(_meets_threshold(least, "remaining", "size", "size"))
    probe_prefix = ranked.filter(
        _meets_threshold(least, "remaining", "remaining", "size")
    )
    return (
        join_lookups(
            _add_side_suffix(probe_prefix, "b", "item"),
            Lookup(_add_side_suffix(index_prefix, "a", "item"), "item"),
            how="inner",
        )
        .filter("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
        .filter(
            _meets_threshold(
                least, "least(remaining_a, remaining_b)", "size_a", "size_b"
            )
        )
        .select("owner_a", "owner_b", "size_a", "size_b")
        .distinct()
    )


def _count_shared_items(
    candidates: DataFrame, ranked: DataFrame, piece_size: int
) -> DataFrame:
    """Compute each pair's intersection size, hash-partitioning both sets into as many chunks as the larger needs."""
    pairs = candidates.selectExpr(
        "*",
        f"shiftleft(1, int(greatest(ceil(log2(size_b / {piece_size})), 0))) AS cuts",
    )
    chunk_counts = pairs.selectExpr(
        "explode(array(owner_a, owner_b)) AS owner", "cuts"
    ).distinct()
    chunks = materialize(
        join_lookups(
            ranked.select("owner", "item"), Lookup(chunk_counts, "owner"), how="inner"
        )
        .groupBy("owner", "cuts", F.expr("pmod(hash(item), cuts) AS piece"))
        .agg(F.collect_list("item").alias("items"))
    )
    chunk_lookups = (
        Lookup(
            _add_side_suffix(chunks, side, "cuts", "piece"),
            f"owner_{side}",
            "cuts",
            "piece",
        )
        for side in "ab"
    )
    return (
        join_lookups(
            pairs.selectExpr("*", "explode(sequence(0, cuts - 1)) AS piece"),
            *chunk_lookups,
            how="inner",
        )
        .groupBy(*candidates.columns)
        .agg(F.expr("sum(size(array_intersect(items_a, items_b))) AS shared"))
    )


def _expand_duplicate_sets(
    pairs: DataFrame, signatures: DataFrame, unique_sets: DataFrame
) -> DataFrame:
    duplicates = join_lookups(
        signatures.withColumnRenamed("owner", "copy"),
        Lookup(unique_sets, "signature", "size"),
    )
    duplicates = materialize(duplicates.select("owner", "copy"))
    expanded_a = join_lookups(
        pairs, Lookup(_add_side_suffix(duplicates, "a"), "owner_a")
    )
    # One row can fan out into a very large number of pairs, so repartition before expanding the second side.
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    return (
        join_lookups(
            expanded_a.repartition(num_partitions, "copy_a", "owner_b"),
            Lookup(_add_side_suffix(duplicates, "b"), "owner_b"),
        )
        .filter("owner_a != owner_b OR copy_a < copy_b")
        .selectExpr(
            "least(copy_a, copy_b) AS owner_a",
            "greatest(copy_a, copy_b) AS owner_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _add_side_suffix(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Append ``_<side>`` to every column name except the join keys."""
    return df.toDF(
        *(name if name in join_keys else f"{name}_{side}" for name in df.columns)
    )
