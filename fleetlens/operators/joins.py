"""Skew-aware joins from a fact table to its lookup (dimension) tables."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.storage.scratch import materialize

# Hot keys are detected from a sample of the stored data, which affects partitioning but never the result. The sample
# scales with the partition count, so that even a key with only one task's worth of rows is sampled many times.
_MIN_SAMPLE_BYTES = 32 * 2**20
_SAMPLE_BYTES_PER_PARTITION = 64 * 2**10
_MIN_HOT_KEY_SAMPLES = 16


class Lookup:
    """A lookup table and the join key columns it shares with the fact table."""

    may_broadcast = True

    def __init__(self, frame: DataFrame, *keys: str):
        self.frame = frame
        self.keys = list(keys)

    @property
    def key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"

    def join(
        self, left: DataFrame, right: DataFrame, how: str, *extra_keys: str
    ) -> DataFrame:
        """Join two DataFrames on the lookup keys and any ``extra_keys``, which must be non-null."""
        return left.join(right, [*self.keys, *extra_keys], how)


class NullSafeLookup(Lookup):
    """A lookup joined with null-safe equality, so null keys match each other."""

    def join(
        self, left: DataFrame, right: DataFrame, how: str, *extra_keys: str
    ) -> DataFrame:
        aliases = {key: f"_their_{key}" for key in (*extra_keys, *self.keys)}
        condition = F.expr(
            " AND ".join(
                f"{key} {'=' if key in extra_keys else '<=>'} {aliases[key]}"
                for key in aliases
            )
        )
        return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )


class ShuffleLookup(Lookup):
    """A lookup that is always shuffled, because its on-disk size does not bound its in-memory size.

    Full-text columns, for example, can expand a thousandfold when read.
    """

    may_broadcast = False

    def __init__(self, frame: DataFrame, *keys: str):
        super().__init__(frame.hint("merge"), *keys)


class BucketedLookup(Lookup):
    """A lookup bucketed by a unique integer key. A left join never shuffles it.

    Salting would force a shuffle, so fact rows with hot keys instead pass through the bucketed join under random,
    non-matching keys and get their lookup row from a broadcast of at most four rows per shuffle partition.
    """

    @property
    def key_hash(self) -> str:
        """Use the key itself rather than a hash, so that reading hot keys benefits from bucket pruning."""
        return f"zeroifnull(bigint({self.keys[0]}))"


def join_lookups(facts: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to the fact table (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    The result is the same as with plain joins. The join strategy depends on input sizes:

    * A lookup within the session's broadcast threshold is broadcast.
    * If the facts fit instead, their keys are broadcast to prefilter the lookup before any shuffle.
    * Otherwise both sides are shuffled. A key is hot if it has over a quarter of the rows of an evenly sized
      partition; this is often the null key. Its fact rows are salted into groups below that size, and only that
      key's lookup rows are replicated per salt. A single pass detects the hot keys of all lookups. Facts produced
      by an aggregation or window are materialized first, so that this pass does not recompute them.

    Select only the required fact columns first, since the salt hashes all of them. Materialize any lookup that is
    much smaller or larger than its inputs, so that the strategy is based on its actual size.
    """
    small_lookups = [
        lookup
        for lookup in lookups
        if lookup.may_broadcast and fits_broadcast(lookup.frame)
    ]
    large_lookups = [lookup for lookup in lookups if lookup not in small_lookups]
    if large_lookups:
        facts = _join_large_lookups(facts, large_lookups, how)
    for lookup in small_lookups:
        facts = lookup.join(facts, F.broadcast(lookup.frame), how)
    return facts


def join_nested_lookups(
    facts: DataFrame, *lookups: Lookup, like: DataFrame
) -> DataFrame:
    """Left-join large lookups in one shuffle and sort. Each lookup's key must be a prefix of the next one's.

    Rows are partitioned by the first key. Hot keys are split further by the next key, and so on, ending with a hash
    of the whole row. A hot key's lookup row is replicated to every partition that can hold that key's fact rows.
    Hot keys are detected in ``like``: either the facts or a DataFrame with the same keys that is cheaper to read.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    hot_keys_by_lookup = _find_hot_key_hashes(like, lookups)
    salt_counts = [
        _salt_count_sql(facts, lookup, hot_keys)
        for lookup, hot_keys in zip(lookups, hot_keys_by_lookup)
    ]

    def partition_id_sql(level: int, salt: str) -> str:
        for lookup, modulus in reversed(
            list(zip(lookups[: level + 1], [num_partitions, *salt_counts]))
        ):
            salt = (
                f"int(pmod(bigint(hash({', '.join(lookup.keys)})) + {salt}, {modulus}))"
            )
        return salt

    fact_partition_id = partition_id_sql(
        len(lookups) - 1, f"pmod(hash(spark_partition_id(), *), {salt_counts[-1]})"
    )
    joined = facts.withColumn("_part", F.expr(fact_partition_id)).repartitionById(
        num_partitions, "_part"
    )
    # Join on the longest key first, since its sort order also satisfies the remaining joins.
    for level, lookup in reversed(list(enumerate(lookups))):
        lookup_df = (
            lookup.frame
            if isinstance(lookup, NullSafeLookup)
            else lookup.frame.dropna(subset=lookup.keys)
        )
        partition_ids = f"array_distinct(transform(sequence(0, {salt_counts[level]} - 1), _salt -> {partition_id_sql(level, '_salt')}))"
        replicated = lookup_df.withColumn(
            "_part", F.explode(F.expr(partition_ids))
        ).repartitionById(num_partitions, "_part")
        joined = NullSafeLookup(replicated, *lookup.keys).join(
            joined, replicated.hint("merge"), "left", "_part"
        )
    return joined.drop("_part")


def combine_lookups(facts: DataFrame, *lookups: Lookup) -> list[Lookup]:
    """Return lookups that give the same left-join result with fewer shuffles of the fact table.

    Lookups too large to broadcast are merged into one by joining them to the distinct key combinations in the facts.
    This helps when combinations repeat, such as the file, path and name of a process.
    """
    large_lookups = [lookup for lookup in lookups if not fits_broadcast(lookup.frame)]
    if len(large_lookups) < 2 or fits_broadcast(facts):
        return list(lookups)
    keys = list(dict.fromkeys(key for lookup in large_lookups for key in lookup.keys))
    combined = materialize(
        join_lookups(materialize(facts.select(keys).distinct()), *large_lookups)
    )
    return [
        NullSafeLookup(combined, *keys),
        *(lookup for lookup in lookups if lookup not in large_lookups),
    ]


def prune_lookup(facts: DataFrame, lookup: Lookup) -> Lookup:
    """Filter a large lookup to the keys in the facts and materialize it, so it can be broadcast if few remain."""
    if fits_broadcast(lookup.frame):
        return lookup
    pruned = lookup.frame.join(
        facts.select(lookup.keys).distinct(), lookup.keys, "left_semi"
    )
    return Lookup(materialize(pruned), *lookup.keys)


def materialize_for_joins(facts: DataFrame, *tables: DataFrame) -> DataFrame:
    """Materialize filtered, aggregated or windowed facts, unless all the tables to be joined can be broadcast.

    Joins to large tables read the facts several times and choose a strategy based on their size.
    """
    is_derived = _plan_contains(facts, "FILTER", "AGGREGATE", "WINDOW")
    return (
        materialize(facts)
        if is_derived and not all(map(fits_broadcast, tables))
        else facts
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether all the data that a frame reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds a frame that filters, aggregates or decorates its inputs. Spark's own estimate multiplies
    the sizes of joined tables, and so never broadcasts a lookup that was assembled from several.
    """
    return get_input_bytes(frame) <= _get_broadcast_threshold(frame.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_input_bytes(frame: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs. PySpark has no public API for these plan statistics."""
    leaves = frame._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _join_large_lookups(
    facts: DataFrame, lookups: Sequence[Lookup], how: str
) -> DataFrame:
    joined = facts
    if facts.isStreaming:
        for lookup in lookups:
            joined = lookup.join(joined, lookup.frame, how)
    elif fits_broadcast(facts) and all(lookup.may_broadcast for lookup in lookups):
        for lookup in lookups:
            fact_keys = F.broadcast(facts.select(lookup.keys).distinct())
            joined = lookup.join(
                joined, lookup.join(lookup.frame, fact_keys, "left_semi"), how
            )
    else:
        if _plan_contains(facts, "AGGREGATE", "WINDOW"):
            facts = materialize(facts)
        # Hashing the partition ID spreads out even duplicate rows. The hash is independent of row order, so a
        # retried task sends each row to the same partition as before.
        joined = facts.withColumn("_row_hash", F.expr("hash(spark_partition_id(), *)"))
        for lookup, hot_keys in zip(lookups, _find_hot_key_hashes(facts, lookups)):
            if hot_keys and how == "left" and isinstance(lookup, BucketedLookup):
                joined = _bucketed_join(
                    joined, lookup, [key for keys in hot_keys.values() for key in keys]
                )
            else:
                joined = _salted_join(joined, lookup, hot_keys, how)
    return joined.drop("_row_hash")


def _plan_contains(frame: DataFrame, *pattern_names: str) -> bool:
    plan = frame._jdf.queryExecution().analyzed()
    patterns = getattr(
        frame.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(plan.containsPattern(patterns.withName(name)) for name in pattern_names)


def _find_hot_key_hashes(
    facts: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, list[int]]]:
    """Return each lookup's hot key hashes, grouped by the salt count they need (a power of two).

    A constant is counted alongside the keys to get the total row count in the same pass.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    sample_bytes = max(_MIN_SAMPLE_BYTES, num_partitions * _SAMPLE_BYTES_PER_PARTITION)
    sample = facts.sample(
        sample_bytes / max(get_input_bytes(facts), sample_bytes), seed=0
    )
    hash_exprs = ", ".join(lookup.key_hash for lookup in lookups)
    num_splits = 4 * num_partitions
    top_keys = (
        sample.selectExpr(
            f"posexplode(array({hash_exprs}, 0)) AS (lookup_no, key_hash)"
        )
        .groupBy("lookup_no", "key_hash")
        .agg(F.expr("count(*) AS rows"))
        .filter(f"rows >= {_MIN_HOT_KEY_SAMPLES}")
        .orderBy(F.desc("rows"))
        .take(len(lookups) * num_splits + 1)
    )
    hot_keys_by_lookup = [defaultdict(list) for _ in lookups]
    for key in top_keys:
        salt_count = 2 ** (key.rows * num_splits // top_keys[0].rows).bit_length()
        if salt_count > 1 and key.lookup_no < len(lookups):
            # Salted groups are assigned to partitions at random, so use more salts than strictly necessary.
            hot_keys_by_lookup[key.lookup_no][2 * salt_count].append(key.key_hash)
    return hot_keys_by_lookup


def _salted_join(
    facts: DataFrame, lookup: Lookup, hot_keys: Mapping[int, Sequence[int]], how: str
) -> DataFrame:
    if not hot_keys:
        return lookup.join(facts, lookup.frame, how)
    salt_count = _salt_count_sql(facts, lookup, hot_keys)
    salted = facts.withColumn("_salt", F.expr(f"pmod(_row_hash, {salt_count})"))
    replicated = lookup.frame.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count} - 1))")
    )
    return lookup.join(salted, replicated, how, "_salt").drop("_salt")


def _salt_count_sql(
    facts: DataFrame, lookup: Lookup, hot_keys: Mapping[int, Sequence[int]]
) -> str:
    """Build a SQL expression for a key's salt count that evaluates identically on both sides of the join."""
    if facts.select(lookup.keys).dtypes != lookup.frame.select(lookup.keys).dtypes:
        raise TypeError(f"the key {lookup.keys} must have the same types on both sides")
    cases = " ".join(
        f"WHEN {lookup.key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {count}"
        for count, hashes in hot_keys.items()
    )
    return f"CASE {cases} ELSE 1 END" if hot_keys else "1"


def _bucketed_join(
    facts: DataFrame, lookup: BucketedLookup, hot_keys: list[int]
) -> DataFrame:
    (key,), is_hot = lookup.keys, F.expr(lookup.key_hash).isin(hot_keys)
    bucketed = lookup.frame.toDF(*(f"_stored_{name}" for name in lookup.frame.columns))
    shuffle_key = F.when(is_hot, F.col("_row_hash")).otherwise(F.col(key))
    return (
        facts.join(bucketed, (shuffle_key == F.col(f"_stored_{key}")) & ~is_hot, "left")
        .join(F.broadcast(lookup.frame.filter(F.col(key).isin(hot_keys))), key, "left")
        .withColumns(
            {
                name: F.coalesce(name, f"_stored_{name}")
                for name in lookup.frame.columns
                if name != key
            }
        )
        .drop(*bucketed.columns)
    )
