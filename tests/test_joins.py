import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlens.operators.bloom import MAX_BITS_SETTING, bloom_prefilter
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.joins import (
    BucketedLookup,
    ShuffleLookup,
    Lookup,
    NullSafeLookup,
    combine_lookups,
    join_lookups,
    join_nested_lookups,
    fits_broadcast,
    prune_lookup,
)
from fleetlens.storage.scratch import materialize_bucketed, scratch_scope
from tests.support import (
    get_executed_nodes,
    get_physical_plan,
    collect_sorted,
    session_settings,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def labels(spark):
    """Return a lookup table with two rows per join key."""
    return spark.range(4000).selectExpr("id div 2 AS key", "id AS label")


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcasts, facts, labels, how):
    assert collect_sorted(
        join_lookups(facts, Lookup(labels, "key"), how=how)
    ) == collect_sorted(facts.join(labels, "key", how))


def test_hot_and_null_keys_are_spread_over_partitions(
    spark, without_broadcasts, facts, labels
):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert max_partition_fraction(facts.join(labels, "key", "left")) > 0.4
        assert max_partition_fraction(join_lookups(facts, Lookup(labels, "key"))) < 0.1


def test_duplicate_rows_are_spread_over_partitions(spark, without_broadcasts, labels):
    duplicates_df = spark.range(32_000, numPartitions=32).selectExpr(
        "id div 1000000 AS key"
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert (
            max_partition_fraction(join_lookups(duplicates_df, Lookup(labels, "key")))
            < 0.2
        )


def test_broadcasts_only_lookups_within_threshold(spark, facts, labels):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert fits_broadcast(labels) and not fits_broadcast(facts)
        assert not fits_broadcast(labels.join(facts, "key", "left_semi"))
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookups(facts, Lookup(labels, "key"))
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert "Broadcast" not in get_physical_plan(
            join_lookups(facts, Lookup(labels, "key"))
        )


def test_shuffle_lookup_is_not_broadcast_even_when_small(facts, labels):
    joined_df = join_lookups(facts, ShuffleLookup(labels, "key"))
    assert not any(
        "Broadcast" in node.nodeName() for node in get_executed_nodes(joined_df)
    )
    assert collect_sorted(joined_df) == collect_sorted(
        facts.join(labels, "key", "left")
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_fact_table_prunes_large_lookup_with_broadcast_semi_join(
    spark, facts, labels, how
):
    small_facts_df = create_literal_df(spark, facts.take(9), "id bigint, key bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        joined_df = join_lookups(small_facts_df, Lookup(labels, "key"), how=how)
        assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(joined_df))
        assert collect_sorted(joined_df) == collect_sorted(
            small_facts_df.join(labels, "key", how)
        )


def test_rejects_mismatched_join_key_types(without_broadcasts, facts, labels):
    with pytest.raises(TypeError, match="same types"):
        join_lookups(facts, Lookup(labels.selectExpr("int(key) AS key"), "key"))


@pytest.mark.parametrize("partitions, salted", [("8", False), ("1000", True)])
def test_hot_key_threshold_depends_on_partition_size(
    spark, without_broadcasts, labels, partitions, salted
):
    facts = spark.range(100_000).selectExpr("if(id % 1000 = 0, 7, id) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert (
            "_salt" in get_physical_plan(join_lookups(facts, Lookup(labels, "key")))
        ) == salted


def test_hot_key_detection_does_not_recompute_aggregate(
    without_broadcasts, facts, labels
):
    counts_df = facts.groupBy("key", F.expr("id % 100 AS shard")).count()
    joined_df = join_lookups(counts_df, Lookup(labels, "key"))
    assert "Aggregate" not in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        counts_df.join(labels, "key", "left")
    )


def test_combined_lookup_matches_separate_joins(without_broadcasts, facts, labels):
    facts = facts.selectExpr("*", "nullif(id % 5, 0) AS other")
    lookups = Lookup(labels, "key"), Lookup(
        labels.toDF("other", "other_label"), "other"
    )
    (combined_lookup,) = combine_lookups(facts, *lookups)
    columns = ("id", "key", "other", "label", "other_label")
    assert collect_sorted(
        join_lookups(facts, combined_lookup), *columns
    ) == collect_sorted(join_lookups(facts, *lookups), *columns)


def test_nested_lookups_shuffle_once_and_handle_skew_at_every_level(
    spark, facts, labels
):
    facts = facts.selectExpr(
        "*",
        "if(id % 2 = 0, 1, nullif(id % 50, 3)) AS other",
        "nullif(id % 4, 3) AS third",
    )
    pairs_df = (
        facts.groupBy("key", "other")
        .agg(F.min("id").alias("first"))
        .filter("first % 7 != 5")
    )
    triples_df = facts.groupBy("key", "other", "third").count()
    lookups = (
        Lookup(labels, "key"),
        NullSafeLookup(pairs_df, "key", "other"),
        Lookup(triples_df, "key", "other", "third"),
    )
    expected_df = facts
    for lookup in lookups:
        expected_df = lookup.join(expected_df, lookup.frame, "left")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_nested_lookups(facts, *lookups, like=facts)
        assert (
            len(re.findall("Exchange .*_part", get_physical_plan(joined_df)))
            == get_physical_plan(joined_df).count(" Sort [")
            == 4
        )
        assert max_partition_fraction(joined_df) < 0.06
        assert collect_sorted(joined_df, *expected_df.columns) == collect_sorted(
            expected_df
        )


def test_pruned_lookup_fits_broadcast_and_preserves_join_result(spark, facts, labels):
    facts = facts.selectExpr("id", "key % 10 AS key")
    lookup = Lookup(labels, "key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        pruned_lookup = prune_lookup(facts, lookup)
        assert fits_broadcast(pruned_lookup.frame) and not fits_broadcast(labels)
        assert collect_sorted(join_lookups(facts, pruned_lookup)) == collect_sorted(
            facts.join(labels, "key", "left")
        )


def test_bucketed_join_spreads_hot_and_null_keys_without_shuffling_lookup(
    spark, without_broadcasts, facts
):
    labels = spark.range(20_000).selectExpr("id AS key", "nullif(id % 4, 1) AS label")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        with scratch_scope(spark):
            bucketed_df = materialize_bucketed(labels, "key", 32)
        joined_df = join_lookups(facts, BucketedLookup(bucketed_df, "key"))
        assert (
            get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
            and max_partition_fraction(joined_df) < 0.05
        )
        assert collect_sorted(joined_df) == collect_sorted(
            facts.join(labels, "key", "left")
        )
    assert not spark.catalog.listTables(pattern="fleetlens_*")


def test_join_falls_back_to_shuffle_when_bucketed_write_fails(
    spark, without_broadcasts, facts, monkeypatch, caplog
):
    def raise_permission_denied(*args, **kwargs):
        raise AnalysisException("permission denied")

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", raise_permission_denied)
    labels = spark.range(100).selectExpr("id AS key", "-id AS label")
    joined_df = join_lookups(
        facts, BucketedLookup(materialize_bucketed(labels, "key", 8), "key")
    )
    assert (
        collect_sorted(joined_df) == collect_sorted(facts.join(labels, "key", "left"))
        and "will shuffle more" in caplog.text
    )


@pytest.mark.parametrize(
    "max_bits, most_rows",
    [(2**20, 10_500), (2**16, 20_000), (2**12, 51_000), (256, 100_000)],
    ids=["roomy", "crowded", "first column only", "no filter"],
)
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bits, most_rows
):
    df = spark.range(100_000).selectExpr(
        "id", "nullif(id % 400, 0) AS file", "id div 400 AS host"
    )
    match_predicate = "zeroifnull(file) < 200 AND host < 50"
    with session_settings(spark, {MAX_BITS_SETTING: str(max_bits)}):
        filtered_df = bloom_prefilter(df, df.filter(match_predicate), ["file", "host"])
    totals_df = filtered_df.selectExpr(f"count_if({match_predicate})", "count(*)")
    broadcast_nodes = [
        node
        for node in get_executed_nodes(totals_df)
        if node.nodeName() == "BroadcastExchange"
    ]
    assert (
        256
        * sum(node.metrics().apply("numOutputRows").value() for node in broadcast_nodes)
        <= max_bits
    )
    match_count, row_count = totals_df.first()
    assert (
        filtered_df.columns == df.columns
        and match_count == 10_000
        and row_count <= most_rows
    )


def test_bloom_filter_handles_empty_build_side_and_rejects_mismatched_types(facts):
    assert bloom_prefilter(facts, facts.limit(0), ["key"]).isEmpty()
    with pytest.raises(TypeError, match="same types"):
        bloom_prefilter(facts, facts.selectExpr("int(key) AS key"), ["key"])
