from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import cube_mixing
from fleetlens.llm.cube_mixing import (
    assign_cyclic_weights,
    run_fast_flight_phase,
    run_final_flight_phase,
    sample_mixture,
    plan_mix,
)
from fleetlens.llm.queries import read_corpus_table, source_mix
from fleetlens.llm.tasks import map_groups
from fleetlens.operators.frames import create_literal_df
from tests.llm.support import add_conflicting_columns, split_words
from tests.support import collect_as_dict, sort_rows, collect_sorted, session_settings


def make_token_counts_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, tokens long")
    )


def collect_source_totals(plan):
    agg_exprs = (
        "sum(taken) AS taken",
        "sum(copies) AS copies",
        "count(*) AS docs",
        "max(size) AS largest",
    )
    return (
        plan.groupBy("source", "source_size", "target")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )


def test_flight_phases_preserve_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.ceil(rng.lognormal(5, 1, 100))
    initial_probs = rng.uniform(0.1, 0.9, 100)
    outcomes = np.tile(initial_probs, (600, 1))
    for probs in outcomes:
        run_fast_flight_phase(probs, sizes, rng)
        run_final_flight_phase(probs, sizes, rng)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() <= 2
    assert outcomes.sum(axis=1) == pytest.approx(
        initial_probs.sum()
    ) and outcomes @ sizes == pytest.approx(initial_probs @ sizes)
    assert outcomes.mean(axis=0) == pytest.approx(initial_probs, abs=0.08)


def test_corpus_mix_meets_source_targets(spark, corpus, corpus_texts):
    plan = source_mix(spark, corpus)
    assert collect_sorted(plan, "doc_id", "size") == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text in corpus_texts
    )
    assert plan.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    source_totals = collect_source_totals(plan)
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert [row.taken for row in source_totals] == pytest.approx(
        [row.target for row in source_totals], rel=0.03
    )


def test_corpus_targets_match_binary_search(spark, corpus):
    sizes = Counter()
    for source, text in (
        read_corpus_table(spark, corpus, "documents").select("source", "text").collect()
    ):
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [3, 1, 2] * len(sizes),
        )
    )
    low, high = 0, 2 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * size)
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )
    assert {
        row.source: row.target
        for row in collect_source_totals(source_mix(spark, corpus))
    } == pytest.approx(targets)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_token_counts_df(
        spark, [(1, "B", 10), (2, "a", 1000), (3, "é", 290), (4, None, 700)]
    )
    weights = assign_cyclic_weights(docs, [3, 1, 2])
    assert collect_as_dict(weights, "source", "weight") == {
        "B": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }
    plan = plan_mix(docs, F.col("tokens"), weights, budget=1.5, max_epochs=2)
    assert collect_as_dict(plan, "source", "target") == {
        "B": 20,
        "a": 1000,
        "é": 580,
        None: 1400,
    }


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, without_broadcasts
):
    sizes = np.ceil(np.random.default_rng(1).lognormal(5, 1, 3000)).astype(int).tolist()
    docs = make_token_counts_df(
        spark,
        [(n, "hot" if n % 3 else f"s{n % 4}", size) for n, size in enumerate(sizes)],
    )
    weights = assign_cyclic_weights(docs, [3, 1, 2])
    plan, repartitioned_plan = (
        plan_mix(docs.repartition(n), F.col("tokens"), weights, 0.6, block_rows=256)
        for n in (1, 5)
    )
    assert collect_sorted(plan) == collect_sorted(repartitioned_plan)
    for row in collect_source_totals(plan):
        assert row.taken == pytest.approx(row.target, rel=0.005)
        assert abs(row.copies - row.docs * row.target / row.source_size) < 2


def test_edge_case_rows_are_sampled_as_planned(spark):
    rows = (
        [(None, None, 10)] * 8
        + [(1, "a", 5)] * 6
        + [(2, "a", None), (3, "empty", 0), (4, "unweighted", 10**12)]
    )
    docs = make_token_counts_df(spark, rows)
    weights = create_literal_df(
        spark,
        [(None, 40.0), ("a", 45.0), ("empty", 1.0)],
        "source string, weight double",
    )
    sampled_df = sample_mixture(
        docs, F.col("tokens"), weights, budget=85 / (10**12 + 110)
    )
    assert sampled_df.columns == docs.columns
    assert collect_as_dict(
        sampled_df.groupBy("source").agg(F.sum("tokens").alias("sum")), "source", "sum"
    ) == {None: 40, "a": 45}


def test_heavily_duplicated_key_does_not_skew_blocks_or_tasks(
    spark, without_broadcasts, monkeypatch
):
    max_block_sizes = []

    def spy_map_groups(df, keys, *args):
        max_block_sizes.append(df.groupBy(keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args)

    monkeypatch.setattr(cube_mixing, "map_groups", spy_map_groups)
    columns = (
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "'a' AS source",
        "10 AS tokens",
        "map('line', id) AS origin",
    )
    docs = add_conflicting_columns(
        spark.range(8000, numPartitions=4).selectExpr(*columns)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sampled_df = sample_mixture(
            docs,
            F.col("tokens"),
            assign_cyclic_weights(docs, [1]),
            budget=1.5,
            block_rows=512,
        )
        copies_per_line, rows_per_task = map(
            Counter,
            zip(*sampled_df.select("origin.line", F.spark_partition_id()).collect()),
        )
    assert len(copies_per_line) == 8000 and Counter(copies_per_line.values()) == {
        1: 4000,
        2: 4000,
    }
    assert max(max_block_sizes) < 600 and max(rows_per_task.values()) < 0.16 * 12_000


def test_handles_empty_input(spark):
    docs = make_token_counts_df(spark, [])
    assert (
        sample_mixture(docs, F.col("tokens"), assign_cyclic_weights(docs, [1])).count()
        == 0
    )
