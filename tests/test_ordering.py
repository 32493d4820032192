import random
import statistics

from pyspark.sql import functions as F

from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.grouping import collapse
from fleetlens.operators.ordering import (
    exact_median,
    numbered,
    number_duplicates,
    aggregate_preceding_rows,
    top_n_per_group,
)
from fleetlens.operators.trees import explode_directories
from tests.support import (
    collect_as_dict,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    session_settings,
)


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = numbered(
            spark.range(1000).repartition(3), [F.desc("id")], "place"
        )
        assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8
        assert collect_as_dict(numbered_df, "id", "place") == {
            value: 1000 - value for value in range(1000)
        }


def test_running_aggregates_accumulate_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, 1, 5, -9, position]))
        for position in range(-100, 100)
    ]
    df = create_literal_df(
        spark, rows, "key string, position int, total int"
    ).selectExpr("*", "total AS highest")
    aggregated_df = aggregate_preceding_rows(
        df, ["key"], ["position"], F.expr("position div 7"), total=F.sum, highest=F.max
    )

    def compute_expected_row(key, position):
        preceding = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position < position and value is not None
        ]
        return (
            key,
            position,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
        )

    assert collect_sorted(aggregated_df) == sorted(
        compute_expected_row(key, position) for key, position, _ in rows
    )


def test_medians_are_exact_for_odd_and_even_counts_and_ties(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([0.0, rng.randint(-80, 80) / 4]) for _ in range(size)]
        for size in range(1, 60)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_literal_df(spark, rows, "key int, x double"), "key", "x", 3, "median"
    )
    assert collect_as_dict(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
        "place",
    )
    assert "Partial" in get_physical_plan(top_df)
    assert collect_sorted(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


def test_grouping_ignores_case_and_trailing_spaces_and_returns_min_key_variant(spark):
    names_df = create_literal_df(
        spark, zip(["éva", "Éva ", " éva", None, None, ""]), "name string"
    )
    assert collect_sorted(collapse(names_df, ["name"], F.count("*").alias("n"))) == [
        (None, 2),
        ("", 1),
        (" éva", 1),
        ("Éva ", 2),
    ]


def test_explode_directories_returns_each_path_prefix(spark):
    cases = {
        "c:\\a/b\\": ["c:", "c:\\a", "c:\\a/b", "c:\\a/b\\"],
        "\\\\srv\\\\x": ["\\\\srv", "\\\\srv\\", "\\\\srv\\\\x"],
        "//": [],
        "": [],
        None: [],
    }
    exploded_df = explode_directories(
        create_literal_df(spark, zip(cases), "path string"), "path", "directory"
    )
    assert collect_sorted(exploded_df) == sorted(
        (path, prefix) for path, directories in cases.items() for prefix in directories
    )


def test_number_duplicates_splits_skewed_keys_across_partitions(spark):
    keys = [None] * 1000 + ["even"] * 20 + ["whole"] * 10 + ["over"] * 11 + ["once"]
    numbered_df = number_duplicates(
        create_literal_df(spark, zip(keys), "key string"), "copy", piece_rows=10
    )
    assert collect_sorted(numbered_df) == sort_rows(
        (key, index) for key in set(keys) for index in range(keys.count(key))
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .filter("count > 300")
        .isEmpty()
    )
