"""Tests that partitioning by age band preserves all rows and lets lookback queries prune older partitions."""

import pyarrow.parquet as pq
import pytest

from fleetlens.jobs.assembly import assemble_snapshot
from fleetlens.period import Period
from fleetlens.plans.load import daily_throughput
from fleetlens.sources.age_bands import TABLE_DATE_COLUMNS
from fleetlens.sources.snapshot import CatalogSnapshot, Snapshot
from tests.support import (
    AS_OF,
    ago,
    assert_matches_expected_sql,
    count_scanned_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def banded(spark, rough_fleet, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bands") / "snapshot"
    assemble_snapshot(Snapshot(spark, rough_fleet), {}, folder)
    return folder


def count_rows_since(folder, table_name, start):
    """Return the number of rows dated ``start`` or later, and the table's total row count."""
    return fetch_sql_rows(
        folder,
        f"SELECT count(*) FILTER ({TABLE_DATE_COLUMNS[table_name]} >= '{start}'), count(*) FROM {table_name}",
    )[0]


@pytest.mark.parametrize("name", TABLE_DATE_COLUMNS)
def test_partitioning_preserves_rows_and_limits_partition_count(
    spark, rough_fleet, banded, name
):
    partitioned_rows, source_rows = (
        Snapshot(spark, folder).table(name).collect()
        for folder in (banded, rough_fleet)
    )
    assert sorted(partitioned_rows, key=repr) == sorted(source_rows, key=repr)
    assert 1 < len(list(banded.glob(f"{name}.parquet/*=*"))) <= 9


def test_throughput_scans_only_last_three_weeks_of_each_table(
    spark, rough_fleet, banded
):
    throughput_df = daily_throughput(spark, banded)
    assert (
        assert_matches_expected_sql(throughput_df, rough_fleet, "daily_throughput") > 0
    )
    for table_name in TABLE_DATE_COLUMNS:
        recent_count, total_count = count_rows_since(
            rough_fleet, table_name, ago(days=21)
        )
        assert (
            0
            < count_scanned_rows(throughput_df, table_name)
            <= recent_count
            < total_count
        )


@pytest.mark.parametrize("days", [10, 30, 100])
def test_lookback_scans_at_most_twice_its_window(spark, rough_fleet, banded, days):
    files_df = Snapshot(spark, banded).dated("antibodies", Period(ago(days=days)))
    (expected_count, _), (max_scanned_count, total_count) = (
        count_rows_since(rough_fleet, "antibodies", ago(days=n * days)) for n in (1, 2)
    )
    assert (
        files_df.count()
        == expected_count
        <= count_scanned_rows(files_df, "antibodies")
        <= max_scanned_count
        < total_count
    )


def test_partition_pruning_applies_to_catalog_tables(spark, banded):
    spark.read.parquet(str(banded / "antibodies.parquet")).createOrReplaceTempView(
        "bands_antibodies"
    )
    files_df = CatalogSnapshot(spark, "bands_", AS_OF).dated(
        "antibodies", Period(ago(days=14))
    )
    assert files_df.columns == Snapshot(spark, banded).table("antibodies").columns
    assert count_scanned_rows(files_df, "antibodies") == files_df.count() > 0


def test_holder_rows_are_sorted_by_source_table_within_files(banded):
    for file in banded.glob("holder_rows.parquet/*/*.parquet"):
        source_tables = (
            pq.ParquetFile(file).read(["source_table"])["source_table"].to_pylist()
        )
        assert source_tables == sorted(source_tables)
