"""Tests that prepared snapshots produce the same reports with fewer shuffles and never read stale or corrupt tables."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from fleetlens.cli import EXIT_BAD_REQUEST, EXIT_OK, main
from fleetlens.jobs.preparation import PREPARED_TABLES, snapshot_preparation
from fleetlens.plans.lookups import PATH_TEXTS, build_path_lookup
from fleetlens.plans.profiles import FILE_PROFILES
from fleetlens.queries import QUERIES
from fleetlens.session import run_in_parallel
from fleetlens.sources.snapshot import Snapshot
from tests.support import (
    make_arrow_table,
    assert_matches_expected_sql,
    collect_as_dict,
    get_physical_plan,
    collect_sorted,
    session_settings,
    write_snapshot,
)

REPORTS = (
    "event_details",
    "approval_events",
    "unapproved_files",
    "block_analysis",
    "error_context",
)


@pytest.fixture(scope="module")
def prepared(spark, rough_fleet, tmp_path_factory):
    """Return a directory of prepared tables whose bucket count differs from the shuffle partition count."""
    prepared_dir = tmp_path_factory.mktemp("prepared")
    snapshot_preparation(spark, rough_fleet, prepared_dir, buckets=5)
    return prepared_dir


def make_path_rows(*paths):
    return [
        {"pathname_id": pathname_id, "pathname_ci": path}
        for pathname_id, path in enumerate(paths, 1)
    ]


def get_written_names(spark, source):
    statuses = collect_as_dict(
        snapshot_preparation(spark, source, source / "_prepared", buckets=2),
        "table_name",
        "status",
    )
    return {name for name, status in statuses.items() if status == "written"}


def test_reports_match_expected_without_reading_large_source_tables(
    spark, rough_fleet, prepared, without_broadcasts
):
    snapshot = Snapshot(spark, rough_fleet).prepared_in(prepared)

    def verify_and_get_input_files(name):
        report_df = QUERIES[name](spark, snapshot)
        assert assert_matches_expected_sql(report_df, rough_fleet, name) > 0
        return " ".join(report_df.inputFiles())

    for input_files in run_in_parallel(spark, verify_and_get_input_files, REPORTS):
        assert "/file_profiles/" in input_files
        assert not re.search(
            r"(antibodies|antibody_instances|pathnames|filenames)\.parquet|/fleetlens_",
            input_files,
        )
    assert not spark.catalog.listTables(pattern="fleetlens_*")


def test_prepared_tables_are_not_shuffled_when_joined_on_bucket_keys(
    spark, rough_fleet, prepared, without_broadcasts
):
    snapshot = Snapshot(spark, rough_fleet).prepared_in(prepared)
    for table in PREPARED_TABLES:
        derived_df = table.derive(snapshot)
        keys = list(table.keys)
        keys_df = spark.createDataFrame(derived_df.select(keys).toArrow())
        joined_df = keys_df.join(table.read(snapshot), keys)
        assert get_physical_plan(joined_df).count("Exchange") == 1
        assert (
            collect_sorted(joined_df)
            == collect_sorted(keys_df.join(derived_df, keys))
            != []
        )


def test_prepared_inventory_is_not_reaggregated(
    spark, rough_fleet, prepared, without_broadcasts
):
    plan = get_physical_plan(
        QUERIES["event_details"](
            spark, Snapshot(spark, rough_fleet).prepared_in(prepared)
        )
    )
    assert not re.search("Exchange hashpartitioning.*local_flags", plan)
    assert plan.count("Exchange hashpartitioning") <= 11


def test_only_stale_or_corrupt_tables_are_rebuilt(spark, tmp_path):
    source = write_snapshot(
        tmp_path / "it's 100% a snapshot", pathnames=make_path_rows("a", "b", "c")
    )
    assert get_written_names(spark, source) == {table.name for table in PREPARED_TABLES}

    # The new file has the same name and size as the old one.
    pq.write_table(
        make_arrow_table("pathnames", make_path_rows("x", "y", "z")),
        source / "pathnames.parquet",
    )
    pq.write_table(
        make_arrow_table("publishers", [{"publisher_id": 1}]),
        source / "publishers.parquet",
    )
    assert collect_sorted(build_path_lookup(Snapshot(spark, source)).frame) == [
        (1, "x"),
        (2, "y"),
        (3, "z"),
    ]
    assert get_written_names(spark, source) == {"path_texts", "file_profiles"}

    active_file_name = (
        PATH_TEXTS.read(Snapshot(spark, source)).inputFiles()[0].rsplit("/", 1)[1]
    )
    next(source.glob(f"_prepared/path_texts/*/{active_file_name}")).write_bytes(b"")
    assert collect_sorted(build_path_lookup(Snapshot(spark, source)).frame) == [
        (1, "x"),
        (2, "y"),
        (3, "z"),
    ]
    assert get_written_names(spark, source) == {"path_texts"}


def test_prepared_tables_are_ignored_when_source_data_differs(
    spark, rough_fleet, small_fleet, prepared
):
    snapshot = Snapshot(spark, rough_fleet).prepared_in(prepared)
    assert FILE_PROFILES.read(snapshot) is not None
    assert (
        FILE_PROFILES.read(
            snapshot.replacing("antibodies", snapshot.table("antibodies").limit(1))
        )
        is None
    )
    assert (
        FILE_PROFILES.read(Snapshot(spark, small_fleet).prepared_in(prepared)) is None
    )


def test_prepare_command_writes_in_place_and_rejects_catalog_source(
    spark, snapshot_of, tmp_path
):
    source = snapshot_of(pathnames=make_path_rows("a"))
    assert main(["prepare", "--source", str(source), "--buckets", "2"]) == EXIT_OK
    copied_source = shutil.copytree(source, tmp_path / "elsewhere")
    assert collect_sorted(PATH_TEXTS.read(Snapshot(spark, copied_source))) == [(1, "a")]
    assert (
        main(["prepare", "--source", str(source), "--buckets", "0"]) == EXIT_BAD_REQUEST
    )
    assert (
        main(["prepare", "--catalog", "any_", "--as-of", "2024-01-31"])
        == EXIT_BAD_REQUEST
    )
