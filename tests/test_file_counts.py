"""Tests that an incomplete snapshot copy fails with an error saying where files are missing.

The tests deliberately omit files when copying a snapshot.
"""

import re
import shutil

import pytest

from fleetlens.jobs.assembly import assemble_snapshot
from fleetlens.jobs.bundle import ReportBundle
from fleetlens.jobs.history import merge_snapshot, list_superseded_folders
from fleetlens.plans.quality import snapshot_file_audit
from fleetlens.sources.file_counts import FILE_COUNTS_FILENAME
from fleetlens.sources.snapshot import Snapshot, SnapshotError, open_snapshot
from tests.support import ago, events, collect_sorted, write_snapshot

EVENTS_TABLE = "agent_events"
YESTERDAY_PARTITION = "event_day=2024-01-30"


def make_events_with_ages(*ages):
    return events(
        *({"event_time": ago(days=age), "date_created": ago(days=age)} for age in ages)
    )


def copy_excluding(source, target, *excluded_paths):
    def get_ignored_names(folder, names):
        return [
            name for name in names if f"{folder}/{name}" in map(str, excluded_paths)
        ]

    return shutil.copytree(source, target, ignore=get_ignored_names)


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("counts")
    antibody_rows = [
        {"antibody_id": age, "creation_date": ago(days=age)} for age in (1, 10, 20)
    ]
    source = write_snapshot(
        folder / "plain",
        agent_events=make_events_with_ages(1, 2, 3),
        antibodies=antibody_rows,
    )
    assemble_snapshot(Snapshot(spark, source), {}, folder / "whole")
    return folder / "whole"


def test_complete_copy_is_valid_at_any_path_and_allows_extra_files(
    spark, whole, tmp_path
):
    copy_dir = copy_excluding(whole, tmp_path / "site=east" / "copy [1] 100%")
    (file,) = copy_dir.glob(f"{EVENTS_TABLE}.parquet/{YESTERDAY_PARTITION}/*/*.parquet")
    shutil.copyfile(file, file.with_name("added.parquet"))
    Snapshot(spark, copy_dir).check_tables()
    assert Snapshot(spark, copy_dir).events().count() == 4


def test_missing_partition_fails_only_reports_that_read_events(spark, whole, tmp_path):
    copy_dir = copy_excluding(
        whole,
        tmp_path / "copy",
        whole / f"{EVENTS_TABLE}.parquet" / YESTERDAY_PARTITION,
    )
    outcomes = ReportBundle(Snapshot(spark, copy_dir), tmp_path / "bundle").collect()
    assert [outcome.report for outcome in outcomes if outcome.status != "failed"] == [
        "file_purge_report"
    ]
    expected_error = f"{EVENTS_TABLE} has lost 1 of the 1 files in {YESTERDAY_PARTITION}/arrival=prompt/"
    assert all(
        expected_error in outcome.error
        for outcome in outcomes
        if outcome.status == "failed"
    )


def test_audit_counts_missing_files(spark, whole, tmp_path):
    copy_dir = copy_excluding(
        whole,
        tmp_path / "copy",
        *sorted(whole.glob("antibodies.parquet/*/*.parquet"))[:2],
    )
    ((*counts, error),) = collect_sorted(
        snapshot_file_audit(spark, copy_dir).filter("damaged_files > 0")
    )
    assert (
        counts == ["antibodies", 1, 0, 2]
        and "creation_date_through=2024-01-16" in error
    )


def test_skips_validation_without_file_count_manifest(spark, whole, tmp_path):
    copy_dir = copy_excluding(
        whole,
        tmp_path / "copy",
        *(
            whole / f"{EVENTS_TABLE}.parquet" / name
            for name in (YESTERDAY_PARTITION, FILE_COUNTS_FILENAME)
        ),
    )
    assert collect_sorted(Snapshot(spark, copy_dir).events(), "event_id") == [
        (2,),
        (3,),
    ]


def test_history_requires_only_active_files(spark, snapshot_of, tmp_path):
    history = tmp_path / "history"
    for ages in ((2, 1), (2, 1, 1)):
        merge_snapshot(
            Snapshot(spark, snapshot_of(agent_events=make_events_with_ages(*ages))),
            history,
            "east",
        )
    superseded = list_superseded_folders(open_snapshot(spark, history))
    assert any(YESTERDAY_PARTITION in str(folder) for folder in superseded)
    assert (
        open_snapshot(spark, copy_excluding(history, tmp_path / "tidied", *superseded))
        .events()
        .count()
        == 3
    )

    (active_file,) = history.glob(
        f"tables/{EVENTS_TABLE}/*/event_day=2024-01-29/*/*.parquet"
    )
    folder = active_file.parent.relative_to(history / "tables" / EVENTS_TABLE)
    with pytest.raises(
        SnapshotError, match=re.escape(f"lost 1 of the 1 files in {folder}")
    ):
        open_snapshot(
            spark, copy_excluding(history, tmp_path / "damaged", active_file)
        ).events()
