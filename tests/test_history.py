"""Test merging snapshots into a history, using a dict of rows by key as the reference."""

import pyarrow.parquet as pq
import pytest

from fleetlens.cli import EXIT_BAD_REQUEST, main
from fleetlens.jobs.history import merge_snapshot, list_superseded_folders
from fleetlens.period import Period
from fleetlens.plans.enforcement import block_analysis
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import (
    HistorySnapshot,
    Snapshot,
    open_snapshot,
    write_snapshot_metadata,
)
from fleetlens.storage.location import Location
from tests.support import (
    AS_OF,
    ago,
    make_arrow_table,
    assert_matches_expected_sql,
    collect_sorted,
    count_scanned_rows,
)

EVENTS_TABLE = "agent_events"


def make_event(event_id, occurred_days_ago, received_days_ago, **extra_fields):
    timestamps = {
        "event_time": occurred_days_ago and ago(days=occurred_days_ago),
        "date_created": ago(days=received_days_ago),
    }
    return {"event_id": event_id, **timestamps, **extra_fields}


def collect_ledger_counts(ledger_df):
    return {name: tuple(counts) for _, name, *counts in collect_sorted(ledger_df)}


def test_merge_upserts_retains_purged_rows_and_rewrites_only_changed_partitions(
    spark, snapshot_of, tmp_path, monkeypatch, without_broadcasts
):
    unchanged = [make_event(2, 20, 20), make_event(3, None, 20)]
    purged = [make_event(1, 30, 30), make_event(4, 12, 12)]
    before = [
        make_event(5, 12, 12, username="ann"),
        make_event(6, 12, 12, param1=""),
        make_event(7, 11, 11),
        make_event(8, 10, 10),
    ]
    after = [
        make_event(5, 12, 12, username="ann "),
        make_event(6, 12, 12, param2=""),
        make_event(7, 9, 11),
        make_event(8, 10, 10 - 1e-10),
    ]
    late_and_new = [make_event(9, 20, 2), make_event(10, 1, 1)]
    old_source = snapshot_of(
        agent_events=unchanged + purged + before,
        hostmain=[{"host_id": 1}],
        holder_rows=[{}] * 3,
    )
    new_source = snapshot_of(
        agent_events=unchanged + after + late_and_new, holder_rows=[{"host_id": 2}] * 2
    )
    history_dir = tmp_path / "history [1]"
    snapshot = Snapshot(spark, new_source)
    first_counts = collect_ledger_counts(
        merge_snapshot(Snapshot(spark, old_source, ago(days=7)), history_dir, "alpha")
    )
    assert first_counts[EVENTS_TABLE] == (8, 0, 0, 8) and first_counts[
        "holder_rows"
    ] == (None, None, None, 3)

    def fail_commit(*_):
        raise OSError("lost just before the load was recorded")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HistorySnapshot, "record_file", fail_commit)
        merge_snapshot(snapshot, history_dir, "alpha")
    previous_history = open_snapshot(spark, history_dir)

    ledger_df = merge_snapshot(snapshot, history_dir, "alpha")
    second_counts = collect_ledger_counts(ledger_df)
    history = open_snapshot(spark, history_dir)
    assert collect_sorted(ledger_df, "load_no") == [(2,)] * 12
    assert (
        second_counts[EVENTS_TABLE],
        second_counts["hostmain"],
        second_counts["antibodies"],
    ) == ((2, 4, 2, 10), (0, 0, 1, 1), (0, 0, 0, 0))
    assert collect_sorted(history.table("holder_rows"), "host_id") == [(2,), (2,)]
    expected = Snapshot(
        spark, snapshot_of(agent_events=unchanged + purged + after + late_and_new)
    )
    assert history.as_of == AS_OF and collect_sorted(
        history.events()
    ) == collect_sorted(expected.events())
    assert previous_history.as_of == ago(days=7) and collect_sorted(
        previous_history.events()
    ) == collect_sorted(Snapshot(spark, old_source).events())
    assert (
        sum(
            part.startswith("load=000001")
            for part in history.record["parts"][EVENTS_TABLE]
        )
        == 3
    )
    assert (
        count_scanned_rows(
            history.events(Period(ago(days=20), ago(days=19))), EVENTS_TABLE
        )
        == 2
    )

    third_counts = collect_ledger_counts(merge_snapshot(snapshot, history_dir, "alpha"))
    rerun_history = open_snapshot(spark, history_dir)
    assert (
        third_counts[EVENTS_TABLE] == (0, 0, 2, 10)
        and rerun_history.record["parts"][EVENTS_TABLE]
        == history.record["parts"][EVENTS_TABLE]
    )
    # Three daily partitions from the first load, plus five written by the failed load.
    assert (
        sum(
            f"/{EVENTS_TABLE}/" in str(folder)
            for folder in list_superseded_folders(rerun_history)
        )
        == 3 + 5
    )


def test_insert_only_lookup_table_appends_parts_until_compaction(
    spark, snapshot_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetlens.jobs.history.MAX_PARTS", 2)
    history_dir = tmp_path / "history"
    expected_paths = {}
    expected_names = {}

    def merge_and_count_part_rows(new_paths, new_names):
        source = snapshot_of(
            pathnames=[
                {"pathname_id": key, "pathname": text}
                for key, text in new_paths.items()
            ],
            filenames=[
                {"filename_id": key, "filename_ci": text}
                for key, text in new_names.items()
            ],
        )
        merge_snapshot(Snapshot(spark, source), history_dir, "alpha")
        expected_paths.update(new_paths)
        expected_names.update(new_names)
        history = open_snapshot(spark, history_dir)
        assert collect_sorted(
            history.table("pathnames"), "pathname_id", "pathname"
        ) == sorted(expected_paths.items())
        assert collect_sorted(history.table("filenames")) == sorted(
            expected_names.items()
        )
        return [
            [
                history.read_parts(table, [part]).count()
                for part in history.record["parts"][table]
            ]
            for table in ("pathnames", "filenames")
        ]

    assert merge_and_count_part_rows({1: "a", 2: "b", 5: None}, {1: "a.exe"}) == [
        [3],
        [1],
    ]
    assert merge_and_count_part_rows(
        {2: "b", 3: "c", 5: None}, {1: "A.exe", 2: "b.exe"}
    ) == [[3, 1], [2]]
    assert merge_and_count_part_rows({3: "c", 6: "d"}, {3: "c.exe"}) == [[5], [2, 1]]
    assert merge_and_count_part_rows({}, {3: "C.exe"}) == [[5], [3]]


def test_reports_include_events_from_earlier_snapshots(spark, small_fleet, tmp_path):
    full_snapshot = Snapshot(spark, small_fleet)
    old_snapshot = full_snapshot.replacing(
        EVENTS_TABLE, full_snapshot.received(Period(ago(days=25), ago(days=4)))
    )
    new_snapshot = full_snapshot.replacing(
        EVENTS_TABLE, full_snapshot.received(Period(ago(days=6)))
    )
    for snapshot in (old_snapshot, new_snapshot):
        counts = collect_ledger_counts(merge_snapshot(snapshot, tmp_path, "alpha"))
    old_ids, new_ids = (
        set(collect_sorted(snapshot.events(), "event_id"))
        for snapshot in (old_snapshot, new_snapshot)
    )
    assert counts[EVENTS_TABLE] == (
        len(new_ids - old_ids),
        0,
        len(old_ids - new_ids),
        len(old_ids | new_ids),
    )
    assert all(
        counts[name][3] == full_snapshot.table(name).count()
        for name in TABLES
        if name != EVENTS_TABLE
    )
    assert (
        assert_matches_expected_sql(
            block_analysis(spark, tmp_path), small_fleet, "block_analysis"
        )
        > 0
    )


def test_rejects_invalid_snapshots_without_modifying_history(
    spark, snapshot_of, empty_fleet, tmp_path, caplog
):
    def run_merge(source, *options, history=tmp_path / "history"):
        return main(
            [
                str(arg)
                for arg in ("merge", "--source", source, "--history", history, *options)
            ]
        )

    other_server_source = snapshot_of()
    invalid_source = snapshot_of()
    write_snapshot_metadata(Location(spark, other_server_source), AS_OF, "beta")
    # Simulate an invalid file by dropping a required column.
    pq.write_table(
        make_arrow_table("holder_rows", []).drop_columns("row_date"),
        invalid_source / "holder_rows.parquet",
    )
    run_merge(empty_fleet, "--server", "alpha")
    files_before = sorted((tmp_path / "history").rglob("*"))
    error_cases = {
        "the names ['alpha', 'beta'] differ": (other_server_source,),
        "does not record which server": (empty_fleet,),
        "older than the last load": (
            empty_fleet,
            "--server",
            "alpha",
            "--as-of",
            ago(days=1),
        ),
        f"holder_rows.row_date is missing from file://{invalid_source}": (
            invalid_source,
            "--server",
            "alpha",
        ),
        "repeated key {'host_id': 1}": (
            snapshot_of(hostmain=[{"host_id": 1}] * 2),
            "--server",
            "alpha",
        ),
    }
    for message, args in error_cases.items():
        assert run_merge(*args) == EXIT_BAD_REQUEST and message in caplog.text
    assert (
        run_merge(other_server_source, history=other_server_source) == EXIT_BAD_REQUEST
        and "holds tables of its own" in caplog.text
    )
    assert sorted((tmp_path / "history").rglob("*")) == files_before
    assert open_snapshot(spark, tmp_path / "history").events().isEmpty()
