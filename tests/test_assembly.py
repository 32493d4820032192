"""Tests for assembling a snapshot from lookup, satellite and side tables. The source table names are fictional."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.cli import EXIT_OK, main
from fleetlens.jobs.assembly import SourceTable, assemble_snapshot, layout_from_json
from fleetlens.sources.snapshot import CatalogSnapshot, Snapshot, SnapshotError
from tests.support import AS_OF, ago, make_arrow_table, events, collect_sorted

USERS_ATTACHMENT = {
    "table": "users",
    "key": "id",
    "via": "user.id",
    "key_type": "int",
    "columns": {"username": "Login Name"},
}
CONSOLE_ATTACHMENT = {
    "table": "console",
    "key": "of",
    "via": "id",
    "columns": {"console_state": "state", "trust_level": "level"},
}
NULL_IDS = dict.fromkeys(
    [
        "host_id",
        "event_id",
        "pathname_id",
        "filename_id",
        "other_pathname_id",
        "other_filename_id",
    ]
)
LAYOUT_JSON = json.dumps(
    {
        "agent_events": [
            {
                "table": "log",
                "columns": {"event_time": "occurred"},
                "attachments": [USERS_ATTACHMENT],
            }
        ],
        "publishers": [
            {
                "table": "signers",
                "columns": {"publisher_id": "id"},
                "attachments": [CONSOLE_ATTACHMENT],
            }
        ],
        "holder_rows": [
            {
                "table": table,
                "constants": {"source_table": table, "row_date": None, **NULL_IDS},
            }
            for table in ("file_rules", "antibody_groups")
        ],
        "task_executions": [],
    }
)


@pytest.fixture
def source(snapshot_of):
    folder = snapshot_of(filenames=[{"filename_id": 1, "filename_ci": "a.exe"}])
    log_table = make_arrow_table(
        "agent_events", events({}, {}, {}, {}, {}, event_time=ago(days=1))
    ).drop_columns("username")
    user_ids = pa.array([1, 1, 2, 9, None], pa.int32())
    tables = {
        "log": log_table.rename_columns({"event_time": "occurred"}).append_column(
            "user.id", user_ids
        ),
        "users": {
            "id": pa.array([1, 2, None, None], pa.int32()),
            "Login Name": ["Änn ", "", "nobody", "nobody"],
        },
        "signers": {
            "id": [1, 2],
            "publisher_name": ["Acme", "ACME"],
            "simple_state": ["Approved", None],
        },
        "console": {
            "of": [2, 3],
            "state": ["Banned", "Approved"],
            "level": [None, "High"],
        },
        "file_rules": {"antibody_id": [7, 7]},
        "antibody_groups": {"antibody_id": [8]},
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return folder


def assert_assembled(snapshot):
    assert (snapshot.as_of, snapshot.server) == (AS_OF, "alpha")
    usernames = [
        username
        for _, username in collect_sorted(snapshot.events(), "event_id", "username")
    ]
    assert (
        usernames == ["Änn ", "Änn ", "", None, None]
        and "event_day" in snapshot.stored("agent_events").columns
    )
    assert collect_sorted(snapshot.table("publishers")) == [
        (1, "Acme", "Approved", None, None),
        (2, "ACME", None, "Banned", None),
    ]
    holder_rows = collect_sorted(
        snapshot.table("holder_rows"), "source_table", "antibody_id", "row_date"
    )
    assert holder_rows == [
        ("antibody_groups", 8, None),
        ("file_rules", 7, None),
        ("file_rules", 7, None),
    ]
    assert (
        collect_sorted(snapshot.table("filenames")) == [(1, "a.exe")]
        and snapshot.table("task_executions").isEmpty()
    )


def test_cli_assembles_snapshot_from_folder(spark, source, tmp_path):
    (tmp_path / "layout.json").write_text(LAYOUT_JSON)
    options = {
        "--source": source,
        "--layout": tmp_path / "layout.json",
        "--output": tmp_path / "built",
    }
    assert (
        main(
            [
                "assemble",
                "--server=alpha",
                *(f"{name}={value}" for name, value in options.items()),
            ]
        )
        == EXIT_OK
    )
    assert_assembled(Snapshot(spark, tmp_path / "built"))


def test_assembles_snapshot_from_catalog_with_shuffle_joins(
    spark, source, without_broadcasts
):
    for table_path in source.iterdir():
        spark.read.parquet(str(table_path)).createOrReplaceTempView(
            f"raw_{table_path.stem}"
        )
    assert_assembled(
        assemble_snapshot(
            CatalogSnapshot(spark, "raw_", AS_OF),
            layout_from_json(LAYOUT_JSON),
            server="alpha",
        )
    )


@pytest.mark.parametrize(
    "console, message",
    [
        (None, "table console is missing"),
        (
            {"of": [2], "state": ["Banned"]},
            "column console.level is missing from .*console.parquet",
        ),
        (
            {"of": ["2"], "state": ["Banned"], "level": ["Low"]},
            "column console.of is string, not bigint",
        ),
        (
            {"of": [2, 2], "state": ["Banned"] * 2, "level": ["Low"] * 2},
            "console.of has the value 2 more than once",
        ),
    ],
)
def test_invalid_source_raises_descriptive_error_and_leaves_no_output(
    spark, source, tmp_path, console, message
):
    (source / "console.parquet").unlink()
    if console:
        pq.write_table(pa.table(console), source / "console.parquet")
    with pytest.raises(SnapshotError, match=message):
        assemble_snapshot(
            Snapshot(spark, source), layout_from_json(LAYOUT_JSON), tmp_path / "built"
        )
    assert list(tmp_path.iterdir()) == [source]


def test_rejects_invalid_layout(spark, empty_fleet):
    invalid_layouts = {
        "a snapshot's tables are": {"names": []},
        "has no such column": {
            "filenames": [SourceTable("filenames", {"name": "filename_ci"})]
        },
        "more than once": {
            "filenames": [
                SourceTable("filenames", {"filename_ci": "text"}, {"filename_ci": None})
            ]
        },
    }
    for message, layout in invalid_layouts.items():
        with pytest.raises(ValueError, match=message):
            assemble_snapshot(Snapshot(spark, empty_fleet), layout)
    with pytest.raises(ValueError, match="not well formed"):
        layout_from_json('{"filenames": [{"name": "filenames"}]}')
