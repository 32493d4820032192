import logging

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetlens.period import Period
from fleetlens.plans.quality import (
    dangling_reference_audit,
    snapshot_load_validation,
    table_footprint,
)
from fleetlens.sources.console import import_console_exports
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import AS_OF_ENV_VAR, Snapshot, SnapshotError
from fleetlens.storage.location import Location
from tests.support import (
    ago,
    make_arrow_table,
    events,
    get_physical_plan,
    collect_sorted,
    fetch_sql_rows,
)


def test_snapshot_ignores_extra_columns_and_reports_invalid_tables(spark, tmp_path):
    filenames = make_arrow_table("filenames", [{"filename_id": 1}])
    pq.write_table(
        filenames.append_column("extra", pa.array([1])), tmp_path / "filenames.parquet"
    )
    pq.write_table(
        make_arrow_table("pathnames", []).drop_columns("pathname"),
        tmp_path / "pathnames.parquet",
    )
    pq.write_table(pa.table({"publisher_id": ["1"]}), tmp_path / "publishers.parquet")
    # Simulate a corrupt Parquet file.
    (tmp_path / "antibodies.parquet").write_text("not Parquet")
    snapshot = Snapshot(spark, tmp_path)
    assert collect_sorted(snapshot.table("filenames")) == [(1, None)]
    expected_errors = {
        "hostmain": "table hostmain is missing",
        "antibodies": "table antibodies .* cannot be read",
        "pathnames": "pathnames.pathname is missing",
        "publishers": "publishers.publisher_id is string, not bigint",
    }
    for table, message in expected_errors.items():
        with pytest.raises(SnapshotError, match=message):
            snapshot.table(table)


def test_period_filter_prunes_event_day_partitions(spark, small_fleet, tmp_path):
    full_snapshot = Snapshot(spark, small_fleet)
    period = Period(ago(days=3.5), ago(days=1.5))
    events_df = full_snapshot.events(Period(ago(days=6))).selectExpr(
        "*", "date(event_time) AS event_day"
    )
    events_df.write.partitionBy("event_day").parquet(
        str(tmp_path / "agent_events.parquet")
    )
    pruned_df = Snapshot(spark, tmp_path).events(period)
    assert "PartitionFilters: [isnotnull(event_day" in get_physical_plan(pruned_df)
    assert (
        collect_sorted(pruned_df) == collect_sorted(full_snapshot.events(period)) != []
    )


def test_validation_counts_duplicates_nulls_and_invalid_keys(spark, snapshot_of):
    filenames = [(1, "a"), (1, "a"), (1, "A"), (2, None), (None, "b"), (None, "b")]
    source = snapshot_of(
        filenames=[
            {"filename_id": key, "filename_ci": text} for key, text in filenames
        ],
        task_executions=[{"performance": {}}, {"performance": {}}, {}],
    )
    counts_by_table = {
        row[0]: row[1:]
        for row in collect_sorted(snapshot_load_validation(spark, source))
    }
    assert counts_by_table.keys() == TABLES.keys()
    assert counts_by_table["filenames"] == (6, 2, 3, 5)
    assert counts_by_table["task_executions"] == (3, 1, 13, None)
    assert counts_by_table["hostmain"] == (0, 0, 0, 0)


def test_validation_and_footprint_match_parquet_files(spark, rough_fleet):
    expected_validation, expected_footprint = [], []
    for name, spec in sorted(TABLES.items()):
        table = pq.read_table(rough_fleet / f"{name}.parquet")
        ((distinct_count,),) = fetch_sql_rows(
            rough_fleet, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})"
        )
        null_count = sum(column.null_count for column in table.columns)
        size_kb = -(-(rough_fleet / f"{name}.parquet").stat().st_size // 1024)
        expected_validation.append(
            (
                name,
                len(table),
                len(table) - distinct_count,
                null_count,
                0 if spec.key else None,
            )
        )
        expected_footprint.append((name, len(table), 1, size_kb, size_kb, 0))
    assert (
        collect_sorted(snapshot_load_validation(spark, rough_fleet))
        == expected_validation
    )
    assert collect_sorted(table_footprint(spark, rough_fleet)) == expected_footprint


def test_dangling_reference_audit_includes_columns_of_empty_tables(spark, snapshot_of):
    source = snapshot_of(
        hostmain=[{"host_id": 1}],
        agent_events=events(*({"host_id": host_id} for host_id in (None, 0, 1, 2, 2))),
    )
    audit = {
        row[:2]: row[2:]
        for row in collect_sorted(dangling_reference_audit(spark, source))
    }
    assert len(audit) == 28
    assert audit["agent_events", "host_id"] == (1, 1, 1, 2, 1)
    assert audit["holder_rows", "other_filename_id"] == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_console_exports_are_copied_and_read_unchanged(
    spark, tmp_path, caplog, line_end
):
    values = [
        'say "hi", Ünï',
        "a\r\nb",
        "a\nb",
        "b\r",
        " padded\t",
        "c:\\dir\\",
        "#1",
        "",
    ]
    csv_fields = (
        '"' + value.replace('"', '""') + '"' if set(value) & set(',"\r\n') else value
        for value in values
    )
    text = line_end.join(
        [
            "\ufeffNo,Computer Name",
            *(f"{i},{field}" for i, field in enumerate(csv_fields)),
            "",
        ]
    )
    (tmp_path / "fleet [1].csv").write_bytes(text.encode())

    exports = {
        "Computers": tmp_path / "fleet [1].csv",
        "CustomRules": tmp_path / "absent.csv",
    }
    with caplog.at_level(logging.WARNING):
        ((name, df),) = import_console_exports(
            exports, Location(spark, tmp_path / "bundle")
        ).items()
    assert name == "Computers_fleet [1].csv"
    assert (tmp_path / "bundle" / name).read_bytes() == text.encode()
    assert df.columns == ["No", "Computer Name"]
    assert [value for _, value in collect_sorted(df)] == [
        value or None for value in values
    ]
    assert "absent.csv does not exist" in caplog.text


def test_console_import_allows_duplicate_column_names(spark, tmp_path):
    (tmp_path / "my_customrules.txt").write_text("Name,Policy,name\na,b,c\n")
    tables = import_console_exports(
        {"CustomRules": tmp_path / "my_customrules.txt"},
        Location(spark, tmp_path / "in"),
    )
    assert tables["my_customrules.txt"].first().asDict() == {
        "Name0": "a",
        "Policy": "b",
        "name2": "c",
    }


@pytest.mark.parametrize(
    "name, column",
    [
        ("agent_events", "subtype"),
        ("agent_events", "event_time"),
        ("pathnames", "pathname"),
        ("task_executions", "performance"),
    ],
)
def test_schema_mismatch_in_any_part_file_is_reported(spark, snapshot_of, name, column):
    source = snapshot_of()
    arrow_table = make_arrow_table(name, [{}])
    table_path = source / f"{name}.parquet"
    table_path.unlink()
    table_path.mkdir()
    for part in "ab":
        pq.write_table(arrow_table, table_path / f"{part}.parquet")
    Snapshot(spark, source).table(name)
    pq.write_table(arrow_table.drop_columns(column), table_path / "c.parquet")
    with pytest.raises(
        SnapshotError, match=rf"{name}.{column} is missing from .*c\.parquet"
    ):
        snapshot_load_validation(spark, source)
    pq.write_table(
        arrow_table.drop_columns(column).append_column(column, pa.array([0.5])),
        table_path / "c.parquet",
    )
    with pytest.raises(
        SnapshotError, match=rf"{name}.{column} is double, not .*c\.parquet"
    ):
        snapshot_load_validation(spark, source)


def test_snapshot_requires_as_of_timestamp(spark, small_fleet, monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    with pytest.raises(SnapshotError, match="does not record when it was taken"):
        Snapshot(spark, small_fleet)
    assert Snapshot(spark, small_fleet, ago(days=3)).as_of == ago(days=3)


def import_computers(spark, folder, content):
    (folder / "computers.csv").write_bytes(content)
    return import_console_exports(
        {"Computers": folder / "computers.csv"}, Location(spark, folder / "bundle")
    )


@pytest.mark.parametrize(
    "title",
    ["Last\r\nPoll", 'say "hi"', "x" * 100_000],
    ids=["line break", "quotes", "long"],
)
def test_header_is_parsed_as_one_csv_record(spark, tmp_path, title):
    header = '\N{BYTE ORDER MARK}"id\n","{}",policy\r\n'.format(
        title.replace('"', '""')
    )
    (df,) = import_computers(spark, tmp_path, header.encode() + b"1,a,b\r\n").values()
    assert df.columns == ["id\n", title, "policy"] and collect_sorted(df) == [
        ("1", "a", "b")
    ]


@pytest.mark.parametrize("records", [b"1,a\n2,b\n3,c\n", b"1,a\r\n2\r\n"])
def test_console_import_rejects_records_with_wrong_field_count(
    spark, tmp_path, records
):
    with pytest.raises(
        ValueError, match="computers.csv has a record without the 2 fields"
    ):
        import_computers(spark, tmp_path, b"id,name\r\n" + records)


def test_reimport_raises_only_when_export_content_differs(spark, tmp_path):
    for _ in range(2):
        import_computers(spark, tmp_path, b"id\r\n1\r\n")
    with pytest.raises(FileExistsError, match="differs"):
        import_computers(spark, tmp_path, b"id\r\n2\r\n")
