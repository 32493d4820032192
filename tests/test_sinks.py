from datetime import date, datetime
from decimal import Decimal

from fleetlens.cli import EXIT_OK, EXIT_REPORT_FAILED, main
from fleetlens.jobs.exports import (
    event_csv_export,
    fixed_width_export,
    unapproved_chunk_export,
)
from fleetlens.operators.frames import create_literal_df
from fleetlens.sinks.csv import read_export, write_csv
from fleetlens.sinks.fixed_width import format_table_lines
from fleetlens.sinks.text_report import ResultSet
from fleetlens.storage.location import Location
from tests.support import (
    NEW_FILE,
    ago,
    assert_matches_expected_sql,
    events,
    read_file_texts,
    read_csv,
    collect_sorted,
    session_settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_csv_output_matches_dialect_exactly(spark, tmp_path):
    schema = "text string, flag boolean, raw binary, day date, time timestamp_ntz, ratio decimal(38,10)"
    rows = [
        (
            "#a\\ \t",
            True,
            b"\x01\xab",
            date(2024, 1, 2),
            datetime(2024, 1, 2, 3, 4, 5, 678_999),
            Decimal(0),
        ),
        ('"q"', False, b"", None, datetime(2024, 1, 2), Decimal("0.00000001")),
        ("a\nb\r\nc,", None, None, None, None, None),
        ("a\rb", None, None, None, None, None),
        ("", None, None, None, None, None),
    ]
    df = create_literal_df(spark, rows, schema).coalesce(1)
    headers = dict(zip(df.columns, ["#A, B", *"cdefg"]))
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        write_csv(df, Location(spark, tmp_path / "out"), headers)
    assert read_file_texts(tmp_path / "out", "*") == [
        '"#A, B",c,d,e,f,g\r\n'
        "#a\\ \t,1,0x01AB,2024-01-02 00:00:00.000,2024-01-02 03:04:05.678,0.0000000000\r\n"
        '"""q""",0,0x,,2024-01-02 00:00:00.000,0.0000000100\r\n'
        '"a\nb\r\nc,",,,,,\r\n'
        '"a\rb",,,,,\r\n'
        ",,,,,\r\n"
    ]
    loaded_rows = read_export(Location(spark, tmp_path / "out"), headers).collect()
    assert [row.text for row in loaded_rows] == [row[0] or None for row in rows]


def test_csv_part_files_include_header_and_preserve_row_order(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        write_csv(
            spark.range(120, numPartitions=12).filter("id >= 15"),
            Location(spark, tmp_path / "out"),
        )
    assert len(read_file_texts(tmp_path / "out", "*")) == 11
    assert read_csv(tmp_path / "out") == (
        ["id"],
        [[str(value)] for value in range(15, 120)],
    )


def test_literal_df_export_includes_header_in_every_file(spark, tmp_path):
    write_csv(
        create_literal_df(spark, zip("abc"), "letter string"),
        Location(spark, tmp_path / "out"),
    )
    assert read_csv(tmp_path / "out") == (["letter"], [["a"], ["b"], ["c"]])


def test_empty_export_includes_header(spark, tmp_path):
    write_csv(spark.range(0), Location(spark, tmp_path / "out"))
    assert read_file_texts(tmp_path / "out", "*") == ["id\r\n"]


def test_event_export_files_match_returned_records(spark, rough_fleet, tmp_path):
    records = [
        row.record
        for row in event_csv_export(spark, rough_fleet, tmp_path / "out").collect()
    ]
    bodies = (
        text.split("\r\n", 1)[1] for text in read_file_texts(tmp_path / "out", "*.csv")
    )
    assert "".join(bodies) == "".join(record + "\r\n" for record in records)
    assert len(read_csv(tmp_path / "out")[1]) == len(records)


def test_fixed_width_files_concatenate_into_one_table(spark, fleet, tmp_path):
    with session_settings(spark, NO_COALESCE_CONF):
        lines_df = fixed_width_export(spark, fleet, tmp_path / "out")
        assert_matches_expected_sql(lines_df, fleet, "fixed_width_export")
    file_texts = read_file_texts(tmp_path / "out", "*.rpt")
    assert len(file_texts) > 8
    assert "".join(file_texts).split("\r\n") == [
        "",
        *(line for _, line in collect_sorted(lines_df)),
        "",
        "",
    ]


def test_result_set_layout_matches_fixed_width_layout(spark):
    rows = [
        (1, "a\r\n😀", datetime(2024, 1, 2, 3, 4, 5, 999_999), Decimal("0.50"), True),
        (22, None, None, None, None),
    ]
    df = create_literal_df(
        spark,
        rows,
        "n int, text string, time timestamp_ntz, ratio decimal(4,2), flag boolean",
    )
    lines = [line for _, line in collect_sorted(format_table_lines(df, ["n"]))]
    assert lines[2] == "1  a  😀 2024-01-02 03:04:05.999 0.50  1   "
    assert ResultSet(df.columns, rows).lines() == ["", *lines, ""]


def test_chunk_export_resumes_without_rewriting_completed_chunks(
    spark, fleet, tmp_path
):
    statuses = [
        row[1]
        for row in collect_sorted(
            unapproved_chunk_export(spark, fleet, tmp_path, stop_after=2)
        )
    ]
    assert statuses[:2] == ["written"] * 2 and set(statuses[2:]) == {"missing"}
    completed_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*.csv")
    }

    chunk_count = assert_matches_expected_sql(
        unapproved_chunk_export(spark, fleet, tmp_path),
        fleet,
        "unapproved_chunk_export",
    )
    assert (
        0
        < len(completed_mtimes)
        < chunk_count
        == len(read_file_texts(tmp_path, "*.csv"))
    )
    assert completed_mtimes == {
        file: file.stat().st_mtime_ns for file in completed_mtimes
    }


def test_chunk_export_skips_oversized_window_and_writes_header_for_empty_window(
    spark, snapshot_of, tmp_path
):
    rows = events(
        {},
        {},
        {"event_time": ago(days=1)},
        subtype=NEW_FILE,
        event_time=ago(days=7),
        filename_id=1,
        param1="",
    )
    source = snapshot_of(
        agent_events=rows, filenames=[{"filename_id": 1, "filename_ci": "a.exe"}]
    )
    first, second, *_, last = collect_sorted(
        unapproved_chunk_export(spark, source, tmp_path / "out")
    )
    assert first == ("20240124-000000_20240124-000455", "too_large", None, None, None)
    assert second == ("20240124-000455_20240124-000950", "written", 0, None, None)
    assert last == ("20240127-120000_20240131-000000", "written", 1, 3, 3)
    assert read_file_texts(tmp_path / "out", f"*{first[0]}*") == []
    assert read_file_texts(tmp_path / "out", f"*{second[0]}*") == [
        "event_id,event_time,host_id,name,param1\r\n"
    ]


def test_cli_fails_on_oversized_window_until_row_cap_is_raised(spark, snapshot_of):
    rows = events(
        {}, {}, {}, subtype=NEW_FILE, event_time=ago(days=1), filename_id=1, param1=""
    )
    source = snapshot_of(
        agent_events=rows, filenames=[{"filename_id": 1, "filename_ci": "a.exe"}]
    )
    cli_args = [
        "run",
        "unapproved_chunk_export",
        "--source",
        str(source),
        "--option",
        "min_chunks=1",
        "--option",
    ]
    assert [main([*cli_args, f"row_cap={cap}"]) for cap in (2, 3)] == [
        EXIT_REPORT_FAILED,
        EXIT_OK,
    ]
