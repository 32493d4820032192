import codecs
import shutil
from datetime import datetime

import pytest

from fleetlens.cli import EXIT_BAD_REQUEST, EXIT_OK, main
from fleetlens.jobs.bundle import ReportBundle, collect_report_bundle
from fleetlens.jobs.bundle_import import (
    import_bundle,
    profile_tables,
    ingest_legacy_folder,
)
from fleetlens.jobs.report_files import ReportFiles
from fleetlens.operators.frames import create_literal_df
from fleetlens.queries import QUERIES
from fleetlens.sources.snapshot import Snapshot
from fleetlens.storage.location import Location
from tests.support import CSV_REPORTS, read_file_texts, sort_rows, collect_sorted

SOURCE_QUERIES = CSV_REPORTS | {
    "dictionary_pruning_report": "orphan_space",
    "file_purge_report": "file_purge_funnel",
}

# Output names used when the reports are collected directly on the server.
SERVER_REPORT_NAMES = {
    "Approval Metrics": "Approval Metrics",
    "Rule Analysis": "RuleAnalysis",
    "Approval Events": "ApprovalEvents",
    "Block Analysis": "BlockAnalysis",
    "Database Errors": "DatabaseErrorAnalysis",
    "Fleet Load": "Server_Analysis",
    "Daily Prune": "DailyPrune",
    "FilePath Pruning": "FilePath_Pruning",
    "Purge Antibodies": "PurgeAntibodiesPeriodDays",
}


@pytest.fixture(scope="module")
def bundle(spark, rough_fleet, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bundle")
    collect_report_bundle(spark, rough_fleet, folder)
    return folder


def as_exported(value):
    """Normalize a value as an export does: truncate timestamps to milliseconds and treat empty strings as null."""
    if isinstance(value, datetime):
        return value.replace(microsecond=value.microsecond // 1000 * 1000)
    return None if value == "" else value


def test_round_trip_preserves_rows_and_types(spark, rough_fleet, bundle):
    tables = import_bundle(spark, bundle)
    assert len(tables) == 14
    for name, imported_df in tables.items():
        original_df = QUERIES[SOURCE_QUERIES.get(name, name)](spark, rough_fleet)
        assert set(original_df.columns) - set(imported_df.columns) <= {
            "event_id",
            "sample_no",
            "sql_latency_ms",
        }
        original_df = original_df.select(imported_df.columns)
        assert imported_df.dtypes == original_df.dtypes
        assert collect_sorted(imported_df) == sort_rows(
            map(as_exported, row) for row in original_df.collect()
        )


def test_imports_renamed_files_with_bom_and_warns_on_missing_reports(
    spark, bundle, tmp_path, caplog
):
    (purge_file,), chunks = bundle.glob("Purge*.rpt"), sorted(
        bundle.glob("Unapproved*/Unapproved*.csv")
    )
    for index, file in enumerate([purge_file, *chunks, *chunks]):
        (tmp_path / f"{index} {file.name.upper()}").write_bytes(
            codecs.BOM_UTF8 + file.read_bytes()
        )
    tables = import_bundle(spark, tmp_path)
    all_tables = import_bundle(spark, bundle)
    assert (
        tables.keys() == {"file_purge_report", "unapproved_file_report"}
        and "has no queue_backlog" in caplog.text
    )
    assert collect_sorted(tables["file_purge_report"]) == collect_sorted(
        all_tables["file_purge_report"]
    )
    assert collect_sorted(tables["unapproved_file_report"]) == sort_rows(
        all_tables["unapproved_file_report"].collect() * 2
    )


def test_rejects_export_without_header_and_logs_filename(
    spark, bundle, tmp_path, caplog
):
    shutil.copytree(bundle, tmp_path / "bundle")
    (tmp_path / "bundle" / "more rule analysis.csv").write_text(
        "File approved (updater),,3,01/20/2024\r\n"
    )
    assert (
        main(
            [
                "import",
                "--bundle",
                str(tmp_path / "bundle"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == EXIT_BAD_REQUEST
    )
    assert (
        "more rule analysis.csv does not begin with the header" in caplog.text
        and not (tmp_path / "out").exists()
    )


def write_server_exports(bundle_dir, target_dir):
    """Write each report and chunk as a single file with a UTF-8 BOM, using the server's file names."""
    text_by_filename = {}
    for keyword, name in SERVER_REPORT_NAMES.items():
        (output,) = bundle_dir.glob(f"{keyword}_*")
        first_part, *other_parts = (
            read_file_texts(output, "*.csv")
            if output.is_dir()
            else read_file_texts(bundle_dir, output.name)
        )
        text_by_filename[output.name.replace(keyword, name)] = first_part + "".join(
            text.partition("\r\n")[2] for text in other_parts
        )
    for chunk in bundle_dir.glob("Unapproved*/Unapproved*.csv"):
        text_by_filename[
            chunk.name.replace("Unapproved Files", "UnapprovedFileAnalysis")
        ] = chunk.read_bytes().decode()
    target_dir.mkdir()
    for name, text in text_by_filename.items():
        (target_dir / name).write_bytes(codecs.BOM_UTF8 + text.encode())


def test_legacy_ingest_matches_bundle_import_and_reports_stats_for_every_file(
    spark, rough_fleet, bundle, tmp_path
):
    input_dir = tmp_path / "received 100%"
    output_dir = tmp_path / "tables"
    ReportBundle(
        Snapshot(spark, rough_fleet),
        tmp_path / "legacy",
        legacy_quotes=True,
        row_cap=20,
    ).collect()
    write_server_exports(tmp_path / "legacy", input_dir)
    (input_dir / "All Computers.csv").write_text('Name,IP v4.0,name\n"lab, 1",,é\n')
    (input_dir / "my_customrules.TXT").write_text("Rule\n")
    (input_dir / "notes.txt").write_text("Collected on Monday.")
    file_stats = collect_sorted(ingest_legacy_folder(spark, input_dir, output_dir))

    assert {name for name, *_ in file_stats} == {
        file.name for file in input_dir.iterdir()
    }
    assert {
        ("All Computers.csv", "console_computers", 1, 1, 7),
        ("my_customrules.TXT", "console_custom_rules", 0, 0, 0),
        ("notes.txt", None, None, None, None),
    } < set(file_stats)
    assert collect_sorted(
        spark.read.parquet(str(output_dir / "console_computers.parquet"))
    ) == [("lab, 1", None, "é")]
    assert len(list(output_dir.glob("*.parquet"))) == 16
    assert (
        sum(
            table_name == "unapproved_file_report" and row_count > 0
            for _, table_name, row_count, *_ in file_stats
        )
        > 3
    )
    for name, df in import_bundle(spark, bundle).items():
        rows = collect_sorted(df)
        assert (
            collect_sorted(spark.read.parquet(str(output_dir / f"{name}.parquet")))
            == rows
        )
        cells = [cell for row in rows for cell in row]
        totals = [
            sum(column)
            for column in zip(*(stats[2:] for stats in file_stats if stats[1] == name))
        ]
        assert totals == [
            len(rows),
            cells.count(None),
            sum(len(cell) for cell in cells if isinstance(cell, str)),
        ]


@pytest.mark.parametrize(
    "name, content",
    [
        ("DATABASE_ERROR.csv", "database_error_report"),
        ("rules-analyses 2.CSV", "rule_approvals_report"),
        ("purge antibody.rpt", "file_purge_report"),
        ("Customer7_RuleAnalysis.csv", "rule_approvals_report"),
        ("custom block analysis.csv", "console_custom_rules"),
        ("Computers_custom view.txt", "console_computers"),
        ("RuleAnalysis.zip", None),
        ("Server_Analysis.rpt", None),
    ],
)
def test_detects_report_type_of_file(spark, tmp_path, name, content):
    (tmp_path / name).write_text("Event,Rule,Count,Day\n")
    assert ReportFiles(Location(spark, tmp_path)).holding(content) == [name]


def test_intake_preserves_quotes_in_non_legacy_records(
    spark, bundle, tmp_path, capsys, caplog
):
    (export,) = bundle.glob("Approval Events*")
    shutil.copytree(export, tmp_path / "received" / export.name)
    assert (
        main(
            [
                "intake",
                "--folder",
                str(tmp_path / "received"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == EXIT_OK
    )
    assert (
        "approval_events_report (" in capsys.readouterr().out
        and "has no console_computers" in caplog.text
    )
    (expected_df,) = import_bundle(spark, tmp_path / "received").values()
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out" / "approval_events_report.parquet"))
    ) == collect_sorted(expected_df)


def test_profile_tables_computes_control_totals(spark):
    df = create_literal_df(
        spark,
        [(2**62, "é😀", 0.5), (2**62, None, None)],
        "n bigint, text string, share double",
    )
    assert collect_sorted(
        profile_tables(spark, {"full": df, "empty": df.limit(0)})
    ) == [
        ("empty", "n", 0, 0, 0),
        ("empty", "share", 0, 0, None),
        ("empty", "text", 0, 0, 0),
        ("full", "n", 2, 0, 2**63),
        ("full", "share", 2, 1, None),
        ("full", "text", 2, 1, 2),
    ]
