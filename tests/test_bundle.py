"""Tests for collecting and resuming the report bundle, and for the other CLI commands."""

import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.cli import EXIT_BAD_REQUEST, EXIT_OK, EXIT_REPORT_FAILED, main
from fleetlens.expected import expected_sql
from fleetlens.jobs.bundle import ReportBundle, collect_report_bundle
from fleetlens.jobs.daily_counts import DailyCounts
from fleetlens.period import Period
from fleetlens.queries import QUERIES
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import CatalogSnapshot, Snapshot
from fleetlens.streaming.health import AgentHealth
from tests.support import (
    AS_OF,
    CSV_REPORTS,
    ago,
    assert_matches_expected_sql,
    read_csv,
    collect_sorted,
    fetch_sql_rows,
)


def run(*arguments):
    return main([str(argument) for argument in arguments])


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def test_rerun_resumes_partially_failed_bundle(spark, small_fleet, tmp_path, caplog):
    source = tmp_path / "source"
    bundle = tmp_path / "bundle"
    source.mkdir()
    for name in TABLES.keys() - {"holder_rows"}:
        shutil.copyfile(small_fleet / f"{name}.parquet", source / f"{name}.parquet")
    (tmp_path / "all_computers.csv").write_text("Name\nlab-1\n")

    collect_args = ("collect", "--source", source, "--output", bundle)
    assert (
        run(*collect_args, "--computers-export", tmp_path / "all_computers.csv")
        == EXIT_REPORT_FAILED
    )
    (attempt,) = (
        json.loads(attempt_file.read_text())
        for attempt_file in (bundle / "_attempts").glob("*.json")
    )
    assert {
        outcome["report"] for outcome in attempt if outcome["status"] == "written"
    } == CSV_REPORTS.keys()
    assert (
        sum("holder_rows is missing" in (outcome["error"] or "") for outcome in attempt)
        == 4
    )
    assert (
        bundle / "all_computers.csv"
    ).exists() and "No CustomRules export" in caplog.text
    assert not list(bundle.glob("*.rpt"))

    shutil.copyfile(small_fleet / "holder_rows.parquet", source / "holder_rows.parquet")
    pq.write_table(
        pa.table({"Object, v1.0": ["index missing"]}),
        source / "validation_schema.parquet",
    )
    bundle_mtimes = get_file_mtimes(bundle)
    source_mtimes = get_file_mtimes(source)
    manifest = collect_report_bundle(spark, source, bundle).collect()
    assert [row.status for row in manifest] == ["ok"] * 10
    assert (
        get_file_mtimes(bundle).items() > bundle_mtimes.items()
        and get_file_mtimes(source) == source_mtimes
    )
    assert len(list(bundle.glob("*_20240131_000000.rpt"))) == 4
    assert read_csv(bundle / "validation_schema.csv") == (
        ["Object, v1.0"],
        [["index missing"]],
    )
    for row in manifest:
        if row.report in CSV_REPORTS:
            expected_count = len(
                fetch_sql_rows(source, expected_sql(CSV_REPORTS[row.report]))
            )
            assert (
                row.row_count
                == len(read_csv(bundle / row.output_name)[1])
                == expected_count
            )

    assert run(*collect_args) == EXIT_OK
    assert run(*collect_args, "--start", "2024-01-01") == EXIT_BAD_REQUEST
    assert (
        run("collect", "--source", small_fleet, "--output", bundle) == EXIT_BAD_REQUEST
    )


@pytest.fixture
def views(spark, small_fleet):
    for name in TABLES:
        spark.read.parquet(str(small_fleet / f"{name}.parquet")).createTempView(
            f"live_{name}"
        )
    yield CatalogSnapshot(spark, "live_", AS_OF)
    for name in TABLES:
        spark.catalog.dropTempView(f"live_{name}")


def test_catalog_bundle_applies_per_report_options(spark, small_fleet, views, tmp_path):
    lookback_days = dict(zip(CSV_REPORTS, (3, 35, 30, 21, 25, 14)))
    manifest = (
        ReportBundle(views, tmp_path, look_backs=lookback_days, include_allowed=True)
        .manifest()
        .collect()
    )
    assert [row.status for row in manifest] == ["ok"] * 10
    options = {report: {"days": days} for report, days in lookback_days.items()} | {
        "block_analysis_report": {
            "period": Period.ending(AS_OF, 21),
            "include_allowed": True,
        },
        "unapproved_file_report": {"period": Period.ending(AS_OF, 14)},
    }
    for row in manifest:
        expected = (None, None, None)
        if row.report in CSV_REPORTS:
            records = QUERIES[CSV_REPORTS[row.report]](
                spark, small_fleet, **options[row.report]
            ).toArrow()
            count_columns = {"event_count", "unapproved_events"} & set(
                records.column_names
            )
            event_total = (
                sum(records[count_columns.pop()].to_pylist()) if count_columns else None
            )
            expected = (ago(days=lookback_days[row.report]), len(records), event_total)
        assert (row.period_start, row.row_count, row.event_total) == expected


def test_invalid_catalog_table_is_logged_and_fails_run(spark, views, tmp_path, caplog):
    spark.catalog.dropTempView("live_agent_events")
    spark.sql("SELECT 1 AS source_table").createOrReplaceTempView("live_holder_rows")
    run_args = (
        "run",
        "collect_report_bundle",
        "--catalog",
        "live_",
        "--output",
        tmp_path / "bundle",
    )
    assert run(*run_args) == EXIT_BAD_REQUEST and "give as_of" in caplog.text
    assert (
        run(*run_args, "--as-of", AS_OF, "--option", "row_cap=5") == EXIT_REPORT_FAILED
    )
    assert (
        "live_agent_events is missing" in caplog.text
        and "live_holder_rows.source_table is int" in caplog.text
    )


def test_empty_tables_produce_complete_header_only_bundle(spark, empty_fleet, tmp_path):
    manifest = collect_report_bundle(spark, empty_fleet, tmp_path)
    assert (
        collect_sorted(manifest, "status", "row_count")
        == [("ok", None)] * 4 + [("ok", 0)] * 6
    )
    assert sorted(len(read_csv(export)[0]) for export in tmp_path.glob("*.csv")) == [
        4,
        19,
        23,
        35,
        36,
        45,
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        ["--start", "2024-02-01"],
        ["--row-cap", "0"],
        ["--limit", "-1"],
        ["--parallel-reports", "0"],
        ["--look-back", "block_analysis_report=0"],
        ["--look-back", "fleet_load_report=3"],
        ["--look-back", "unapproved_file_report=3", "--start", "2024-01-01"],
        ["--source", "/nowhere"],
        ["--keyword", "no_such_report=x"],
        ["--keyword", "fleet_load_report=Daily Prune"],
    ],
)
def test_rejects_invalid_arguments_before_writing_output(
    spark, small_fleet, tmp_path, mistake
):
    assert (
        run(
            "collect",
            "--source",
            small_fleet,
            "--output",
            tmp_path / "bundle",
            *mistake,
        )
        == EXIT_BAD_REQUEST
    )
    assert not (tmp_path / "bundle").exists()


def test_runs_single_query_with_options(spark, small_fleet, tmp_path):
    options = ("--option", "top=1", "--start", "2023-12-01", "--save", tmp_path / "top")
    assert run("run", "top_blocked_files", "--source", small_fleet, *options) == EXIT_OK
    assert {
        row.file_rank for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
    assert (
        run("run", "host_status", "--source", small_fleet, "--option", "top=1")
        == EXIT_BAD_REQUEST
    )
    assert (
        run(
            "run",
            "unapproved_candidates",
            "--source",
            small_fleet,
            "--option",
            "row_cap=1",
        )
        == EXIT_REPORT_FAILED
    )


def test_watch_and_count_commands_ingest_inbox_files(spark, small_fleet, tmp_path):
    inbox = tmp_path / "inbox"
    health_dir = tmp_path / "health"
    counts_dir = tmp_path / "counts"
    inbox.mkdir()
    shutil.copyfile(small_fleet / "agent_events.parquet", inbox / "first.parquet")
    assert (
        run(
            "watch",
            "agent_health",
            "--source",
            small_fleet,
            "--inbox",
            inbox,
            "--output",
            health_dir,
        )
        == EXIT_OK
    )
    assert_matches_expected_sql(
        AgentHealth(Snapshot(spark, small_fleet), health_dir).result(),
        small_fleet,
        "stream_agent_health",
    )
    assert (
        run("count", "--load", 7, "--events", inbox, "--output", counts_dir) == EXIT_OK
    )
    assert DailyCounts(spark, counts_dir).applied_loads() == [7]
