"""Tests for the output of the ten report jobs."""

from decimal import Decimal

import pytest

from fleetlens.jobs.csv_reports import (
    approval_events_report,
    approval_metrics_report,
    block_analysis_report,
    database_error_report,
    rule_approvals_report,
    unapproved_file_report,
)
from fleetlens.jobs.load_report import fleet_load_report
from fleetlens.jobs.prune_reports import (
    daily_prune_report,
    dictionary_pruning_report,
    file_purge_report,
)
from fleetlens.operators.chunks import RowCapExceeded
from fleetlens.sinks.text_report import IncompleteReport
from tests.support import (
    NEW_FILE,
    ago,
    assert_matches_expected_sql,
    events,
    read_file_texts,
    read_csv,
    session_settings,
    make_standard_lookups,
)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def column(output_dir, column_name):
    header, records = read_csv(output_dir)
    return [record[header.index(column_name)] for record in records]


def test_approval_metrics_are_sorted_by_ascending_approval_ratio(spark, fleet, output):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_count = assert_matches_expected_sql(
            approval_metrics_report(spark, fleet, output), fleet, "approval_metrics"
        )
    ratios = [Decimal(text) for text in column(output, "%Global")]
    assert len(read_csv(output)[0]) == 23
    assert len(ratios) == row_count and ratios == sorted(ratios)


def test_rule_approvals_use_us_date_format(spark, small_fleet, output):
    assert_matches_expected_sql(
        rule_approvals_report(spark, small_fleet, output),
        small_fleet,
        "rule_approvals_daily",
    )
    assert read_csv(output)[0] == ["Event", "Rule", "Count", "Day"]
    assert "01/29/2024" in column(output, "Day")


def test_block_export_counts_every_event(spark, small_fleet, output):
    blocks_df = block_analysis_report(spark, small_fleet, output)
    assert_matches_expected_sql(blocks_df, small_fleet, "block_analysis")
    assert len(read_csv(output)[0]) == 19
    assert sum(map(int, column(output, "EventCount"))) == sum(
        row.event_count for row in blocks_df.collect()
    )


def test_approval_events_are_newest_first_with_optional_limit_and_quotes(
    spark, small_fleet, tmp_path
):
    full_output = tmp_path / "whole"
    limited_output = tmp_path / "cut"
    row_count = assert_matches_expected_sql(
        approval_events_report(spark, small_fleet, full_output),
        small_fleet,
        "approval_events",
    )
    timestamps = column(full_output, "TimeStamp")
    assert len(read_csv(full_output)[0]) == 36
    assert len(timestamps) == row_count and timestamps == sorted(
        timestamps, reverse=True
    )

    assert (
        approval_events_report(
            spark, small_fleet, limited_output, limit=5, legacy_quotes=True
        ).count()
        == 5
    )
    assert column(limited_output, "TimeStamp") == timestamps[:5]
    assert column(limited_output, "CommandLine") == [
        f'"{text}"' for text in column(full_output, "CommandLine")[:5]
    ]


def test_database_errors_are_ordered_by_computer_and_time(spark, fleet, output):
    row_count = assert_matches_expected_sql(
        database_error_report(spark, fleet, output), fleet, "error_context"
    )
    sort_keys = list(
        zip(
            (name.lower().rstrip() for name in column(output, "ComputerName")),
            column(output, "TimeStamp"),
        )
    )
    assert len(read_csv(output)[0]) == 35
    assert len(sort_keys) == row_count and sort_keys == sorted(sort_keys)


def test_unapproved_files_are_exported_in_time_chunks_under_row_cap(
    spark, fleet, output
):
    row_count = assert_matches_expected_sql(
        unapproved_file_report(spark, fleet, output, row_cap=300),
        fleet,
        "unapproved_files",
    )
    assert len(read_csv(output)[0]) == 45
    assert len(column(output, "TimeStamp")) == row_count
    chunks = sorted(output.glob("Unapproved Files_*.csv"))
    assert len(chunks) >= 4
    for chunk in chunks:
        _, start, end = chunk.stem.split("_")
        timestamps = [record[0] for record in read_csv(output, chunk.name)[1]]
        assert len(timestamps) <= 330 and timestamps == sorted(timestamps, reverse=True)
        assert all(
            start <= timestamp.replace("-", "").replace(":", "").replace(" ", "-") < end
            for timestamp in timestamps
        )


def test_unapproved_files_fail_rather_than_truncate(spark, snapshot_of, output):
    rows = events(
        {}, {}, subtype=NEW_FILE, event_time=ago(days=1), filename_id=1, param1=""
    )
    source = snapshot_of(
        agent_events=rows, filenames=[{"filename_id": 1, "filename_ci": "a.exe"}]
    )
    with pytest.raises(RowCapExceeded):
        unapproved_file_report(spark, source, output, row_cap=1)
    with pytest.raises(ValueError, match="at least 1"):
        unapproved_file_report(spark, source, output, row_cap=0)
    assert not output.exists()


@pytest.mark.parametrize("report", [approval_metrics_report, daily_prune_report])
def test_existing_output_is_rejected_before_reading_source(
    spark, tmp_path, output, report
):
    output.write_text("mine")
    with pytest.raises(FileExistsError):
        report(spark, tmp_path / "no snapshot", output)
    assert output.read_text() == "mine"


def test_load_report_writes_five_tables_in_order(spark, small_fleet, output):
    fleet_load_report(spark, small_fleet, output)
    lines = output.read_bytes().decode().split("\r\n")
    first_headers = [
        previous_line.split()[0]
        for previous_line, line in zip(lines, lines[1:])
        if line.startswith("--")
    ]
    assert lines[0].startswith(f"Collected from [{small_fleet}] at ")
    assert first_headers == ["Type", "Total", "FO", "Date", "File_Rate_M"]
    assert lines[4].startswith("overall") and "SQL_Latency_Ms" in "".join(lines)


def test_failed_result_set_is_recorded_in_incomplete_report(spark, snapshot_of, output):
    source = snapshot_of()
    (source / "holder_rows.parquet").unlink()
    with pytest.raises(IncompleteReport, match="holder_rows is missing"):
        fleet_load_report(spark, source, output)
    (text,) = read_file_texts(output.parent / "_incomplete", "*")
    assert not output.exists()
    assert (
        text.index("Agent Sync Percent")
        < text.index("Result set queue_backlog failed")
        < text.index("File_Rate_M")
    )
    assert "SQL_Latency_Ms" not in text


def test_prune_report_lists_settings_counts_and_distributions_in_order(
    spark, small_fleet, output
):
    daily_prune_report(spark, small_fleet, output)
    text = output.read_text()
    expected_substrings = [
        "Start Time",
        "DBSchemaVersion 7.2.9",
        "Cutoff Date: [2024-01-17 00:00:00.000]",
        "Table: [antibody_instances_deleted] count",
        "Max date_deleted",
        "2024/01/15 ",
        "Table: [antibody_instance_groups] count",
        "0 prev count that meet the criterion",
        "Total_Count_of_ABs_By_Creation_Date",
        "Table: [events] count",
        "Threshold (PurgeEventThreshold)",
        "Table: [alert_event_data] count",
        "Count of hosts included in Deleted Tracked Hosts",
        "End Time",
    ]
    assert sorted(expected_substrings, key=text.index) == expected_substrings


def test_purge_report_shows_retention_period_or_notes_it_is_unset(
    spark, small_fleet, empty_fleet, tmp_path
):
    assert_matches_expected_sql(
        file_purge_report(spark, small_fleet, tmp_path / "set"),
        small_fleet,
        "file_purge_funnel",
    )
    assert (
        "[10] days\nCutoff Date: [2024-01-21 00:00:00.000]"
        in (tmp_path / "set").read_text()
    )
    file_purge_report(spark, empty_fleet, tmp_path / "unset")
    assert "No period is defined" in (tmp_path / "unset").read_text()


def test_dictionary_report_includes_orphan_counts_and_storage_size(
    spark, small_fleet, output
):
    assert_matches_expected_sql(
        dictionary_pruning_report(spark, small_fleet, output),
        small_fleet,
        "orphan_space",
    )
    assert all(
        label in output.read_text()
        for label in ("orphaned PATH names", "orphaned FILE names", "OrphanedSpaceKB")
    )


@pytest.mark.parametrize("job", [daily_prune_report, file_purge_report])
@pytest.mark.parametrize("days, is_defined", [(0, False), (None, False), (7, True)])
def test_zero_or_missing_purge_period_is_reported_as_not_defined(
    spark, snapshot_of, tmp_path, job, days, is_defined
):
    job(
        spark,
        snapshot_of(
            server_lookups=make_standard_lookups(PurgeAntibodiesPeriodDays=days)
        ),
        tmp_path / "report.rpt",
    )
    setting_lines = [
        line
        for line in (tmp_path / "report.rpt").read_text().splitlines()
        if "PurgeAntibodiesPeriodDays" in line
    ]
    assert any("not defined" in line for line in setting_lines) != is_defined
