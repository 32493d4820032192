"""Tests for physical plan properties that matter only at scale."""

import re

import pytest

from fleetlens.expected import expected_sql
from fleetlens.plans.approvals import inventory_counts, rule_approvals_daily
from fleetlens.plans.dictionaries import orphan_entries
from fleetlens.plans.retention import event_age_retention
from fleetlens.queries import QUERIES
from fleetlens.session import run_in_parallel
from fleetlens.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_expected_sql,
    get_executed_nodes,
    get_physical_plan,
    session_settings,
    fetch_sql_rows,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

JOIN_EXPLOSION_QUERIES = (
    "best_rule_match",
    "rule_shadowing",
    "error_context",
    "error_recovery_times",
    "undelivered_events_timeline",
    "time_chunk_plan",
    "approx_daily_reach",
    "approx_noisy_processes",
    "host_volume_anomalies",
    "event_volume_forecast",
    "queue_backlog",
    "event_size_retention",
)


def get_scan_plan_lines(spark, query, source, table):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return [
            line
            for line in get_physical_plan(query(spark, source)).splitlines()
            if f"/{table}.parquet" in line
        ]


@pytest.mark.parametrize("name", JOIN_EXPLOSION_QUERIES)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, small_fleet, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_physical_plan(QUERIES[name](spark, small_fleet)),
    )


def test_time_and_subtype_filters_are_pushed_down(spark, small_fleet):
    (scan,) = get_scan_plan_lines(
        spark, rule_approvals_daily, small_fleet, "agent_events"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*In\(subtype", scan
    )
    assert scan.endswith(
        "struct<event_time:timestamp_ntz,subtype:int,rule_id:bigint,rule_type:int>"
    )


def test_salting_reads_no_extra_columns(spark, small_fleet, without_broadcasts):
    (scan,) = get_scan_plan_lines(
        spark, inventory_counts, small_fleet, "antibody_instances"
    )
    assert scan.endswith(
        "struct<host_id:bigint,antibody_id:bigint,antibody_instance_group_id:bigint,local_state:int>"
    )


def test_retention_profile_scans_single_column_once(spark, small_fleet):
    (scan,) = get_scan_plan_lines(
        spark, event_age_retention, small_fleet, "agent_events"
    )
    assert scan.endswith("struct<date_created:timestamp_ntz>")


def test_orphan_entries_reads_each_id_column_once(spark, small_fleet):
    read_schemas = " ".join(
        scan.split("ReadSchema")[1]
        for scan in get_scan_plan_lines(
            spark, orphan_entries, small_fleet, "agent_events"
        )
    )
    columns = re.findall(r"(\w+):bigint", read_schemas)
    assert sorted(columns) == [
        "filename_id",
        "pathname_id",
        "process_filename_id",
        "process_pathname_id",
    ]


def test_event_details_stays_within_join_and_shuffle_limits(
    spark, small_fleet, without_broadcasts
):
    plan = get_physical_plan(QUERIES["event_details"](spark, small_fleet))
    # Five detail joins plus the host join. The two profile joins shuffle only the events, and the inventory is aggregated.
    assert (
        plan.count("Exchange hashpartitioning") <= 12
        and plan.count("SortMergeJoin") <= 6
    )


def get_shuffled_columns(df):
    """Return the set of column names for each shuffle in the DataFrame's final plan."""
    return [
        set(node.schema().fieldNames())
        for node in get_executed_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def test_event_shuffles_exclude_file_detail_columns(
    spark, rough_fleet, without_broadcasts
):
    details_df = QUERIES["event_details"](spark, rough_fleet)
    event_shuffles = [
        columns for columns in get_shuffled_columns(details_df) if "event_id" in columns
    ]
    # Events are shuffled three times: by host, by origin and by file.
    assert len(event_shuffles) == 3 and not any(
        {"path", "name", "file_hash"} & columns for columns in event_shuffles
    )
    assert_matches_expected_sql(details_df, rough_fleet, "event_details")


def test_reports_share_one_bucketed_profile_table_without_shuffling_it(spark, fleet):
    names = ("approval_events", "unapproved_files", "block_analysis")
    snapshot = Snapshot(spark, fleet)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "4k"}):
        report_dfs = run_in_parallel(
            spark, lambda name: QUERIES[name](spark, snapshot), names
        )
        plans = [get_physical_plan(report_df) for report_df in report_dfs]
        run_in_parallel(
            spark,
            lambda pair: assert_matches_expected_sql(pair[0], fleet, pair[1]),
            zip(report_dfs, names),
        )
    input_dirs = {
        file.rsplit("/", 1)[0]
        for report_df in report_dfs
        for file in report_df.inputFiles()
    }
    assert (
        sum(bool(re.search(r"/fleetlens_\w+$", input_dir)) for input_dir in input_dirs)
        == 1
    )
    assert not any(
        "antibodies.parquet" in file
        for report_df in report_dfs
        for file in report_df.inputFiles()
    )
    for plan in plans:
        # Only filters, projections and a sort may appear between each bucketed table scan and its join.
        assert "Bucketed: true" in plan
        assert not re.search(
            r"Exchange hash.*\n(\W*(Project|Filter) .*\n)*\W*FileScan .*default\.fleetlens_",
            plan,
        )


def test_block_analysis_uses_at_most_five_joins(spark, small_fleet, without_broadcasts):
    plan = get_physical_plan(QUERIES["block_analysis"](spark, small_fleet))
    assert plan.count("Exchange") <= 11 and plan.count("SortMergeJoin") <= 5


def test_small_event_set_avoids_rescanning_file_catalog(spark, fleet):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        report_df = QUERIES["error_context"](spark, fleet)
        assert not any(
            re.search(r"antibodies\.parquet|/fleetlens_", file)
            for file in report_df.inputFiles()
        )
        assert_matches_expected_sql(report_df, fleet, "error_context")


def test_inventory_is_prefiltered_before_shuffle_without_auto_broadcast(
    spark, fleet, without_broadcasts
):
    nodes = get_executed_nodes(QUERIES["approval_events"](spark, fleet))
    (prefilter_join,) = (
        node
        for node in nodes
        if node.nodeName() == "BroadcastHashJoin" and "_word" in str(node.condition())
    )
    join_keys = "host_id, antibody_id, pathname_id, filename_id"
    approval_events_sql = f"FROM agent_events SEMI JOIN ({expected_sql('approval_events')}) USING (event_id)"
    ((matching_count,),) = fetch_sql_rows(
        fleet,
        f"SELECT count(*) FROM antibody_instances SEMI JOIN ({approval_events_sql}) USING ({join_keys})",
    )
    assert "Exchange" not in str(prefilter_join.left())
    assert (
        matching_count
        <= prefilter_join.metrics().apply("numOutputRows").value()
        < matching_count + 150
    )


@pytest.mark.parametrize("name", ["best_rule_match", "unapproved_files"])
def test_rule_matches_are_grouped_by_event_id_only(spark, small_fleet, name):
    plan = get_physical_plan(QUERIES[name](spark, small_fleet))
    grouping_keys = re.findall(r"keys=\[(.*?)\], functions=\[(?:partial_)?min\(", plan)
    assert grouping_keys and all(
        re.fullmatch(r"event_id#\d+L", keys) for keys in grouping_keys
    )


def test_unapproved_files_shuffles_event_params_once(
    spark, rough_fleet, without_broadcasts
):
    report_df = QUERIES["unapproved_files"](spark, rough_fleet)
    assert sum("param1" in columns for columns in get_shuffled_columns(report_df)) == 1
    assert_matches_expected_sql(report_df, rough_fleet, "unapproved_files")


def test_delivery_lag_scans_events_once_and_is_unchanged_by_chunking_hosts(
    spark, rough_fleet
):
    lags_df = QUERIES["host_delivery_lag"](spark, rough_fleet, piece_rows=50)
    assert not any("agent_events" in file for file in lags_df.inputFiles())
    assert_matches_expected_sql(lags_df, rough_fleet, "host_delivery_lag")
