"""Test the output and idempotency of the maintenance jobs."""

import shutil

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs.daily_counts import DailyCounts
from fleetlens.jobs.maintenance import (
    empty_group_marking,
    file_prevalence_refresh,
    inventory_queue_merge,
    apply_queued_changes,
    pruned_event_store,
)
from fleetlens.plans.details import INSTANCE_KEY
from fleetlens.plans.retention import EVENT_DEPENDENT_TABLES
from fleetlens.sources.snapshot import Snapshot
from tests.support import ago, assert_matches_sql, collect_sorted


def test_union_of_kept_and_archived_rows_equals_input(spark, rough_fleet, tmp_path):
    summary = collect_sorted(pruned_event_store(spark, rough_fleet, tmp_path))
    assert collect_sorted(pruned_event_store(spark, rough_fleet, tmp_path)) == summary
    original = Snapshot(spark, rough_fleet)
    stored = Snapshot(spark, tmp_path)
    assert collect_sorted(stored.events()) == collect_sorted(original.events())
    assert collect_sorted(stored.table("holder_rows")) == collect_sorted(
        original.side_table(*EVENT_DEPENDENT_TABLES)
    )
    assert (
        tmp_path
        / "agent_events.parquet"
        / "destination=kept"
        / "received_day=2024-01-17"
    ).is_dir()
    assert (
        tmp_path
        / "agent_events.parquet"
        / "destination=archived"
        / "received_day=2024-01-16"
    ).is_dir()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (empty_group_marking, "antibody_instance_groups"),
        (file_prevalence_refresh, "antibodies"),
    ],
)
def test_update_preserves_other_columns_and_is_idempotent(
    spark, rough_fleet, tmp_path, job, table
):
    first_output = tmp_path / "first"
    second_output = tmp_path / "second"
    job(spark, rough_fleet, first_output)
    for name in ("antibody_instances", "hostmain"):
        shutil.copyfile(
            rough_fleet / f"{name}.parquet", first_output / f"{name}.parquet"
        )
    job(spark, Snapshot(spark, first_output, as_of=ago(days=-5)), second_output)

    original_df, first_run_df, second_run_df = (
        Snapshot(spark, folder).table(table)
        for folder in (rough_fleet, first_output, second_output)
    )
    updated_columns = ("date_zero_file_count", "usage_counter")
    assert collect_sorted(original_df.drop(*updated_columns)) == collect_sorted(
        first_run_df.drop(*updated_columns)
    )
    assert (
        collect_sorted(original_df)
        != collect_sorted(first_run_df)
        == collect_sorted(second_run_df)
    )


def test_queue_merge_applies_latest_change_per_instance_key(
    spark, snapshot_of, tmp_path
):
    base_row = {"host_id": 1, "antibody_id": 1, "filename_id": 1}

    def make_change(pathname_id, hours_ago, moved_from=None):
        old_location = {"other_pathname_id": moved_from, "other_filename_id": 1}
        queue_fields = {
            "source_table": "temp_antibody_instances",
            "row_date": hours_ago and ago(hours=hours_ago),
        }
        return base_row | {"pathname_id": pathname_id} | old_location | queue_fields

    source = snapshot_of(
        antibody_instances=[
            base_row | {"pathname_id": pathname_id, "date_created": ago(days=9)}
            for pathname_id in (1, 1, 2, 3, None)
        ],
        holder_rows=[
            make_change(4, 5, moved_from=2),
            make_change(5, 4, moved_from=3),
            make_change(3, 4),
            make_change(6, None, moved_from=1),
        ],
    )
    merged_df = inventory_queue_merge(spark, source, tmp_path / "out")
    assert collect_sorted(merged_df, "pathname_id", "status", "date_created") == [
        (1, "kept", ago(days=9)),
        (3, "updated", ago(days=9)),
        (4, "inserted", ago(hours=5)),
        (5, "inserted", ago(hours=4)),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet"))
    assert collect_sorted(quarantine_df, "pathname_id", "reason") == [
        (None, "no_place"),
        (6, "no_date"),
    ]
    reapplied_df = apply_queued_changes(
        merged_df,
        Snapshot(spark, source).table("holder_rows").filter("row_date IS NOT NULL"),
    )
    assert collect_sorted(
        reapplied_df, *INSTANCE_KEY, "date_created"
    ) == collect_sorted(merged_df, *INSTANCE_KEY, "date_created")


def test_counts_events_exactly_once_across_out_of_order_failed_and_duplicate_loads(
    spark, rough_fleet, tmp_path
):
    events_df = Snapshot(spark, rough_fleet).events()
    counts = DailyCounts(spark, tmp_path)
    loads = {
        load_id: events_df.filter(f"event_id % 3 = {load_id}") for load_id in range(3)
    }
    assert counts.merge(2, loads[2])
    with pytest.raises(Exception, match="interrupted"):
        counts.merge(0, loads[0].filter(F.raise_error(F.lit("interrupted")).isNull()))
    assert [counts.merge(load_id, loads[load_id]) for load_id in (0, 2, 1, 0)] == [
        True,
        False,
        True,
        False,
    ]
    assert counts.applied_loads() == [2, 0, 1]
    assert_matches_sql(
        counts.read(),
        rough_fleet,
        "SELECT event_time::DATE AS day, host_id, subtype, count(*) AS event_count, max(date_created) AS last_received,"
        " min(event_id % 3) AS first_load, max(event_id % 3) AS last_load FROM agent_events GROUP BY ALL",
    )
