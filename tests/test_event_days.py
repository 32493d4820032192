"""Tests that partitioning events by day preserves query results and lets period filters prune partitions."""

import pyarrow.parquet as pq
import pytest

from fleetlens.jobs.nightly_prune import nightly_prune_run
from fleetlens.period import Period
from fleetlens.plans.load import daily_throughput
from fleetlens.plans.unapproved import unapproved_candidates
from fleetlens.queries import QUERIES
from fleetlens.sources.snapshot import CatalogSnapshot, Snapshot
from tests.support import (
    AS_OF,
    ago,
    assert_matches_expected_sql,
    events,
    collect_sorted,
    count_scanned_rows,
    get_table_scans,
)

EVENTS_TABLE = "agent_events"
WEEK = Period.ending(AS_OF, 7)
THREE_WEEKS = Period(ago(days=21))


@pytest.fixture(scope="module")
def pruned(spark, fleet, tmp_path_factory):
    """Return the snapshot path after the nightly prune, which retains about two weeks of these events."""
    folder = tmp_path_factory.mktemp("days") / "pruned"
    nightly_prune_run(spark, fleet, folder)
    return folder


def test_week_filter_scans_only_matching_partitions(spark, pruned):
    snapshot = Snapshot(spark, pruned)
    week_count = snapshot.events().filter(WEEK.contains("event_time")).count()
    assert (
        count_scanned_rows(snapshot.events(WEEK), EVENTS_TABLE)
        == week_count
        < 0.6 * snapshot.events().count()
    )
    assert (
        0
        < count_scanned_rows(unapproved_candidates(spark, snapshot), EVENTS_TABLE)
        <= week_count
    )


def test_throughput_prunes_old_partitions_but_counts_late_arriving_events(
    spark, pruned
):
    period = Period(ago(days=7))
    events_df = Snapshot(spark, pruned).events()
    received_df = events_df.filter(period.contains("date_created"))
    assert not received_df.filter(~Period(ago(days=9)).contains("event_time")).isEmpty()
    throughput_df = daily_throughput(spark, pruned, days=7)
    (scan,) = get_table_scans(throughput_df, EVENTS_TABLE)
    scanned_files, scanned_rows = (
        scan.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")
    )
    # An on-time event (arrival=prompt) may have occurred on the day before the period starts.
    candidates_df = (
        Snapshot(spark, pruned)
        .stored(EVENTS_TABLE)
        .filter(f"arrival = 'irregular' OR event_day >= '{ago(days=8):%F}'")
    )
    assert (
        received_df.count()
        <= scanned_rows
        < candidates_df.count()
        < 0.65 * events_df.count()
    )
    assert scanned_files == 8 + len(
        list(pruned.glob(f"{EVENTS_TABLE}.parquet/*/arrival=irregular/*.parquet"))
    )
    daily_counts_df = (
        received_df.selectExpr("date(date_created) AS day").groupBy("day").count()
    )
    assert set(collect_sorted(throughput_df, "day", "event_total")) <= set(
        collect_sorted(daily_counts_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_throughput",
        "host_volume_anomalies",
        "undelivered_events_timeline",
        "block_analysis",
    ],
)
def test_reports_match_expected_sql_on_partitioned_events(spark, pruned, name):
    assert assert_matches_expected_sql(QUERIES[name](spark, pruned), pruned, name) > 0


def test_partition_files_are_sorted_by_received_day_and_subtype(pruned):
    for file in pruned.glob(f"{EVENTS_TABLE}.parquet/*/*/*.parquet"):
        rows = [
            tuple(row.values())
            for row in pq.ParquetFile(file)
            .read(["received_day", "subtype"])
            .to_pylist()
        ]
        assert [row for row in rows if None not in row] == sorted(
            row for row in rows if None not in row
        )


def test_partition_pruning_applies_to_catalog_tables(spark, pruned):
    spark.read.parquet(str(pruned / f"{EVENTS_TABLE}.parquet")).createOrReplaceTempView(
        f"days_{EVENTS_TABLE}"
    )
    week_df = CatalogSnapshot(spark, "days_", AS_OF).events(WEEK)
    assert count_scanned_rows(week_df, EVENTS_TABLE) == week_df.count()
