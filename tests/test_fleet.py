"""Tests for host status, inventory and load, using hand-computed expected results."""

from decimal import Decimal

from fleetlens.plans.approvals import inventory_counts
from fleetlens.plans.hosts import host_status
from fleetlens.plans.load import (
    ALL_AGENTS_LABEL,
    ENABLED_AGENTS_LABEL,
    agent_sync_percent,
    daily_throughput,
    host_load_averages,
)
from tests.support import ago, collect_as_dict, events, collect_sorted


def make_host_rows(*queue_and_cache_sizes, **common_fields):
    return [
        {
            "host_id": host_id,
            "deleted": 0,
            "ab_queue_size": queue_size,
            "ab_cache_size": cache_size,
            **common_fields,
        }
        for host_id, (queue_size, cache_size) in enumerate(queue_and_cache_sizes)
    ]


def test_host_sync_percent(spark, snapshot_of):
    source = snapshot_of(
        hostmain=make_host_rows((1, 3), (0, 5), (6, 5), (0, 0), (-1, None), (1, None))
    )
    percents = collect_sorted(host_status(spark, source), "host_id", "sync_percent")
    assert [percent for _, percent in percents] == [67, 100, 0, 0, 100, None]


def test_fleet_sync_percent_differs_from_per_host_formula(spark, snapshot_of):
    source = snapshot_of(
        hostmain=make_host_rows(
            (1, 3), (1, -1), (None, 3), last_poll_date=ago(days=1), defcon_code=80
        )
    )
    assert collect_as_dict(
        agent_sync_percent(spark, source), "cohort", "sync_percent"
    ) == {ALL_AGENTS_LABEL: 75, ENABLED_AGENTS_LABEL: None}


def test_average_load_is_truncated(spark, snapshot_of):
    rows = [
        {"host_id": load, "total_events_diff": load, "perf_last_poll": ago(hours=1)}
        for load in (1, 2)
    ]
    assert collect_sorted(host_load_averages(spark, snapshot_of(hostmain=rows))) == [
        (0, 2, None, 1)
    ]


def test_throughput_includes_only_days_with_file_processing(spark, snapshot_of):
    source = snapshot_of(
        task_executions=[
            {
                "task_name": "processfileinstances2",
                "execution_time": ago(days=21),
                "duration_ms": 3_618_000,
            },
            {"task_name": "Other", "execution_time": ago(days=2), "duration_ms": 1},
        ],
        agent_events=events({"date_created": ago(days=2)}),
    )
    throughput = collect_sorted(
        daily_throughput(spark, source),
        "day",
        "fo_processed",
        "fo_hours",
        "event_total",
    )
    assert throughput == [(ago(days=21).date(), 0, Decimal("1.01"), None)]


def test_inventory_categories_are_neither_exclusive_nor_exhaustive(spark, snapshot_of):
    source = snapshot_of(
        antibodies=[
            {"antibody_id": 1, "simple_state": "approved "},
            {"antibody_id": 2, "simple_state": "Banned"},
        ],
        antibody_instances=[
            {"host_id": 1, "antibody_id": 1, "local_state": 2},
            {"host_id": 2, "antibody_id": 9, "local_state": 1},
            {"host_id": None, "antibody_id": 2, "local_state": 4},
        ],
    )
    columns = ("host_id", "total_files", "global_approval", "local_rule", "unapproved")
    assert collect_sorted(inventory_counts(spark, source), *columns) == [
        (None, 1, 0, 1, 0),
        (1, 1, 1, 0, 1),
        (2, 1, 0, 0, 0),
    ]
