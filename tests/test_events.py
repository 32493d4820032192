"""Tests for event enrichment and classification, using hand-computed expected results."""

from fleetlens.plans.agent_errors import error_context, error_recovery_times
from fleetlens.plans.approvals import approval_events
from fleetlens.plans.delivery import host_delivery_lag, undelivered_events_timeline
from fleetlens.plans.details import event_details
from fleetlens.plans.enforcement import (
    block_analysis,
    block_causes,
    block_to_approval_delay,
)
from tests.support import (
    BLOCK,
    CHECK_DONE,
    ERROR,
    PROMPT_ALLOWED,
    RESTART,
    RULE_APPROVED,
    ago,
    collect_as_dict,
    events,
    collect_sorted,
)

DEFAULT_EVENT_IDS = {"host_id": 1, "antibody_id": 1, "pathname_id": 1, "filename_id": 1}


def test_event_details_returns_one_row_per_matching_instance(spark, snapshot_of):
    states = [(None, None), (0, 0), (1, 2), (16385, 77), (16385, 77)]
    source = snapshot_of(
        agent_events=events(
            DEFAULT_EVENT_IDS, DEFAULT_EVENT_IDS | {"filename_id": None}
        ),
        antibody_instances=[
            DEFAULT_EVENT_IDS | {"local_flags": flags, "local_state": state}
            for flags, state in states
        ]
        + [DEFAULT_EVENT_IDS | {"filename_id": None, "local_flags": 1}],
    )
    assert collect_sorted(
        event_details(spark, source), "event_id", "executed", "local_state"
    ) == [
        (1, "", "Deleted"),
        (1, "", "Deleted"),
        (1, "No", "Not approved"),
        (1, "Yes", "77"),
        (1, "Yes", "77"),
        (2, "", "Deleted"),
    ]


def test_root_columns_come_from_same_file(spark, snapshot_of):
    source = snapshot_of(
        antibodies=[
            {
                "antibody_id": 1,
                "file_hash": "root",
                "company": "Installer Inc",
                "trust_value": 9,
            },
            {"antibody_id": 2, "file_hash": "process", "publisher_id": 0},
            {"antibody_id": 3, "file_hash": " ", "company": "Unhashed Ltd"},
        ],
        agent_events=events(
            {"process_antibody_id": 2},
            {"process_antibody_id": 3},
            {"root_antibody_id": 9},
            root_antibody_id=1,
        ),
    )
    columns = (
        "event_id",
        "root_hash",
        "root_company",
        "root_trust",
        "root_publisher_state",
    )
    assert collect_sorted(event_details(spark, source), *columns) == [
        (1, "process", None, -1, ""),
        (2, "root", "Installer Inc", 9, "Unapproved"),
        (3, None, None, -1, "Unapproved"),
    ]


def test_classifies_all_block_causes(spark, snapshot_of):
    cases = [
        ({"pathname_id": 1, "process_pathname_id": 2}, "Logon Script"),
        ({"pathname_id": 2, "process_pathname_id": 2}, "Remote Application"),
        ({"pathname_id": 2, "antibody_id": 1}, "Remote Execution"),
        ({"pathname_id": 3, "process_pathname_id": 2}, "Remote Writing Local"),
        ({"process_pathname_id": 2}, "Unapproved"),
        ({"antibody_id": 1}, "Approved: Reputation"),
        ({"antibody_id": 2}, "Approved Publisher: Signer"),
        ({"root_antibody_id": 2}, "Unapproved"),
        (
            {"root_antibody_id": 2, "process_antibody_id": 3},
            "Approved Publisher: Signer",
        ),
        ({"antibody_id": 4, "root_antibody_id": 3}, None),
    ]
    source = snapshot_of(
        agent_events=events(*(event for event, _ in cases), subtype=BLOCK),
        pathnames=[
            {"pathname_id": pathname_id, "pathname_ci": path}
            for pathname_id, path in enumerate([r"\\dc\NETLOGON", r"\\srv", "c:"], 1)
        ],
        publishers=[
            {"publisher_id": 1, "simple_state": "APPROVED", "publisher_name": "Signer"},
            {"publisher_id": 2, "simple_state": "Approved"},
        ],
        antibodies=[
            {
                "antibody_id": 1,
                "publisher_id": 1,
                "state_source": "Reputation",
                "simple_state": "Banned",
            },
            {"antibody_id": 2, "publisher_id": 1, "state_source": " "},
            {"antibody_id": 3, "publisher_id": 1, "flags": 0, "gen_flags": 4},
            {"antibody_id": 4, "publisher_id": 2},
        ],
    )
    assert [cause for _, cause in collect_sorted(block_causes(spark, source))] == [
        cause for _, cause in cases
    ]


def test_block_analysis_aggregates_blocks_and_optionally_includes_allowed_events(
    spark, snapshot_of
):
    rows = [
        {"username": "ann"},
        {"username": "Ann "},
        {"subtype": PROMPT_ALLOWED},
        {"event_time": ago(days=0)},
    ]
    source = snapshot_of(
        agent_events=events(*rows, subtype=BLOCK, event_time=ago(days=14))
    )
    assert collect_sorted(
        block_analysis(spark, source), "user_name", "event_count"
    ) == [("Ann ", 2)]
    with_allowed_df = block_analysis(spark, source, include_allowed=True)
    assert collect_as_dict(with_allowed_df, "block_outcome", "event_count") == {
        "Blocked": 2,
        "Allowed": 1,
    }


def test_approvals_show_master_rule_name_but_filter_on_own_rule(spark, snapshot_of):
    excluded_rule_name = "Approve writes from trusted processes"
    source = snapshot_of(
        custom_rules=[
            {"rule_id": 1, "rule_name": excluded_rule_name},
            {"rule_id": 2, "master_rule_id": 1, "rule_name": "child"},
        ],
        agent_events=events(
            {"rule_id": 1},
            {"rule_id": 2},
            {"rule_id": 1, "rule_type": 5},
            {"event_time": ago(days=14)},
            subtype=RULE_APPROVED,
            event_time=ago(days=-3),
        ),
    )
    assert collect_as_dict(approval_events(spark, source), "event_id", "rule_name") == {
        2: excluded_rule_name,
        3: None,
    }


def test_error_context_window_excludes_one_day_boundary(spark, snapshot_of):
    rows = [
        {"subtype": ERROR, "event_time": ago(days=6.5)},
        {"subtype": ERROR, "event_time": ago(days=6)},
        {"event_time": ago(days=6.25)},
        {"event_time": ago(days=7.5, microseconds=-1)},
        {"event_time": ago(days=5)},
        {"event_time": ago(days=6), "host_id": 2},
        {"subtype": ERROR, "event_time": ago(days=7), "host_id": 3},
        {"subtype": ERROR, "event_time": ago(days=1), "host_id": None},
    ]
    source = snapshot_of(agent_events=events(*rows, subtype=BLOCK, host_id=1))
    assert collect_sorted(error_context(spark, source), "event_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_recovery_window_bounds_are_exclusive(spark, snapshot_of):
    timeline = [
        *((subtype, 100) for subtype in (ERROR, ERROR, BLOCK, RESTART, CHECK_DONE)),
        *[(BLOCK, 99), (BLOCK, 99), (RESTART, 98), (BLOCK, 97), (CHECK_DONE, 97)],
        *[(ERROR, 50), (BLOCK, 27), (BLOCK, 26), (CHECK_DONE, 26)],
    ]
    rows = (
        {"subtype": subtype, "event_time": ago(hours=hours)}
        for subtype, hours in timeline
    )
    recoveries_df = error_recovery_times(
        spark, snapshot_of(agent_events=events(*rows, host_id=1))
    )
    assert collect_sorted(
        recoveries_df,
        "event_id",
        "restarted_at",
        "recovery_seconds",
        "blocks_meanwhile",
    ) == [
        (1, ago(hours=98), 10800.0, 2),
        (2, ago(hours=98), 10800.0, 2),
        (11, None, None, 1),
    ]


def test_approval_delay_ignores_approvals_before_first_block(spark, snapshot_of):
    timeline = [
        (RULE_APPROVED, 9),
        (BLOCK, 8),
        (BLOCK, 6),
        (RULE_APPROVED, 6),
        (BLOCK, 5),
        (RULE_APPROVED, 4),
    ]
    rows = (
        {"subtype": subtype, "event_time": ago(minutes=minutes)}
        for subtype, minutes in timeline
    )
    delays_df = block_to_approval_delay(
        spark, snapshot_of(agent_events=events(*rows, **DEFAULT_EVENT_IDS))
    )
    assert collect_sorted(
        delays_df, "wait_seconds", "blocks_before", "blocks_after"
    ) == [(120.0, 2, 1)]


def test_detects_out_of_order_events_across_large_id_gaps(spark, snapshot_of):
    rows = (
        {"event_id": index * 10**7, "event_time": ago(seconds=lag)}
        for index, lag in enumerate([5, -1, 4000, -1])
    )
    source = snapshot_of(
        agent_events=events(*rows, host_id=1, date_created=ago(seconds=0))
    )
    assert collect_sorted(host_delivery_lag(spark, source)) == [
        (1, 4, 2, 1, 1, 2.0, 4000.0)
    ]


def test_undelivered_interval_includes_event_time_and_excludes_receipt_time(
    spark, snapshot_of
):
    intervals = [(25, 23), (24.5, 22.5), (100_000, 503.5), (1, 2)]
    rows = (
        {"event_time": ago(hours=start), "date_created": ago(hours=end)}
        for start, end in intervals
    )
    timeline_df = undelivered_events_timeline(
        spark, snapshot_of(agent_events=events(*rows, host_id=1))
    )
    assert collect_sorted(timeline_df.filter("waiting_events > 0")) == [
        (ago(hours=504), 1, 1, ago(hours=100_000)),
        (ago(hours=25), 1, 1, ago(hours=25)),
        (ago(hours=24), 2, 1, ago(hours=25)),
        (ago(hours=23), 1, 1, ago(hours=24.5)),
    ]
