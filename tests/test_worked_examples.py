"""Test each query's boundary, tie and null handling against small, hand-computed examples."""

from datetime import date

import pytest

from fleetlens.queries import QUERIES
from tests.support import (
    BLOCK,
    NEW_FILE,
    PROMPT_ALLOWED,
    RULE_APPROVED,
    ago,
    events,
    lookups,
    collect_sorted,
    make_standard_lookups,
)

DAY_SECONDS = 86_400


@pytest.fixture
def result(spark, snapshot_of):
    """Return a function that runs a named query on the given tables and collects the sorted rows."""
    return lambda name, **tables: collect_sorted(
        QUERIES[name](spark, snapshot_of(**tables))
    )


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_unapproved_event_counts(result):
    included = [
        {"event_time": ago(days=28)},
        {"event_time": ago(days=-5), "param1": "discoveredby[MSICallback] x"},
        {"antibody_id": 2},
        {"host_id": None},
    ]
    excluded = [
        {"event_time": ago(days=28, seconds=1)},
        {"antibody_id": 2, "host_id": 2},
        {"antibody_id": 3},
        {"antibody_id": 4},
        {"pathname_id": 2},
        {"pathname_id": None},
        {"param1": "DiscoveredBy[Kernel:Exec]"},
        {"param1": None},
        {"subtype": BLOCK},
    ]
    defaults = {
        "subtype": NEW_FILE,
        "event_time": ago(days=1),
        "param1": "DiscoveredBy[Kernel:Write]",
    }
    assert result(
        "unapproved_event_counts",
        agent_events=events(
            *included, *excluded, **defaults, host_id=1, antibody_id=1, pathname_id=1
        ),
        antibodies=table(
            "antibody_id first_execution_date state_source publisher_id",
            (1, ago(days=9), None, 7),
            (2, None, None, None),
            (3, ago(days=9), "REPUTATION ", None),
            (4, ago(days=9), None, 1),
        ),
        antibody_instances=table(
            "host_id antibody_id local_flags", (1, 2, 16384), (1, 2, 16385), (2, 2, 1)
        ),
        publishers=table("publisher_id simple_state", (1, "approved")),
        pathnames=table("pathname_id pathname", (1, r"c:\a"), (2, r"\\server\a")),
    ) == [(None, 1), (1, 3)]


@pytest.fixture
def dictionary_tables():
    """Return tables whose paths cover each retention case.

    Path 1 is referenced by several tables, 2 and 3 only by expired rows, 4 by a row at the
    retention cutoff and 5 by a row with a null date. Paths 6 and 7 are unreferenced.
    """
    return {
        "server_lookups": make_standard_lookups(
            PurgeEventLogPeriod=10 * DAY_SECONDS, PurgeFileInstancePeriod=-1
        ),
        "pathnames": table(
            "pathname_id pathname_ci",
            *((path_id, "same") for path_id in range(1, 7)),
            (7, None),
        ),
        "filenames": table("filename_id filename_ci", (1, "idle.exe"), (6, "used.exe")),
        "agent_events": table(
            "event_id date_created pathname_id process_pathname_id",
            (1, ago(days=12), 2, 2),
            (2, ago(days=12), 1, 99),
            (3, ago(days=10), None, 4),
            (4, None, 5, None),
        ),
        "antibodies": table("antibody_id pathname_id filename_id", (1, 1, 6)),
        "holder_rows": table(
            "source_table row_date pathname_id other_pathname_id",
            ("antibody_instances_deleted", ago(days=11), 2, 3),
            ("uploaded_files", ago(days=99), 1, None),
            ("file_rules", None, None, None),
        ),
    }


def test_orphan_entries(result, dictionary_tables):
    assert result("orphan_entries", **dictionary_tables) == [
        ("filenames", 1, "idle.exe"),
        ("pathnames", 6, "same"),
        ("pathnames", 7, None),
    ]


def test_dictionary_holders(result, dictionary_tables):
    assert result("dictionary_holders", **dictionary_tables) == [
        ("filenames", "antibodies", 1, 1, 1),
        ("pathnames", "agent_events", 6, 4, 2),
        ("pathnames", "antibodies", 1, 1, 0),
        ("pathnames", "holder_rows.antibody_instances_deleted", 2, 2, 1),
        ("pathnames", "holder_rows.uploaded_files", 1, 1, 0),
    ]


def test_orphans_after_purge(result, dictionary_tables):
    assert result("orphans_after_purge", **dictionary_tables) == [
        ("pathnames", 2, 3, ago(days=11)),
        ("pathnames", 3, 1, ago(days=11)),
    ]


def test_enforcement_events(result):
    labels = {
        1: "WRITE PROMPT (blocked)",
        2: "Execution prompt",
        3: "Process termination",
        4: "Seen (banned file)",
    }
    rows = [
        (1, 1, 1),
        (2, 2, 1),
        (3, None, 2),
        (4, 1, None),
        (PROMPT_ALLOWED, 3, 1),
        (5, 1, 1),
        (None, 1, 1),
    ]
    assert result(
        "enforcement_events",
        server_lookups=make_standard_lookups()
        + lookups("event_subtype", labels | {5: "Seen (banned)"}),
        agent_events=events(
            *table("subtype host_id process_filename_id", *rows), process_pathname_id=1
        ),
        hostmain=table("host_id platform_code", (1, 1), (2, 4)),
        pathnames=table("pathname_id pathname_ci", (1, "b\tin")),
        filenames=table("filename_id filename_ci", (1, "sh"), (2, "  ")),
    ) == [
        (1, labels[1], "Blocked (prompt)", "Write", "b\tin\\sh"),
        (2, labels[2], "Prompted", "Execution", "b\tin/sh"),
        (3, labels[3], "Blocked", "Termination", ""),
        (4, labels[4], "Blocked", "Execution", ""),
        (5, "Execution prompt (user chose Allow)", "Allowed", "Execution", "b\tin\\sh"),
    ]


def test_file_profiles(result):
    assert result(
        "file_profiles",
        antibodies=table(
            "antibody_id publisher_id flags gen_flags trust_value product_name",
            (1, 1, 4, 4, 0, "Tool"),
            (2, 0, 1, 524288, None, "App\t"),
            (3, 9, None, 4, 10, None),
        ),
        publishers=table(
            "publisher_id publisher_name simple_state trust_level",
            (1, "Acme", "BANNED", "Low"),
        ),
    ) == [
        (
            1,
            None,
            None,
            None,
            None,
            0,
            "Installer",
            "Acme",
            "BANNED",
            "Low",
            None,
            "Tool",
            None,
            None,
        ),
        (
            2,
            None,
            None,
            None,
            None,
            -1,
            "524289",
            None,
            "",
            "",
            None,
            "App\t",
            "App\t",
            None,
        ),
        (
            3,
            None,
            None,
            None,
            None,
            10,
            None,
            None,
            "Unapproved",
            "",
            None,
            None,
            None,
            None,
        ),
    ]


def test_queue_backlog(result):
    assert result(
        "queue_backlog",
        hostmain=table(
            "host_id deleted last_poll_date ab_queue_size event_queue_size defcon_code",
            (1, 0, ago(hours=23), 10, None, 80),
            (2, 0, ago(days=-1), -3, None, None),
            (3, 0, ago(days=1), 100, 100, None),
            (4, None, ago(hours=1), 100, 100, None),
        ),
        holder_rows=table(
            "source_table",
            *[["temp_antibody_instances"]] * 2,
            ["processing_temp_antibody_instances1"],
        ),
    ) == [(7, None, 2)]


@pytest.mark.parametrize("version, latency", [("7.2.3", 9.0), ("7.20.3", None)])
def test_performance_history(result, version, latency):
    samples = [
        (ago(days=1), None),
        (ago(days=1), 2.0),
        *[(ago(days=2), 1.0)] * 19,
        (None, 0.0),
    ]
    runs = [
        (time, {"file_rate_m": rate, "sql_latency_ms": 9.0})
        for time, rate in reversed(samples)
    ]
    assert result(
        "performance_history",
        server_lookups=make_standard_lookups(DBSchemaVersion=version),
        task_executions=table(
            "execution_time performance", *runs, (ago(hours=1), None)
        ),
    ) == [
        (rank, rate, *[None] * 5, latency, time)
        for rank, (time, rate) in enumerate(samples[:21], 1)
    ]


def test_host_volume_anomalies(result):
    rows = (
        [(1, 21)] * 10
        + [(1, 1)] * 9
        + [(1, 22)] * 10
        + [(1, 0)] * 10
        + [(None, 5)] * 10
    )
    # Host 2 has ten days with 1 event, ten with 3 and one with 23: median 3, median absolute deviation 2.
    rows += [
        (2, days)
        for days in range(1, 22)
        for _ in range(23 if days == 1 else 1 + days % 2 * 2)
    ]
    event_rows = events(
        *(
            {"host_id": host_id, "date_created": ago(days=days)}
            for host_id, days in rows
        )
    )
    assert result("host_volume_anomalies", agent_events=event_rows) == [
        (1, date(2024, 1, 10), 10, 0, 0, 10.0),
        (2, date(2024, 1, 30), 23, 3, 2, 10.0),
    ]


def test_duplicate_hosts(result):
    assert result(
        "duplicate_hosts",
        hostmain=table(
            "host_id hostname deleted last_poll_date",
            *[
                (1, "Lab", 0, ago(days=1)),
                (2, "LAB  ", 0, ago(days=1)),
                (3, "lab", 0, None),
            ],
            *[(4, "lab", 1, ago(days=0)), (5, " lab", 0, None), (6, "láb", 0, None)],
            *[(7, " ", 0, None), (8, "", 0, None)],
        ),
        antibody_instances=[{"host_id": 1}] * 2,
    ) == [
        (1, "Lab", 3, 2, False, 2),
        (2, "LAB  ", 3, 2, True, 0),
        (3, "lab", 3, 2, False, 0),
    ]


def test_event_age_retention(result):
    received_times = [ago(days=2, seconds=1), ago(days=2), None]
    assert result(
        "event_age_retention",
        server_lookups=make_standard_lookups(PurgeEventLogPeriod=2 * DAY_SECONDS),
        agent_events=events(
            *({"date_created": time} for time in received_times),
            event_time=ago(days=99),
        ),
    ) == [
        ("daily", None, 1, None),
        ("daily", "2024/01/28", 1, None),
        ("daily", "2024/01/29", 1, None),
        ("extremes", "Max date_created", None, received_times[1]),
        ("extremes", "Min date_created", None, received_times[0]),
        ("summary", "DELETE", 1, None),
        ("summary", "KEEP", 2, None),
    ]


@pytest.mark.parametrize(
    "threshold, percent, outcome",
    [(3, 50, (1, 39, True)), (4, 50, (2, 38, False)), (3, 0, (3, 37, False))],
)
def test_event_log_extent(result, threshold, percent, outcome):
    assert result(
        "event_log_extent",
        server_lookups=make_standard_lookups(
            PurgeEventThreshold=threshold, PurgeEventTarget=percent
        ),
        agent_events=table("event_id", [5], [6], [20], [40]),
    ) == [(4, 5, 40, threshold, percent, *outcome)]


def test_policy_coverage_rollup(result):
    assert result(
        "policy_coverage_rollup",
        hostmain=table(
            "host_id deleted policy_name platform_name",
            *[
                (1, 0, "lab", "Mac"),
                (2, 0, "Lab ", "mac"),
                (3, 0, None, None),
                (4, 1, "lab", "Mac"),
                (5, 0, "x", "y"),
            ],
        ),
        antibodies=table(
            "antibody_id simple_state", (1, "approved"), (2, "Unapproved"), (3, None)
        ),
        antibody_instances=table(
            "host_id antibody_id local_state",
            *[
                (1, 1, 2),
                (1, 1, 2),
                (1, 2, 4),
                (1, 3, 4),
                (2, 2, 2),
                (3, 1, None),
                (4, 1, 1),
            ],
        ),
    ) == [
        ("fleet", None, None, 3, 6, 3, 4, 4 / 6, 0.75, 0.0),
        ("platform", None, None, 1, 1, 1, 1, 1.0, 1.0, 1.0),
        ("platform", "Lab ", "Mac", 2, 5, 2, 3, 0.6, 0.375, 0.0),
        ("policy", None, None, 1, 1, 1, 1, 1.0, 1.0, 1.0),
        ("policy", "Lab ", None, 2, 5, 2, 3, 0.6, 0.375, 0.0),
    ]


def test_publisher_approval_impact(result):
    blocks = table(
        "antibody_id event_time", (3, ago(days=14)), (1, ago(days=0)), (2, ago(days=1))
    )
    assert result(
        "publisher_approval_impact",
        publishers=table(
            "publisher_id publisher_name simple_state",
            *[
                (1, "A", None),
                (2, "A", "Banned"),
                (3, "B", "APPROVED"),
                (4, "C", None),
                (5, "D", None),
            ],
        ),
        antibodies=table(
            "antibody_id publisher_id simple_state threat",
            *[(1, 1, None, 1), (2, 1, "banned", 1), (3, 2, "Unapproved", 0)],
        ),
        antibody_instances=table(
            "host_id antibody_id local_state",
            (1, 1, 2),
            (1, 1, 2),
            (None, 1, 2),
            (2, 1, 4),
            (3, 1, None),
        ),
        agent_events=events(*blocks, subtype=BLOCK),
    ) == [
        (1, "A", 1, 1, 3, 1, 0, 2),
        (2, "A", 1, 0, 0, 0, 1, 1),
        (4, "C", 0, 0, 0, 0, 0, 3),
        (5, "D", 0, 0, 0, 0, 0, 4),
    ]


def test_top_blocked_files(result):
    blocks = [
        (1, 9, "Ann"),
        (2, 9, "ANN "),
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 5, None),
        (1, 4, None),
        (1, 3, None),
    ]
    rows = table("host_id antibody_id username", *blocks, (None, 3, None), (1, 0, None))
    out_of_period_event = {"host_id": 1, "antibody_id": 4, "event_time": ago(days=0)}
    assert result(
        "top_blocked_files",
        agent_events=events(
            *rows, out_of_period_event, subtype=BLOCK, event_time=ago(days=14)
        ),
        hostmain=table("host_id policy_name", (1, "Lab"), (2, "LAB ")),
        antibodies=table("antibody_id file_hash", (9, "ab")),
    ) == [
        (None, 1, 3, None, 0, 1, 0, ago(days=14)),
        ("lab", 1, 9, "ab", 2, 2, 1, ago(days=14)),
        ("lab", 2, 5, None, 1, 3, 2, ago(days=14)),
        ("lab", 3, 3, None, 1, 1, 0, ago(days=14)),
        ("lab", 4, 4, None, 1, 1, 0, ago(days=14)),
    ]


@pytest.fixture
def rule_tables():
    """Return tables with two master rules that share a name.

    Rule 1 has child rules 2 and 3. Rule 4 has no qualifying events in the reporting period.
    """
    return {
        "custom_rules": table(
            "rule_id master_rule_id rule_name rule_type deleted enabled",
            *[
                (1, None, "Tools", 17, 0, 1),
                (2, 1, "child", 17, 0, 1),
                (3, 1, None, 17, 1, 1),
            ],
            (4, -1, "Tools", 17, 0, 0),
        ),
        "antibodies": table(
            "antibody_id threat simple_state",
            (1, 2, None),
            (2, 0, "BANNED"),
            (3, 0, None),
        ),
        "agent_events": events(
            *table(
                "rule_id rule_type host_id antibody_id event_time",
                (1, None, 1, 1, ago(days=1)),
                (2, None, 1, 2, ago(hours=1)),
                (3, None, 2, 3, ago(days=-2)),
                (3, None, None, 0, ago(days=-2)),
                (4, None, 1, 1, ago(days=28)),
                (4, 5, 1, 1, ago(days=1)),
            ),
            subtype=RULE_APPROVED,
        ),
    }


def test_rule_usage(result, rule_tables):
    assert result("rule_usage", **rule_tables) == [
        (1, "Tools", 1, 4, 2, 3, 2, ago(days=-2)),
        (4, "Tools", 0, 0, 0, 0, 0, None),
    ]


def test_rule_approvals_daily(result, rule_tables):
    assert result("rule_approvals_daily", **rule_tables) == [
        ("File Approved (custom rule)", None, 1, date(2024, 1, 30)),
        ("File Approved (custom rule)", "Tools", 2, date(2024, 1, 30)),
        ("File Approved (custom rule)", "Tools", 2, date(2024, 2, 2)),
    ]


def test_rule_risk_audit_counts_distinct_hosts_across_master_and_child_rules(
    result, rule_tables
):
    assert result("rule_risk_audit", **rule_tables) == [
        (1, "Tools", 3, 2, 1, ago(hours=1))
    ]


def test_rule_suggestions(result):
    folders = [
        r"C:\Users\Ann\v1.2.3\x64",
        r"c:\users\bob\2024\x64",
        r"\\server\share",
        r"c:\rare",
    ]
    writes = [(0, 1, 1, 1), (1, 2, 2, 2), (1, 3, 1, 0), (1, None, 1, 1)]
    remote_or_rare_writes = [
        (2, 1, 1, 1),
        (2, 2, 1, 1),
        (2, 3, 1, 1),
        (3, 1, 1, 1),
        (3, 2, 1, 1),
        (3, None, 1, 1),
    ]
    rows = table(
        "pathname_id host_id process_filename_id antibody_id",
        *writes,
        *remote_or_rare_writes,
    )
    assert result(
        "rule_suggestions",
        agent_events=events(
            *rows,
            rows[0] | {"event_time": ago(days=0)},
            subtype=NEW_FILE,
            event_time=ago(days=28),
        ),
        pathnames=table("pathname_id pathname_ci", *enumerate(folders)),
        filenames=table("filename_id filename_ci", (1, "Setup.exe"), (2, "SETUP.EXE ")),
        antibodies=table("antibody_id threat", (1, 1)),
    ) == [("setup.exe", r"c:\users\*\*\x64", 3, 4, 2, 1)]


def test_directory_rollup(result):
    assert result(
        "directory_rollup",
        pathnames=table(
            "pathname_id pathname_ci",
            (1, r"C:\A/b"),
            (2, r"c:\a"),
            (3, r"\\srv"),
            (4, "/"),
        ),
        antibody_instances=table(
            "pathname_id host_id local_state",
            *[
                (1, 1, 2),
                (1, 1, 2),
                (2, None, 2),
                (2, 2, 4),
                (3, 1, None),
                (4, 1, 2),
                (9, 1, 2),
            ],
        ),
    ) == [
        (r"\\srv", 1, 1, 0, 0),
        ("c:", 1, 4, 3, 1),
        (r"c:\a", 2, 4, 3, 1),
        (r"c:\a/b", 3, 2, 2, 1),
    ]


def test_approx_noisy_processes(result):
    filename_ids = [1] * 197 + [2, 3, 4, 5, None]
    assert result(
        "approx_noisy_processes",
        agent_events=events(
            *({"process_filename_id": filename_id} for filename_id in filename_ids),
            subtype=NEW_FILE,
        ),
        filenames=table(
            "filename_id filename_ci",
            (1, "big"),
            (2, "Edge"),
            (3, "EDGE "),
            (4, "rare"),
            (5, " "),
        ),
    ) == [("big", 197, 200), ("edge", 2, 200)]


def test_initialization_dates(result):
    assert result(
        "initialization_dates",
        antibody_instance_groups=table(
            "antibody_instance_group_id host_id antibody_id group_type date_created",
            (1, 1, 0, 0, ago(days=5)),
            (2, 1, 0, None, ago(days=6)),
            (3, 1, 0, 1, ago(days=7)),
            (4, 1, 8, 0, ago(days=8)),
            (5, 2, 0, 0, None),
            (6, 3, None, 0, ago(days=9)),
        ),
    ) == [(1, ago(days=6)), (2, None)]
