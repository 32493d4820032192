"""Tests for the prune dry runs, using hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from fleetlens.plans.dictionaries import orphan_space
from fleetlens.plans.retention import (
    deleted_instance_retention,
    dependent_event_retention,
    event_size_retention,
    file_purge_fallout,
    file_purge_funnel,
    file_purge_ledger,
    instance_group_retention,
    stale_tracked_hosts,
)
from fleetlens.plans.settings import retention_settings
from fleetlens.plans.vocabulary import UNSET_TIME
from tests.support import (
    ago,
    collect_as_dict,
    events,
    lookups,
    collect_sorted,
    make_standard_lookups,
)


def summary(profile_df):
    return collect_as_dict(
        profile_df.filter("section = 'summary'"), "label", "row_count"
    )


def test_settings_use_fallbacks_and_treat_invalid_integers_as_null(spark, snapshot_of):
    lookup_rows = make_standard_lookups(
        PurgeFileInstancePeriod=-1,
        PurgeEventLogPeriod=60,
        PurgeEventThreshold="1.5",
        PurgeAntibodiesPeriodDays=2**31,
    )
    other_locale_row = {
        "kind": "setting",
        "code": "PurgeEventTarget",
        "locale_id": 1031,
        "entry_text": "5",
    }
    settings = retention_settings(
        spark, snapshot_of(server_lookups=[*lookup_rows, other_locale_row])
    ).first()
    assert (settings.instance_seconds, settings.instance_cutoff) == (
        60,
        ago(seconds=60),
    )
    assert (settings.group_seconds, settings.group_cutoff) == (-1, ago(seconds=-1))
    assert (settings.event_threshold, settings.event_target, settings.file_cutoff) == (
        None,
        None,
        datetime.min,
    )


def test_all_dated_deleted_instances_are_purged_without_retention_period(
    spark, snapshot_of
):
    rows = [
        {"source_table": "antibody_instances_deleted", "row_date": date}
        for date in (ago(days=0), None)
    ]
    assert summary(
        deleted_instance_retention(spark, snapshot_of(holder_rows=rows))
    ) == {"DELETE": 1, "KEEP": 1}


def test_placeholder_group_is_always_retained(spark, snapshot_of):
    groups = [
        {
            "antibody_instance_group_id": group_id,
            "group_type": 1,
            "date_zero_file_count": ago(days=-1),
        }
        for group_id in (0, 1)
    ]
    profile_df = instance_group_retention(
        spark, snapshot_of(antibody_instance_groups=groups)
    )
    assert summary(profile_df) == {"DELETE": 1, "KEEP": 1}


@pytest.mark.parametrize(
    ("threshold", "percent", "expected"),
    [
        (50, 20, [("DELETE", 59, 60), ("KEEP", 41, 60)]),
        (100, 20, []),
        (0, 20, []),
        (50, 101, []),
    ],
)
def test_size_retention_uses_event_id_cutoff(
    spark, snapshot_of, threshold, percent, expected
):
    settings = make_standard_lookups(
        PurgeEventThreshold=threshold, PurgeEventTarget=percent
    )
    source = snapshot_of(agent_events=events(*[{}] * 100), server_lookups=settings)
    assert collect_sorted(event_size_retention(spark, source)) == expected


def test_dependent_records_are_retained_when_no_event_is_after_cutoff(
    spark, snapshot_of
):
    source = snapshot_of(
        agent_events=events(
            {"date_created": ago(days=9)}, {"date_created": ago(seconds=60)}
        ),
        holder_rows=[{"source_table": "alert_event_data", "event_id": 1}],
        server_lookups=make_standard_lookups(PurgeEventLogPeriod=60),
    )
    assert collect_sorted(dependent_event_retention(spark, source)) == [
        ("alert_event_data", "KEEP", 1, None)
    ]


def test_referenced_files_are_not_purged_and_ledger_counts_references(
    spark, snapshot_of
):
    zero_count_dates = [ago(days=20), ago(days=20), ago(days=10), UNSET_TIME, None]
    source = snapshot_of(
        antibodies=[
            {
                "antibody_id": file_id,
                "creation_date": ago(days=20),
                "date_zero_file_count": date,
            }
            for file_id, date in enumerate(zero_count_dates)
        ],
        holder_rows=[
            {"source_table": "file_rules", "antibody_id": file_id}
            for file_id in (0, 0, None)
        ],
        antibody_instances=[{"antibody_id": file_id} for file_id in (0, 1, 1)],
        server_lookups=make_standard_lookups(PurgeAntibodiesPeriodDays=10),
    )
    assert [count for _, count in collect_sorted(file_purge_funnel(spark, source))] == [
        3,
        2,
        5,
    ]
    assert collect_sorted(file_purge_ledger(spark, source)) == [
        (ago(days=20).date(), 5, 2, 1, 2, 0, 0, 0, 0)
    ]
    assert collect_sorted(file_purge_fallout(spark, source)) == [
        ("antibody_instances", "antibody_id", 2, 1)
    ]


def test_undated_deleted_hosts_are_stale_and_missing_setting_disables_its_check(
    spark, snapshot_of
):
    source = snapshot_of(
        hostmain=[
            {"host_id": 1, "deleted": 1},
            {"host_id": 2, "upgrade_state": 9, "uninstall_date": ago(hours=48)},
            {"host_id": 3, "date_tracking_disabled": ago(days=99)},
            {"host_id": 4, "deleted": 1},
        ],
        antibody_instances=[{"host_id": host_id} for host_id in (1, 1, 2, 3)],
        server_lookups=make_standard_lookups(
            ConfigurationTrackingDeleteRetentionHours=48
        ),
    )
    assert collect_sorted(stale_tracked_hosts(spark, source)) == [
        (1, False, True, False, 2)
    ]


def test_orphaned_space_is_computed_from_ratio_with_six_decimal_places(
    spark, snapshot_of
):
    source = snapshot_of(
        pathnames=[{"pathname_id": pathname_id} for pathname_id in (1, 2, 3)],
        agent_events=events({"process_pathname_id": 1, "filename_id": 3}),
        holder_rows=[
            {
                "source_table": "uploaded_files",
                "other_pathname_id": 2,
                "pathname_id": 99,
            }
        ],
        server_lookups=lookups("used_kb", {"pathnames": "300"}),
    )
    space_rows = collect_sorted(
        orphan_space(spark, source),
        "table_name",
        "orphaned_share",
        "orphaned_kb",
        "non_orphaned_kb",
    )
    assert space_rows == [
        ("filenames", None, None, None),
        ("pathnames", Decimal("0.333333"), 99, 201),
    ]
