"""Tests that compare the approximate queries with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from fleetlens.expected import expected_sql
from fleetlens.plans.delivery import approx_arrival_lag, approx_daily_reach
from fleetlens.plans.dictionaries import approx_orphan_share
from tests.support import ago, collect_as_dict, events, collect_sorted, fetch_sql_rows


def test_daily_reach_is_within_three_percent(spark, fleet):
    event_rows = fetch_sql_rows(
        fleet,
        "SELECT date_created::DATE, host_id, nullif(antibody_id, 0) FROM agent_events",
    )
    estimates = approx_daily_reach(spark, fleet).collect()
    assert {row.day for row in estimates} == {day for day, _, _ in event_rows} - {None}
    for day, event_count, *approx_counts in estimates:
        windows = [
            [
                row
                for row in event_rows
                if row[0] and day - timedelta(days) < row[0] <= day
            ]
            for days in (1, 7)
        ]
        exact_counts = [
            len({row[column] for row in rows} - {None})
            for rows in windows
            for column in (1, 2)
        ]
        assert event_count == len(windows[0])
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_daily_reach_is_zero_without_hosts_or_files(spark, snapshot_of):
    rows = [
        {"date_created": ago(days=9), "host_id": 1},
        {"date_created": ago(days=2), "antibody_id": 0},
        {},
    ]
    reach_df = approx_daily_reach(spark, snapshot_of(agent_events=events(*rows)))
    assert collect_sorted(reach_df) == [
        (ago(days=9).date(), 1, 1, 0, 1, 0),
        (ago(days=2).date(), 1, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("source", ["fleet", "rough_fleet"])
def test_lag_percentiles_are_within_rank_error(spark, request, source):
    folder = request.getfixturevalue(source)
    lags_by_policy = defaultdict(list)
    lag_expr = "(epoch_us(date_created) - epoch_us(event_time)) / 1e6"
    for policy, seconds in fetch_sql_rows(
        folder, f"SELECT policy_key, {lag_expr} FROM ({expected_sql('named_events')})"
    ):
        if seconds is not None:
            lags_by_policy[policy].append(seconds)
    estimates = approx_arrival_lag(spark, folder).collect()
    assert {row.policy: row.event_count for row in estimates} == {
        policy: len(lags) for policy, lags in lags_by_policy.items()
    }
    for policy, event_count, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            rank_range = slice(
                max(math.floor((quantile - 0.001) * event_count) - 1, 0),
                math.ceil((quantile + 0.001) * event_count),
            )
            assert estimate in sorted(lags_by_policy[policy])[rank_range]


def test_orphan_share_is_within_tolerance_with_many_dangling_ids(spark, snapshot_of):
    source = snapshot_of(
        pathnames=[{"pathname_id": pathname_id} for pathname_id in range(60_000)],
        antibody_instances=[
            {"pathname_id": pathname_id} for pathname_id in range(15_000, 200_000)
        ],
    )
    estimates_df = approx_orphan_share(spark, source)
    assert collect_as_dict(estimates_df, "dictionary", "rows_count") == {
        "pathnames": 60_000,
        "filenames": 0,
    }
    shares = collect_as_dict(estimates_df, "dictionary", "estimated_share")
    assert shares == {"pathnames": pytest.approx(0.25, abs=0.01), "filenames": None}


def test_orphan_share_is_exact_for_small_dictionary(spark, rough_fleet):
    exact_shares = fetch_sql_rows(
        rough_fleet,
        f"SELECT table_name, orphaned_rows / rows_count FROM ({expected_sql('orphan_space')})",
    )
    assert collect_as_dict(
        approx_orphan_share(spark, rough_fleet), "dictionary", "estimated_share"
    ) == dict(exact_shares)
