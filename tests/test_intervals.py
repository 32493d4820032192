import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from fleetlens.operators.chunks import WindowBisector
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.intervals import (
    sessionize_intervals,
    filter_near_anchors,
    select_boundary_anchors,
)
from fleetlens.period import Period
from tests.support import collect_sorted

START = datetime(2024, 1, 1)


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def plan(spark, period, timestamps, row_cap):
    df = create_literal_df(spark, zip(timestamps), "time timestamp_ntz")
    return collect_sorted(
        WindowBisector(period).plan(df, "time", row_cap),
        "chunk_start",
        "chunk_end",
        "row_count",
        "fits",
    )


def test_filter_near_anchors_matches_brute_force(spark):
    rng = random.Random(4)
    radius = timedelta(minutes=7)
    rows = [
        (key, at_minute(minute)) for key in (1, 2, 3, None) for minute in range(300)
    ] + [(1, None)]
    anchors = [
        (rng.choice([1, 1, 2, None]), at_minute(rng.randrange(300))) for _ in range(50)
    ] + [(3, None)]
    expected = [
        (key, time)
        for key, time in rows
        if key
        and time
        and any(
            key == anchor_key and anchor_time and abs(anchor_time - time) < radius
            for anchor_key, anchor_time in anchors
        )
    ]
    rows, anchors = (
        create_literal_df(spark, values, "key int, time timestamp_ntz")
        for values in (rows, anchors)
    )
    assert (
        collect_sorted(filter_near_anchors(rows, anchors, "key", "time", radius))
        == expected
    )
    assert (
        collect_sorted(
            filter_near_anchors(
                rows,
                select_boundary_anchors(anchors, "key", "time", radius),
                "key",
                "time",
                radius,
            )
        )
        == expected
    )


def test_intervals_share_session_when_gap_equals_limit(spark):
    intervals = [
        (1, at_minute(0), at_minute(50)),
        (1, at_minute(5), at_minute(6)),
        (1, at_minute(60), at_minute(61)),
        (1, at_minute(71.01), at_minute(72)),
        (2, at_minute(55), at_minute(55)),
    ]
    df = create_literal_df(
        spark, intervals, "key int, first timestamp_ntz, last timestamp_ntz"
    )
    sessions_df = sessionize_intervals(
        df, "key", "first", "last", timedelta(minutes=10), "chain"
    )
    assert [row[-1] for row in collect_sorted(sessions_df)] == [
        at_minute(0),
        at_minute(0),
        at_minute(0),
        at_minute(71.01),
        at_minute(55),
    ]


def test_bisects_window_over_row_cap_and_keeps_empty_windows(spark):
    windows = plan(
        spark,
        Period(at_minute(0), at_minute(40)),
        [at_minute(1), at_minute(2), at_minute(11), at_minute(40), None],
        row_cap=2,
    )
    assert windows == [
        (at_minute(0), at_minute(10), 2, True),
        (at_minute(10), at_minute(20), 1, True),
        (at_minute(20), at_minute(40), 0, True),
    ]


def test_bisection_stops_at_five_minutes(spark):
    assert plan(
        spark, Period(at_minute(0), at_minute(40)), [at_minute(1)] * 3, row_cap=2
    )[0] == (at_minute(0), at_minute(5), 3, False)
    assert plan(
        spark, Period(at_minute(0), at_minute(4)), [at_minute(1)] * 3, row_cap=2
    ) == [(at_minute(0), at_minute(4), 3, False)]


def test_windows_cover_uneven_period_without_gaps_or_overlaps(spark):
    period = Period(at_minute(0), at_minute(700_000) + timedelta(microseconds=12_345))
    boundary = plan(spark, period, [at_minute(300_000)] * 2, row_cap=1)[5][0]
    timestamps = [
        period.start,
        period.end - timedelta.resolution,
        *(boundary + offset * timedelta.resolution for offset in (-1, 0, 1)),
    ]
    windows = plan(spark, period, timestamps, row_cap=1)
    assert (windows[0][0], windows[-1][1]) == (period.start, period.end)
    assert all(previous[1] == current[0] for previous, current in pairwise(windows))
    assert all(
        row_count == sum(start <= time < end for time in timestamps)
        for start, end, row_count, _ in windows
    )


def test_rejects_row_cap_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        plan(spark, Period(at_minute(0), at_minute(40)), [], row_cap=0)
