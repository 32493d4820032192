"""Queries on host activity around agent database errors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_literal, seconds_between, time_bucket
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.intervals import filter_near_anchors
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import aggregate_preceding_rows
from fleetlens.period import Period
from fleetlens.plans.details import (
    DETAIL_COLUMNS,
    DETAIL_ID_COLUMNS,
    build_text_lookups,
    with_details,
    with_common_event_columns,
)
from fleetlens.plans.vocabulary import (
    AGENT_RESTART,
    CACHE_CHECK_COMPLETE,
    DATABASE_ERROR,
    ERROR_CONTEXT,
    EXECUTION_BLOCK,
    UNSET_TIME,
)
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.scratch import materialize

# Maximum time between an error and an event attributed to it.
ERROR_RADIUS = timedelta(days=1)

# Text columns that stay nullable in this report; nulls in all other text columns become empty strings.
_NULLABLE_TEXT_COLUMNS = (
    "computer_name",
    "file_path",
    "file_name_short",
    "file_flags",
    "root_file_flags",
)

# Width of the time buckets that distribute a busy host's timeline across tasks.
_TIMELINE_BUCKET_WIDTH = timedelta(minutes=10)


def error_context(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 7,
    radius: timedelta = ERROR_RADIUS
) -> DataFrame:
    """Return recent errors along with the restarts, cache checks and blocks within ``radius`` on the same host.

    Blocks clustered around an error suggest a problem with the agent rather than the policy.
    """
    snapshot = open_snapshot(spark, source)
    since = snapshot.days_ago(days)
    errors = snapshot.events(Period.after(since)).filter(DATABASE_ERROR.test(snapshot))
    events = (
        snapshot.events(Period.after(since - radius))
        .filter(ERROR_CONTEXT.test(snapshot))
        .selectExpr(
            "event_id",
            "event_time",
            "subtype",
            "param1",
            "param2",
            "param3 AS command_line",
            *DETAIL_ID_COLUMNS,
        )
    )
    # Errors are rare. Materializing the few nearby events exposes their size and avoids fully shuffling large tables.
    nearby_events = materialize(
        filter_near_anchors(events, errors, "host_id", "event_time", radius)
    )
    report = with_common_event_columns(
        with_details(nearby_events, snapshot, *build_text_lookups(snapshot)), snapshot
    ).selectExpr(
        "event_id",
        "event_time",
        "day",
        "computer_name",
        "subtype",
        "param1",
        "param2",
        *DETAIL_COLUMNS,
        "command_line",
    )
    return (
        report.fillna(
            "", [name for name in report.columns if name not in _NULLABLE_TEXT_COLUMNS]
        )
        .fillna(0, ["file_prevalence"])
        .withColumn(
            "file_first_execution",
            F.coalesce("file_first_execution", timestamp_literal(UNSET_TIME)),
        )
    )


def error_recovery_times(
    spark: SparkSession, source: Source, *, within: timedelta = ERROR_RADIUS
) -> DataFrame:
    """Return the agent's restart time, recovery time and block count until recovery for each database error.

    Uses running aggregates over each host's timeline instead of joining errors to subsequent events, so the
    cost stays proportional to the event count even for a host that fails repeatedly.
    """
    snapshot = open_snapshot(spark, source)
    events = snapshot.events().filter("host_id IS NOT NULL AND event_time IS NOT NULL")
    event_types = (DATABASE_ERROR, AGENT_RESTART, CACHE_CHECK_COMPLETE, EXECUTION_BLOCK)
    is_error, is_restart, is_cache_check, is_block = (
        event_type.test(snapshot) for event_type in event_types
    )
    timeline = materialize(
        events.filter(is_error | is_restart | is_cache_check | is_block)
        .groupBy("host_id", "event_time")
        .agg(
            F.bool_or(is_error).alias("failed"),
            F.min(F.when(is_restart, F.col("event_time"))).alias("restarted_at"),
            F.min(F.when(is_cache_check, F.col("event_time"))).alias("recovered_at"),
            F.count_if(is_block).alias("blocks"),
        )
    )
    outages = _with_outage_block_counts(_find_outages(timeline, within), timeline)
    errors = events.filter(is_error).selectExpr(
        "event_id", "host_id", "event_time AS error_time"
    )
    return join_lookups(errors, Lookup(outages, "host_id", "error_time")).select(
        *errors.columns,
        "restarted_at",
        "recovered_at",
        seconds_between("error_time", "recovered_at").alias("recovery_seconds"),
        "blocks_meanwhile",
    )


def _find_outages(timeline: DataFrame, within: timedelta) -> DataFrame:
    """Find the next restart and recovery after each failure by scanning the timeline in reverse."""
    status_events = timeline.filter(
        "failed OR restarted_at IS NOT NULL OR recovered_at IS NOT NULL"
    )
    bucket = -time_bucket("event_time", _TIMELINE_BUCKET_WIDTH)
    backfilled = aggregate_preceding_rows(
        status_events,
        ["host_id"],
        [F.desc("event_time")],
        bucket,
        restarted_at=F.min,
        recovered_at=F.min,
    )
    deadline = F.col("event_time") + within
    return backfilled.filter("failed").select(
        "host_id",
        F.expr("event_time AS error_time"),
        *(
            F.when(F.col(name) < deadline, F.col(name)).alias(name)
            for name in ("restarted_at", "recovered_at")
        ),
        F.least("recovered_at", deadline).alias("outage_end"),
    )


def _with_outage_block_counts(outages: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count the blocks in each outage as the difference between the cumulative counts at its end and start.

    On timestamp ties the end sorts before the blocks and the start after them, so both bounds are exclusive.
    """
    boundaries = outages.selectExpr(
        "*", "stack(2, outage_end, -1, error_time, 1) AS (event_time, side)"
    )
    block_counts = timeline.filter("blocks > 0").selectExpr(
        "host_id", "event_time", "blocks", "0 AS side"
    )
    bucket = time_bucket("event_time", _TIMELINE_BUCKET_WIDTH)
    return (
        aggregate_preceding_rows(
            union_by_name([boundaries, block_counts]),
            ["host_id"],
            ["event_time", "side"],
            bucket,
            blocks=F.sum,
        )
        .filter("side != 0")
        .groupBy(*outages.columns)
        .agg(F.expr("sum(-side * coalesce(blocks, 0)) AS blocks_meanwhile"))
    )
