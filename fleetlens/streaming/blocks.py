"""Streaming monitors for block events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import day_number, time_bucket, time_bucket_start
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.intervals import sessionize_intervals
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.plans.lookups import build_policy_lookup
from fleetlens.plans.vocabulary import (
    ENFORCEMENT_NOT_ALLOWED,
    EXECUTION_BLOCK,
    nullify_zero_id,
)
from fleetlens.sources.snapshot import Snapshot, Source
from fleetlens.storage.batch_tables import AppendTable, UpsertTable
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import materialize
from fleetlens.streaming.monitor import BatchMonitor, deduplicate_stream

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=15)

# Maximum gap between consecutive blocks in the same session.
SESSION_GAP = timedelta(minutes=30)


class BlockCounts(BatchMonitor):
    """Counts block and prompt events, and distinct affected hosts, per policy in sliding windows.

    The state store tracks the (window, host) pairs already seen, so each host is counted once per window.
    This gives an exact distinct count without storing a window's full set of hosts in a single row.
    """

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        super().__init__(snapshot, folder)
        self._windows = UpsertTable(
            self.folder / "windows",
            "window_start timestamp_ntz, policy string, event_count bigint, host_count bigint",
            key=["window_start", "policy"],
            part=day_number("window_start"),
        )

    def select(self, events: DataFrame) -> DataFrame:
        window_start = time_bucket_start(
            time_bucket("event_time", WINDOW_SLIDE) - F.col("steps_back"), WINDOW_SLIDE
        )
        blocks = (
            events.filter(
                ENFORCEMENT_NOT_ALLOWED.test(self.snapshot)
                & F.expr("event_time IS NOT NULL")
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, {WINDOW_LENGTH // WINDOW_SLIDE - 1})) AS steps_back",
            )
            .select(window_start.alias("window_start"), "host_id")
        )
        new_hosts = deduplicate_stream(blocks.filter("host_id IS NOT NULL"))
        return union_by_name(
            [
                blocks.selectExpr("*", "1L AS event_count"),
                new_hosts.selectExpr("*", "1L AS host_count"),
            ]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("event_count", "host_count")
        ]
        new_counts = join_lookups(
            batch.groupBy("window_start", "host_id").agg(*sum_exprs),
            build_policy_lookup(self.snapshot),
        )
        existing_counts = self._windows.read(
            matching=batch.select("window_start").distinct()
        )
        self._windows.upsert(
            batch_id,
            union_by_name([existing_counts, new_counts])
            .groupBy("window_start", "policy")
            .agg(*sum_exprs),
        )

    def result(self) -> DataFrame:
        return self._windows.read()


class BlockSessions(BatchMonitor):
    """Sessionizes each host's execution blocks, producing one row per incident.

    Blocks in the same :data:`SESSION_GAP` time bucket (``slot``) always share a session, so each batch is
    pre-aggregated by bucket before it is merged with the stored sessions. Only sessions that gain a block are
    rewritten; a late-arriving block may merge two sessions. A session is stored in every day partition it spans,
    so a batch only needs to read the partitions for its own days.
    """

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        super().__init__(snapshot, folder)
        interval_schema = (
            "first_block timestamp_ntz, last_block timestamp_ntz, block_count bigint"
        )
        self._blocked_files = AppendTable(
            self.folder / "blocked_files",
            f"host_id bigint, slot bigint, file bigint, {interval_schema}",
            part=day_number("first_block"),
        )
        self._sessions = UpsertTable(
            self.folder / "sessions",
            f"host_id bigint, {interval_schema}, file_count bigint, day bigint",
            key=["host_id", "first_block", "day"],
            part=F.col("day"),
        )

    def select(self, events: DataFrame) -> DataFrame:
        blocks = events.filter(EXECUTION_BLOCK.test(self.snapshot)).dropna(
            subset=["host_id", "event_time"]
        )
        return blocks.select(
            "host_id",
            time_bucket("event_time", SESSION_GAP).alias("slot"),
            nullify_zero_id().alias("file"),
            F.expr("event_time AS first_block"),
            F.expr("event_time AS last_block"),
            F.expr("1L AS block_count"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        interval_aggs = [
            F.expr("min(first_block) AS first_block"),
            F.expr("max(last_block) AS last_block"),
            F.expr("sum(block_count) AS block_count"),
        ]
        self._blocked_files.append(
            batch_id, batch.groupBy("host_id", "slot", "file").agg(*interval_aggs)
        )
        slots = materialize(batch.groupBy("host_id", "slot").agg(*interval_aggs))
        candidate_sessions = self._sessions.read(
            matching=_explode_by_day(slots, SESSION_GAP)
            .select("host_id", "day")
            .distinct()
        )
        intervals = union_by_name([slots, candidate_sessions.drop("day").distinct()])
        updated_sessions = materialize(
            sessionize_intervals(
                intervals,
                "host_id",
                "first_block",
                "last_block",
                SESSION_GAP,
                "session",
            )
            .groupBy("host_id", "session")
            .agg(
                *interval_aggs,
                F.expr("count(slot) AS new_slots"),
                F.expr(
                    "collect_list(if(slot IS NULL, struct(first_block, last_block), NULL)) AS replaces"
                ),
            )
            .filter("new_slots > 0")
        )
        sessions = updated_sessions.drop("replaces")
        replaced_sessions = updated_sessions.selectExpr("host_id", "inline(replaces)")
        self._sessions.upsert(
            batch_id,
            _explode_by_day(self._with_file_counts(sessions)),
            removed=_explode_by_day(replaced_sessions),
        )

    def _with_file_counts(self, sessions: DataFrame) -> DataFrame:
        slots = F.explode(
            F.sequence(
                time_bucket("first_block", SESSION_GAP),
                time_bucket("last_block", SESSION_GAP),
            )
        )
        session_lookup = Lookup(
            materialize(sessions.withColumn("slot", slots)), "host_id", "slot"
        )
        blocked_files = self._blocked_files.read(
            parts=self._sessions.parts_of(_explode_by_day(sessions))
        )
        return (
            join_lookups(
                blocked_files.select("host_id", "slot", "file"),
                session_lookup,
                how="inner",
            )
            .groupBy(*sessions.columns)
            .agg(F.expr("count(DISTINCT file) AS file_count"))
        )

    def result(self) -> DataFrame:
        return (
            self._sessions.read()
            .filter(F.col("day") == day_number("first_block"))
            .drop("day")
        )


def _explode_by_day(intervals: DataFrame, margin: timedelta = timedelta()) -> DataFrame:
    """Return one row per ``day`` that each interval overlaps, after padding both ends by ``margin``."""
    first_day = day_number(F.col("first_block") - margin)
    last_day = day_number(F.col("last_block") + margin)
    return intervals.withColumn("day", F.explode(F.sequence(first_day, last_day)))


def stream_block_counts(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and count blocks and blocked hosts per policy in one-hour sliding windows."""
    return BlockCounts.replay(spark, source, output)


def stream_block_sessions(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return one row per session of blocks on a host."""
    return BlockSessions.replay(spark, source, output)
