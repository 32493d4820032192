"""Streaming monitors for agent database errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import time_bucket
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.intervals import (
    flag_near_anchors,
    filter_near_anchors,
    select_boundary_anchors,
)
from fleetlens.plans.agent_errors import ERROR_RADIUS
from fleetlens.plans.vocabulary import (
    CACHE_CHECK_COMPLETE,
    DATABASE_ERROR,
    ERROR_CONTEXT,
    subtype_text,
)
from fleetlens.sources.snapshot import Snapshot, Source
from fleetlens.storage.batch_tables import AppendTable
from fleetlens.storage.location import PathLike
from fleetlens.streaming.monitor import AggregateMonitor, BatchMonitor


class AgentHealth(AggregateMonitor):
    """Tracks each host's latest event and whether the host has recovered from its last database error."""

    schema = (
        "host_id bigint, event_count bigint, last_event_id bigint, last_event_time timestamp_ntz,"
        " last_error timestamp_ntz, last_check timestamp_ntz, health string"
    )
    key = ("host_id",)

    def aggregate(self, events: DataFrame) -> DataFrame:
        event_time = F.col("event_time")
        return (
            events.dropna(subset=["host_id", "event_time"])
            .groupBy("host_id")
            .agg(
                F.expr("count(*) AS event_count"),
                F.expr("max(struct(event_time, event_id)) AS latest"),
                F.max(F.when(DATABASE_ERROR.test(self.snapshot), event_time)).alias(
                    "last_error"
                ),
                F.max(
                    F.when(CACHE_CHECK_COMPLETE.test(self.snapshot), event_time)
                ).alias("last_check"),
            )
            .selectExpr(
                "*",
                "latest.event_id AS last_event_id",
                "latest.event_time AS last_event_time",
                "if(last_error IS NULL, 'ok', if(last_check > last_error, 'recovered', 'failing')) AS health",
            )
        )


class ErrorContext(BatchMonitor):
    """Appends restart, cache check and block events close in time to a database error, regardless of arrival order.

    A stream-stream join would pair every error with every nearby event and keep both sides in state
    indefinitely. Instead, history is stored in tables, and each event is written by the first batch in which it
    matches an error. The history tables are partitioned by day, so a batch reads only its own and neighboring days.
    """

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        super().__init__(snapshot, folder)
        event_schema = (
            "event_id bigint, host_id bigint, event_time timestamp_ntz, subtype string"
        )
        day_partition = time_bucket("event_time", ERROR_RADIUS)
        self._seen = AppendTable(self.folder / "seen", event_schema, part=day_partition)
        self._errors = AppendTable(
            self.folder / "errors",
            "host_id bigint, event_time timestamp_ntz",
            part=day_partition,
        )
        self._found = AppendTable(self.folder / "found", event_schema)

    def select(self, events: DataFrame) -> DataFrame:
        context_events = events.filter(ERROR_CONTEXT.test(self.snapshot)).dropna(
            subset=["host_id", "event_time"]
        )
        is_error = DATABASE_ERROR.test(self.snapshot).alias("is_error")
        return context_events.select(
            "event_id",
            "host_id",
            "event_time",
            subtype_text(self.snapshot).alias("subtype"),
            is_error,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        range_kwargs = {"key": "host_id", "time": "event_time", "radius": ERROR_RADIUS}
        self._seen.append(batch_id, batch)
        self._errors.append(
            batch_id, select_boundary_anchors(batch.filter("is_error"), **range_kwargs)
        )

        new_events = self._seen.read_batch(batch_id)
        new_errors = self._errors.read_batch(batch_id)
        event_days = self._seen.parts_of(batch)
        error_days = self._errors.parts_of(new_errors)
        new_matches = filter_near_anchors(
            new_events,
            self._errors.read(parts=_expand_days(event_days, 1)),
            **range_kwargs
        )
        past_matches = filter_near_anchors(
            self._seen.read(batch_id, _expand_days(error_days, 1)),
            new_errors,
            **range_kwargs
        )
        flagged_matches = flag_near_anchors(
            past_matches,
            self._errors.read(batch_id, _expand_days(error_days, 2)),
            **range_kwargs,
            name="was_found"
        )
        self._found.append(
            batch_id,
            union_by_name([new_matches, flagged_matches.filter("NOT was_found")]),
        )

    def result(self) -> DataFrame:
        return self._found.read()


def _expand_days(days: set[int], radius: int) -> set[int]:
    return {day + offset for day in days for offset in range(-radius, radius + 1)}


def stream_agent_health(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return each host's current status: ``ok``, ``recovered`` or ``failing``."""
    return AgentHealth.replay(spark, source, output)


def stream_error_context(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return the events within one day of a database error on the same host."""
    return ErrorContext.replay(spark, source, output)
