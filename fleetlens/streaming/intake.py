"""Streaming event ingestion: partitioning by day and deduplicating events resent by agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens.operators.frames import union_by_name
from fleetlens.sources.event_days import PARTITION_COLUMNS, repartition_by_day
from fleetlens.sources.snapshot import Source
from fleetlens.storage.location import Location, PathLike
from fleetlens.streaming.monitor import AggregateMonitor, Monitor


class EventIngest(Monitor):
    """Appends events to a table partitioned by event date, so reports can use partition pruning.

    Events missing a timestamp, host or subtype cannot be used in any report. They are written to a quarantine
    table, with the reason in ``outcome``.
    """

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        classified_events = events.withColumn(
            "outcome",
            F.when(F.expr("event_time IS NULL OR date_created IS NULL"), "no_time")
            .when(F.expr("host_id IS NULL"), "no_host")
            .when(F.expr("subtype IS NULL"), "no_subtype"),
        )
        valid_events = repartition_by_day(
            classified_events.filter("outcome IS NULL").drop("outcome")
        )
        writers = {
            "agent_events": valid_events.writeStream.partitionBy(*PARTITION_COLUMNS),
            "quarantine": classified_events.filter("outcome IS NOT NULL").writeStream,
        }
        return {
            name: writer.format("parquet").option("path", str(self._table(name)))
            for name, writer in writers.items()
        }

    def result(self) -> DataFrame:
        """Return the count and ID range of stored and quarantined events, per day and outcome."""
        reader = self.snapshot.spark.read.schema(
            "event_id bigint, event_time timestamp_ntz, outcome string"
        )
        return (
            union_by_name(
                reader.parquet(self._table(name).pattern)
                for name in ("agent_events", "quarantine")
            )
            .groupBy(
                F.expr("date(event_time) AS day"),
                F.expr("coalesce(outcome, 'stored') AS outcome"),
            )
            .agg(
                F.expr("count(*) AS event_count"),
                F.expr("min(event_id) AS min_event_id"),
                F.expr("max(event_id) AS max_event_id"),
            )
        )

    def _table(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"


class ResendDedup(AggregateMonitor):
    """Deduplicates events that differ only in their ID and ingestion time.

    The state stores a SHA-256 digest of each event instead of its text, which can be thousands of characters long.
    """

    schema = (
        "event_id bigint, host_id bigint, event_time timestamp_ntz, subtype int, copies bigint,"
        " first_received timestamp_ntz, last_received timestamp_ntz, digest binary"
    )
    key = ("digest",)

    def aggregate(self, events: DataFrame) -> DataFrame:
        content_exprs = (
            f"string({name})"
            for name in events.columns
            if name not in ("event_id", "date_created")
        )
        digest = F.expr(
            f"unhex(sha2(to_json(array({', '.join(content_exprs)})), 256)) AS digest"
        )
        return events.groupBy(digest, "host_id", "event_time", "subtype").agg(
            F.expr("min(event_id) AS event_id"),
            F.expr("count(*) AS copies"),
            F.expr("min(date_created) AS first_received"),
            F.expr("max(date_created) AS last_received"),
        )

    def result(self) -> DataFrame:
        return super().result().drop("digest")


def stream_event_ingest(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log into a table partitioned by day and return counts of stored and quarantined events."""
    return EventIngest.replay(spark, source, output)


def stream_resend_dedup(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Replay the event log and return the deduplicated events, each with its lowest ID and occurrence count."""
    return ResendDedup.replay(spark, source, output)
