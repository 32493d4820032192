"""Base classes and helpers for monitors: reading the event stream, starting and resuming queries, and log replay."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.operators.joins import get_input_bytes
from fleetlens.session import temporary_defaults
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.batch_tables import UpsertTable
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import resolve_output_location, scratch_scope

# State grows unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a monitor temporarily changes the session config, so starts must be serialized.
_query_start_lock = Lock()

MAX_BATCH_BYTES = 16 * 2**30

# Maximum fraction of the event log in a single replay batch.
_MAX_BATCH_FRACTION = 0.4

_POLL_INTERVAL_SECONDS = 0.05


def read_event_stream(
    input_dir: Location, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream events from the Parquet files in a directory and its subdirectories, regardless of file age."""
    return (
        input_dir.spark.readStream.schema(TABLES["agent_events"].schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_batch_bytes,
            maxFileAge="36500d",
        )
        .parquet(input_dir.pattern)
    )


class Monitor(ABC):
    """A streaming job that stores its tables and checkpoints in one directory.

    The snapshot provides all reference data: hosts, names, rules and code lists. Restart the monitor to use a
    newer snapshot. The number of shuffle partitions for its state is fixed on the first run.
    """

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        self.snapshot = snapshot
        self.folder = Location(snapshot.spark, folder).claim(
            {"job": type(self).__name__}
        )

    @abstractmethod
    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the monitor's stream writers, ready to start and keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results stored so far."""

    def start(
        self,
        input_dir: PathLike,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> list[StreamingQuery]:
        """Start the queries, resuming from the last checkpoint.

        Triggers every ``interval`` (e.g. ``1 minute``) if given; otherwise processes the available input and stops.
        """
        return self._start(
            read_event_stream(
                Location(self.snapshot.spark, input_dir), max_batch_bytes
            ),
            interval,
        )

    def catch_up(
        self, input_dir: PathLike, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> None:
        """Process all input that has arrived since the last run, then stop."""
        _await_queries(self.start(input_dir, max_batch_bytes=max_batch_bytes))

    @classmethod
    def replay(
        cls, spark: SparkSession, source: Source, output: PathLike | None = None
    ) -> DataFrame:
        """Backfill a monitor from a snapshot's event log in several micro-batches and return its result.

        The stream is stopped and restarted after its first batch, so a checkpoint that cannot be resumed fails
        fast rather than only after a long replay is interrupted.
        """
        snapshot = open_snapshot(spark, source)
        monitor = cls(snapshot, resolve_output_location(spark, output, cls.__name__))
        events = _replay_event_log(
            snapshot,
            (monitor.folder / "replay").claim(snapshot.job("replay")) / "pieces",
        )
        _await_queries(monitor._start(events, interval="365 days"), _is_waiting)
        _await_queries(monitor._start(events))
        return monitor.result()

    def _start(
        self, events: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query captures the session config at start, so the override can be temporary.
        with _query_start_lock, temporary_defaults(
            self.snapshot.spark, _STATE_STORE_CONF
        ):
            return [
                writer.option(
                    "checkpointLocation", str(self.folder / "checkpoints" / name)
                )
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(events).items()
            ]


class AggregateMonitor(Monitor):
    """A stateful streaming aggregation that upserts each micro-batch's updated rows into a table."""

    schema: str
    key: tuple[str, ...]

    def __init__(self, snapshot: Snapshot, folder: PathLike):
        super().__init__(snapshot, folder)
        self._table = UpsertTable(self.folder / "current", self.schema, self.key)

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Aggregate the stream to the columns of ``schema``, with one row per ``key``."""

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "aggregate": self.aggregate(events)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        }

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # Spark only commits state when a batch is evaluated, so a retried batch must still run.
            batch.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self._table.read()


class BatchMonitor(Monitor):
    """A monitor that merges each micro-batch into its tables using batch operators."""

    @abstractmethod
    def select(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns that the monitor needs from the stream."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the same batch is retried after a failure."""

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "batches": self.select(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_cached)
        }

    def _store_cached(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), scratch_scope(self.snapshot.spark):
            self.store(batch, batch_id)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. ``current_timestamp`` is constant within a batch, so a row is new if its min and max batch times match.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Eagerly cache a DataFrame for the duration of the ``with`` block, leaving no per-batch files behind."""
    try:
        frame.persist().count()
        yield
    finally:
        frame.unpersist()


def _replay_event_log(snapshot: Snapshot, split_dir: Location) -> DataFrame:
    """Return the snapshot's event log as a stream of several micro-batches.

    Files are streamed in place. Spark cannot split a file across batches, so any file that exceeds the batch size
    is first rewritten as smaller files in ``split_dir``.
    """
    events = snapshot.stored("agent_events")
    events_location = snapshot.location("agent_events")
    batch_bytes = min(
        MAX_BATCH_BYTES, int(get_input_bytes(events) * _MAX_BATCH_FRACTION) + 1
    )
    is_oversized = F.col("_metadata.file_size") > batch_bytes
    if not split_dir.exists():
        oversized_df = events.filter(is_oversized).select(
            TABLES["agent_events"].schema.names
        )
        with split_dir.publishing() as staging_dir:
            oversized_df.write.option(
                "maxRecordsPerFile",
                math.ceil(oversized_df.count() * _MAX_BATCH_FRACTION),
            ).parquet(str(staging_dir))
    split_sizes = [part_file.size() for part_file in split_dir.glob("part-*")]
    split_stream = read_event_stream(
        split_dir, min(batch_bytes, int(sum(split_sizes) * _MAX_BATCH_FRACTION) + 1)
    )
    return (
        read_event_stream(events_location, batch_bytes)
        .filter(~is_oversized)
        .union(split_stream)
    )


def _await_queries(
    queries: list[StreamingQuery],
    is_done: Callable[[StreamingQuery], bool] = lambda _: False,
) -> None:
    """Wait until each query terminates or satisfies ``is_done``, then stop all queries."""
    try:
        for query in queries:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS) and not is_done(
                query
            ):
                pass
    finally:
        for query in queries:
            query.stop()


def _is_waiting(query: StreamingQuery) -> bool:
    return query.status["message"].startswith("Waiting for")
