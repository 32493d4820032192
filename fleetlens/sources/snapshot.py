"""Point-in-time snapshots of one server's tables, stored in a folder of Parquet tables or in a catalog."""

import json
import os
from collections import defaultdict
from collections.abc import Callable, Sequence
from copy import copy
from datetime import datetime, timedelta
from functools import cached_property
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetlens.functions import ColumnOrName, as_column, exact_column
from fleetlens.functions.text import string_map_literal
from fleetlens.operators.frames import create_empty_df
from fleetlens.operators.joins import get_input_bytes
from fleetlens.period import Period
from fleetlens.session import run_in_parallel
from fleetlens.sources.age_bands import (
    TABLE_DATE_COLUMNS,
    band_column_name,
    filter_by_period,
)
from fleetlens.sources.event_days import (
    DAY_COLUMNS,
    EVENT_LOG_TABLE,
    PARTITION_COLUMNS,
    RECEIVED_DAY,
    filter_by_event_time,
    filter_by_received_time,
)
from fleetlens.sources.file_counts import find_incomplete_partitions, read_file_counts
from fleetlens.sources.footers import first_fault
from fleetlens.sources.schemas import TABLES
from fleetlens.storage.location import Location, PathLike

# The metadata file that records a snapshot's timestamp and server, and the environment variable that provides
# a fallback timestamp.
METADATA_FILE = "_snapshot.json"
AS_OF_ENV_VAR = "FLEETLENS_AS_OF"

# Subfolders of a history: one holds a metadata file per load, the other holds the table parts.
_LOADS, _PARTS = "loads", "tables"

# Subfolder where reports look for tables precomputed from a snapshot.
_PREPARED_DIR = "_prepared"

ENGLISH_LOCALE_ID = 1033

# Code lists enumerate the server's own states and event types, and do not grow with the fleet.
MAX_CODES = 100_000


class SnapshotError(ValueError):
    """A table is missing or does not match its declared schema."""


class Snapshot:
    """Provides each table with its declared schema, and the ``as_of`` reference time for reports.

    Every query accepts either a folder or an open snapshot. Opening it once lets several queries share the
    code lists and file profiles, and allows setting ``as_of``. By default, ``as_of`` comes from the snapshot
    metadata, falling back to ``FLEETLENS_AS_OF``. It is never inferred, since purge cutoffs depend on it.

    The first access to a table validates every Parquet footer and checks for missing files, so that no query
    runs on a corrupt table.
    """

    def __init__(
        self, spark: SparkSession, folder: PathLike, as_of: datetime | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.record = self._read_record()
        self.as_of = as_of or self._recorded_as_of()
        self.prepared_folder: Location | None = self.folder / _PREPARED_DIR
        self._shared: dict[str, DataFrame | None] = {}
        self._building: dict[str, Lock] = {}

    def __str__(self) -> str:
        return str(self.folder)

    @property
    def server(self) -> str | None:
        """The source server's name, if present in the snapshot metadata."""
        return self.record.get("server")

    def days_ago(self, days: int) -> datetime:
        return self.as_of - timedelta(days=days)

    def job(self, name: str, **job_params: object) -> dict[str, object]:
        """Return the metadata that identifies a job on this snapshot, used to claim its output folder."""
        return {"job": name, "source": self._origin, "as_of": self.as_of, **job_params}

    @property
    def _origin(self) -> str:
        """The canonical location of the tables, independent of how the snapshot was opened."""
        return self.folder.uri

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def has(self, name: str) -> bool:
        return self.location(name).exists()

    def undeclared(self, name: str) -> DataFrame:
        """Read a table that has no declared schema, using its stored schema."""
        return self.spark.read.parquet(self.location(name).pattern)

    def replacing(self, name: str, df: DataFrame) -> Self:
        """Return a copy of this snapshot with one table replaced by ``df``."""
        snapshot = copy(self)
        snapshot._shared = {
            table: cached_df
            for table, cached_df in self._shared.items()
            if table in TABLES
        } | {name: df}
        snapshot.prepared_folder = None
        return snapshot

    def prepared_in(self, folder: PathLike) -> Self:
        """Return a copy of this snapshot that uses another folder for prepared tables, e.g. if its own is read-only."""
        if self.prepared_folder is None:
            raise SnapshotError(
                f"{self} cannot be prepared, since only a folder's files show when its rows change"
            )
        snapshot = copy(self)
        snapshot._shared = {
            table: cached_df
            for table, cached_df in self._shared.copy().items()
            if table in TABLES
        }
        snapshot.prepared_folder = Location(self.spark, folder)
        return snapshot

    def shared(
        self, name: str, build: Callable[[], DataFrame | None]
    ) -> DataFrame | None:
        """Return a memoized DataFrame, built once per snapshot even when reports request it concurrently."""
        with self._building.setdefault(name, Lock()):
            if name not in self._shared:
                self._shared[name] = build()
            return self._shared[name]

    def check_tables(self) -> None:
        """Validate all twelve tables so that a job can fail fast. Raises :class:`SnapshotError` if any is invalid."""
        run_in_parallel(self.spark, self.stored, TABLES)

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared columns. Raises :class:`SnapshotError` describing any validation failure."""
        return _drop_partition_columns(self.stored(name), name)

    def events(self, period: Period | None = None) -> DataFrame:
        """Return the events that occurred in a period, pruning partitions if the log is partitioned by day."""
        events_df = self.stored(EVENT_LOG_TABLE)
        return _drop_partition_columns(
            events_df if period is None else filter_by_event_time(events_df, period),
            EVENT_LOG_TABLE,
        )

    def received(self, period: Period) -> DataFrame:
        """Like :meth:`events`, but filter by the time the server received them, including late arrivals."""
        return _drop_partition_columns(
            filter_by_received_time(self.stored(EVENT_LOG_TABLE), period),
            EVENT_LOG_TABLE,
        )

    def dated(self, name: str, period: Period) -> DataFrame:
        """Return a table's rows dated within a period, skipping older files if it is partitioned by age band."""
        return _drop_partition_columns(
            filter_by_period(self.stored(name), name, period), name
        )

    def side_table(self, *names: str) -> DataFrame:
        """Return the rows of ``holder_rows`` that belong to the given side tables."""
        return self.table("holder_rows").filter(F.col("source_table").isin(*names))

    def lookups(self) -> DataFrame:
        """Return the settings and code lists for the report locale (English)."""
        return self.table("server_lookups").filter(f"locale_id = {ENGLISH_LOCALE_ID}")

    def codes(self, kind: str) -> dict[str, str]:
        """Return one code list as a mapping from code to text."""
        return self._code_lists.get(kind, {})

    def decode(self, kind: str, code: ColumnOrName) -> Column:
        """Map a code to its text, or null if it is unknown. Uses a map literal to avoid a join."""
        return F.try_element_at(
            string_map_literal(self.codes(kind)), as_column(code).cast("string")
        )

    def label(self, kind: str, code: ColumnOrName) -> Column:
        """Map a code to its text, falling back to the code itself."""
        return F.coalesce(self.decode(kind, code), as_column(code).cast("string"))

    @cached_property
    def _code_lists(self) -> dict[str, dict[str, str]]:
        entries = self.lookups().filter("entry_text IS NOT NULL").take(MAX_CODES + 1)
        if len(entries) > MAX_CODES:
            raise SnapshotError(
                f"table server_lookups has more than {MAX_CODES} entries"
            )
        codes_by_kind = defaultdict(dict)
        for entry in entries:
            codes_by_kind[entry.kind][entry.code] = entry.entry_text
        return dict(codes_by_kind)

    def _read_record(self) -> dict:
        metadata_file = self.folder / METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def _recorded_as_of(self) -> datetime:
        timestamp = self.record.get("as_of") or os.environ.get(AS_OF_ENV_VAR)
        if not timestamp:
            raise SnapshotError(
                f"{self.folder} does not record when it was taken; give as_of or set {AS_OF_ENV_VAR}"
            )
        return datetime.fromisoformat(timestamp)

    def stored(self, name: str) -> DataFrame:
        """Like :meth:`table`, but keep any partition columns and Spark's file metadata."""
        return self.shared(name, lambda: self.checked(name, TABLES[name].schema))

    def checked(self, name: str, schema: StructType) -> DataFrame:
        """Read any table, validating each of its files against ``schema``. Partition columns may be appended."""
        df = self.unchecked(name, schema)
        if error := first_fault(df, name):
            raise SnapshotError(error)
        if incomplete_partitions := find_incomplete_partitions(
            df, name, self.written_files(name)
        ):
            raise SnapshotError(incomplete_partitions[0].fault)
        return df

    def written_files(self, name: str) -> dict[str, int]:
        """Return the expected file count for each folder of a table, if recorded."""
        return read_file_counts(self.location(name))

    def unchecked(self, name: str, schema: StructType) -> DataFrame:
        """Like :meth:`checked`, but skip file validation."""
        if not self.has(name):
            raise SnapshotError(f"table {name} is missing from {self.folder}")
        df = _scan(self.spark.read, [self.location(name)], name, schema)
        if get_input_bytes(df) == 0:
            raise SnapshotError(
                f"table {name} in {self.folder} has no data, and cannot be read as Parquet"
            )
        return df


class CatalogSnapshot(Snapshot):
    """A snapshot backed by tables or views in the session's catalog.

    ``prefix`` is prepended to each table name, e.g. ``warehouse.fleet.`` or ``src_``.
    """

    def __init__(self, spark: SparkSession, prefix: str, as_of: datetime):
        if as_of is None:
            raise SnapshotError(
                "a catalog does not record when its tables were copied; give as_of"
            )
        self.spark = spark
        self.as_of = as_of
        self.prepared_folder = None
        self._prefix = prefix
        self.record = {}
        self._shared = {}
        self._building = {}

    def __str__(self) -> str:
        return f"catalog tables {self._prefix}*"

    @property
    def _origin(self) -> str:
        return str(self)

    def location(self, name: str) -> Location:
        raise SnapshotError(
            f"this job works on the files of {name}, and so needs a snapshot folder"
        )

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._prefix + name)

    def undeclared(self, name: str) -> DataFrame:
        return self.spark.table(self._prefix + name)

    def written_files(self, name: str) -> dict[str, int]:
        return {}

    def unchecked(self, name: str, schema: StructType) -> DataFrame:
        if not self.has(name):
            raise SnapshotError(
                f"table {self._prefix}{name} is missing from the catalog"
            )
        df = self.undeclared(name)
        _validate_columns(self._prefix + name, schema, df.schema)
        partition_cols = _get_partition_columns(name)
        return df.select(
            *map(exact_column, schema.names),
            *(partition_cols if {*partition_cols} <= {*df.columns} else ()),
        )


class HistorySnapshot(Snapshot):
    """Successive snapshots of a server merged by :mod:`fleetlens.jobs.history`, up to the last completed load.

    Reads are pinned to the state at the time it was opened; later loads are not visible.
    """

    def record_file(self, load_no: int) -> Location:
        return self.folder / _LOADS / f"{load_no:06d}.json"

    def table_folder(self, name: str) -> Location:
        """Return the folder containing a table's parts, including superseded ones."""
        return self.folder / _PARTS / name

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given subfolders of :meth:`table_folder`."""
        folder = self.table_folder(name)
        schema = TABLES[name].schema
        if not parts:
            return create_empty_df(self.spark, schema)
        return _scan(
            self.spark.read.option("basePath", str(folder)),
            [folder / part for part in parts],
            name,
            schema,
        )

    def location(self, name: str) -> Location:
        raise SnapshotError(
            f"this job works on the files of {name}, and so needs a single copy rather than a history"
        )

    def has(self, name: str) -> bool:
        return name in self.record.get("parts", ())

    def written_files(self, name: str) -> dict[str, int]:
        """Return expected file counts for active parts only, since superseded ones may have been deleted."""
        active_parts = set(self.record["parts"][name])
        return {
            f"{load}/{folder}": file_count
            for load in {part.partition("/")[0] for part in active_parts}
            for folder, file_count in read_file_counts(
                self.table_folder(name) / load
            ).items()
            if load in active_parts or f"{load}/{folder}".rstrip("/") in active_parts
        }

    def unchecked(self, name: str, schema: StructType) -> DataFrame:
        if not self.has(name):
            raise SnapshotError(f"table {name} is missing from {self.folder}")
        return self.read_parts(name, self.record["parts"][name])

    def _read_record(self) -> dict:
        metadata_files = (self.folder / _LOADS).glob("*.json")
        return json.loads(metadata_files[-1].read_text()) if metadata_files else {}


Source = PathLike | Snapshot


def open_snapshot(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> Snapshot:
    """Open the snapshot or history in a folder, or return ``source`` if it is already a snapshot."""
    if isinstance(source, Snapshot):
        return source
    is_history = all(
        (Location(spark, source) / name).exists() for name in (_LOADS, _PARTS)
    )
    return (HistorySnapshot if is_history else Snapshot)(spark, source, as_of)


def write_snapshot_metadata(
    folder: Location, as_of: datetime, server: str | None
) -> None:
    """Write a new snapshot's timestamp and source server, if known, to its metadata file."""
    (folder / METADATA_FILE).write_text(
        json.dumps({"as_of": as_of.isoformat(), "server": server})
    )


def _scan(
    reader: DataFrameReader, paths: Sequence[Location], name: str, schema: StructType
) -> DataFrame:
    """Read a table's Parquet files. The event log has a received-day column only when partitioned by day."""
    patterns = [path.pattern for path in paths]
    if name != EVENT_LOG_TABLE:
        return reader.schema(schema).parquet(*patterns)
    events_df = reader.schema(
        StructType([*schema, StructField(RECEIVED_DAY, DateType())])
    ).parquet(*patterns)
    return (
        events_df
        if set(PARTITION_COLUMNS) <= set(events_df.columns)
        else events_df.drop(RECEIVED_DAY)
    )


def _get_partition_columns(name: str) -> Sequence[str]:
    """Return the columns that a time-partitioned table has in addition to its declared schema."""
    if name in TABLE_DATE_COLUMNS:
        return [band_column_name(name)]
    return DAY_COLUMNS if name == EVENT_LOG_TABLE else []


def _drop_partition_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop the partition columns, which Spark appends even when given an explicit schema."""
    partition_cols = set(df.columns) - set(TABLES[name].schema.names)
    return df.drop(*partition_cols) if partition_cols else df


def _validate_columns(
    parent_name: str, expected_schema: StructType, actual_schema: StructType
) -> None:
    for field in expected_schema:
        column = f"{parent_name}.{field.name}"
        if field.name not in actual_schema.names:
            raise SnapshotError(f"column {column} is missing")
        expected_type = field.dataType
        actual_type = actual_schema[field.name].dataType
        if isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            _validate_columns(column, expected_type, actual_type)
        elif actual_type != expected_type:
            raise SnapshotError(
                f"column {column} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
