"""Merge successive snapshots of one server into a history, so reports can look beyond the server's event retention.

Data files are immutable. A load writes the table parts it changes to new folders, then commits by publishing one
record that lists the current folder of every part. Until the commit, readers see the previous load, and a failed load
has no visible effect. The event log is partitioned by day and arrival type, so a load rewrites only the latest days
and the small files of late-arriving events, regardless of history size. For an unpartitioned table with only inserts,
such as a dictionary, the new rows are appended as a new part. Any other change rewrites the table as one new part.
"""

import json
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.operators.bloom import bloom_prefilter
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.grouping import find_first_invalid_key
from fleetlens.operators.joins import fits_broadcast
from fleetlens.session import run_in_parallel
from fleetlens.sinks.tables import write_table
from fleetlens.sources.age_bands import TABLE_DATE_COLUMNS
from fleetlens.sources.event_days import (
    ARRIVAL,
    EVENT_DAY,
    EVENT_LOG_TABLE,
    day_partition_path,
    with_day_columns,
)
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import HistorySnapshot, Snapshot, SnapshotError
from fleetlens.storage.location import FolderInUseError, Location, PathLike

_LOAD_LOG_SCHEMA = "load_no int, table_name string, inserted_rows bigint, updated_rows bigint, retained_rows bigint, row_count bigint"

# Once a table has this many parts, the next load that inserts into it compacts them into one.
MAX_PARTS = 32


class _MergeResult(NamedTuple):
    """A table's part folders after a load, plus the merge row counts if the table has a key."""

    parts: list[str]
    inserted_rows: int | None = None
    updated_rows: int | None = None
    retained_rows: int | None = None


def merge_snapshot(
    copy: Snapshot, history: PathLike, server: str | None = None
) -> DataFrame:
    """Merge the snapshot ``copy`` into a history, which any query can then read as of that snapshot's ``as_of``.

    Keyed tables are upserted: a row is inserted if its key is new and updated if any column differs. Existing rows
    missing from the snapshot are retained. Tables without a key are overwritten. Returns these counts and each
    table's row count, tagged with the load number. Merging the same snapshot again changes no rows.

    A snapshot is rejected before any write if it is from another server, is older than the last load, or has a
    corrupt file or a null or duplicate key. ``server`` supplies the server name if the snapshot does not record it.
    """
    spark = copy.spark
    target = HistorySnapshot(copy.spark, history, copy.as_of)
    server = _validate_load_order(target, copy, server)
    run_in_parallel(spark, lambda name: _validate_table_key(copy, name), TABLES)
    target.folder.claim({"job": "history"})
    load_no = target.record.get("load_no", 0) + 1
    # Each attempt writes to unique folders, so leftovers from an earlier attempt are never read.
    load = _SnapshotLoad(target, copy, f"load={load_no:06d}_{uuid4().hex[:12]}")
    results = dict(zip(TABLES, run_in_parallel(spark, load.merge, TABLES)))
    row_counts = run_in_parallel(
        spark, lambda name: target.read_parts(name, results[name].parts).count(), TABLES
    )
    load_log = [
        (load_no, name, *results[name][1:], row_count)
        for name, row_count in zip(TABLES, row_counts)
    ]
    parts = {name: result.parts for name, result in results.items()}
    record = {
        "load_no": load_no,
        "as_of": copy.as_of.isoformat(),
        "server": server,
        "ledger": load_log,
        "parts": parts,
    }
    # If two loads run concurrently, the second to commit fails here and can be retried.
    target.record_file(load_no).write_text(json.dumps(record))
    return create_literal_df(spark, load_log, _LOAD_LOG_SCHEMA)


def list_superseded_folders(history: HistorySnapshot) -> list[Location]:
    """List folders the latest load does not reference. They are safe to delete once no load or older report is running."""
    active_parts = {name: set(parts) for name, parts in history.record["parts"].items()}
    return [
        history.table_folder(name) / part
        for name in TABLES
        for load_folder in history.table_folder(name).glob("load=*")
        for part in _list_load_parts(load_folder, name)
        if part not in active_parts[name]
    ]


def _validate_load_order(
    history: HistorySnapshot, copy: Snapshot, server: str | None
) -> str:
    """Check that the snapshot can be the history's next load, and return the server name."""
    if history.folder.glob("*.parquet"):
        raise FolderInUseError(
            f"{history.folder} holds tables of its own, and cannot also take a history"
        )
    if not (copy.server or server):
        raise SnapshotError(
            f"{copy} does not record which server it is a copy of; give its name"
        )
    server_names = sorted({history.server, copy.server, server} - {None})
    if len(server_names) > 1:
        raise SnapshotError(
            f"{history} is for one server, and cannot take {copy}: the names {server_names} differ"
        )
    if history.record and copy.as_of < (
        last_as_of := datetime.fromisoformat(history.record["as_of"])
    ):
        raise SnapshotError(
            f"{copy} is as of {copy.as_of}, and so older than the last load, as of {last_as_of}"
        )
    return server_names[0]


def _validate_table_key(copy: Snapshot, table_name: str) -> None:
    df = copy.table(table_name)
    key_columns = TABLES[table_name].key
    if key_columns and (invalid_key := find_first_invalid_key(df, key_columns)):
        raise SnapshotError(
            f"table {table_name} of {copy} has the null or repeated key {invalid_key}"
        )


def _list_load_parts(load_folder: Location, table_name: str) -> list[str]:
    """List the parts a load wrote for a table, as paths relative to the table folder."""
    if table_name != EVENT_LOG_TABLE:
        return [load_folder.name]
    day_folders = load_folder.glob(f"{EVENT_DAY}=*")
    return [
        f"{load_folder.name}/{day.name}/{part.name}"
        for day in day_folders
        for part in day.glob(f"{ARRIVAL}=*")
    ]


class _SnapshotLoad:
    """A single attempt to merge a snapshot, writing to ``folder_name`` under each table folder."""

    def __init__(self, history: HistorySnapshot, copy: Snapshot, folder_name: str):
        self._history = history
        self._copy = copy
        self._folder_name = folder_name

    def merge(self, table_name: str) -> _MergeResult:
        df = self._copy.table(table_name)
        key_columns = list(TABLES[table_name].key)
        if not key_columns:
            return _MergeResult(self._write(table_name, df))
        if not (parts := self._history.record.get("parts", {}).get(table_name)):
            return _MergeResult(self._write(table_name, df), df.count(), 0, 0)

        part_path = day_partition_path() if table_name == EVENT_LOG_TABLE else F.lit("")
        new_df = (
            with_day_columns(df) if table_name == EVENT_LOG_TABLE else df
        ).withColumn("part", part_path)
        old_df = self._history.stored(table_name).withColumn("part", part_path)
        changes = _compare(new_df, old_df, key_columns, df.columns)
        counts = (changes.inserted, changes.updated, old_df.count() - changes.matched)
        if not (changed_parts := {*changes.entered_parts, *changes.left_parts}):
            return _MergeResult(parts, *counts)
        if (
            table_name not in (EVENT_LOG_TABLE, *TABLE_DATE_COLUMNS)
            and not changes.updated
            and len(parts) < MAX_PARTS
        ):
            inserted_df = df.join(
                old_df.select(key_columns), key_columns, "left_anti"
            ).select(df.columns)
            return _MergeResult(parts + self._write(table_name, inserted_df), *counts)
        # Incoming rows outside the changed parts are already stored.
        is_changed = F.col("part").isin(sorted(changed_parts))
        retained_df = old_df.filter(is_changed).join(
            df.select(key_columns), key_columns, "left_anti"
        )
        new_parts = self._write(
            table_name,
            new_df.filter(is_changed)
            .select(df.columns)
            .union(retained_df.select(df.columns)),
        )
        return _MergeResult(
            [path for path in parts if path.partition("/")[2] not in changed_parts]
            + new_parts,
            *counts,
        )

    def _write(self, table_name: str, df: DataFrame) -> list[str]:
        load_folder = self._history.table_folder(table_name) / self._folder_name
        with load_folder.publishing() as staging_dir:
            write_table(df, table_name, staging_dir, self._copy.as_of)
        return _list_load_parts(load_folder, table_name)


def _compare(
    new_df: DataFrame, old_df: DataFrame, key_columns: list[str], columns: Sequence[str]
) -> Row:
    """Count inserted, updated and matched rows, and list the parts that gain or lose rows (at most two per day).

    Only keys and SHA-256 digests are shuffled, and old rows are prefiltered to roughly those still in the snapshot.
    Ids increase over time, so the key range filter avoids reading most of the others.
    """
    old_df = old_df.filter(
        F.col(key_columns[0]).between(
            *new_df.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
        )
    )
    if not fits_broadcast(old_df):
        old_df = bloom_prefilter(old_df, new_df, key_columns)
    digest = f"unhex(sha2(to_json(array({', '.join(f'string({name})' for name in columns)})), 256))"
    return (
        new_df.selectExpr(*key_columns, "part", f"{digest} AS digest")
        .join(
            old_df.selectExpr(
                *key_columns, "part AS old_part", f"{digest} AS old_digest"
            ),
            key_columns,
            "left",
        )
        .selectExpr(
            "count_if(old_digest IS NULL) AS inserted",
            "count_if(old_digest != digest) AS updated",
            "count(old_digest) AS matched",
            "collect_set(part) FILTER (WHERE old_digest IS DISTINCT FROM digest) AS entered_parts",
            "collect_set(old_part) FILTER (WHERE old_digest != digest) AS left_parts",
        )
        .first()
    )
