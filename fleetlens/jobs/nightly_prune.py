"""Run the server's full nightly prune against a snapshot.

The dry runs evaluate each step on the original tables. Here each step reads the output of the previous steps, so
deletes cascade: dropping a group removes its reference to its installer, and dropping rows can orphan paths and names.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs.maintenance import mark_empty_groups
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.plans.dictionaries import used_entries
from fleetlens.plans.retention import (
    DELETED_INSTANCES_TABLE,
    EVENT_DEPENDENT_TABLES,
    event_log_extent,
    get_first_retained_event_id,
    is_expired_deletion,
    is_expired_event,
    is_purgeable_group,
    get_purgeable_files,
    stale_tracked_hosts,
)
from fleetlens.plans.settings import NUMERIC_SETTINGS, get_cached_settings
from fleetlens.session import run_in_parallel
from fleetlens.sinks.tables import write_table
from fleetlens.sinks.text_report import format_value
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import (
    Snapshot,
    Source,
    open_snapshot,
    write_snapshot_metadata,
)
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import (
    materialize,
    require_new_output_location,
    scratch_scope,
)

# Log file in a pruned snapshot that records each step's row counts and settings.
PRUNE_LOG = "_prune.txt"

# Side tables whose rows are deleted when the file they reference is purged.
_FILE_DEPENDENT_TABLES = (DELETED_INSTANCES_TABLE, "alert_event_data")

_GROUPS_TABLE = "antibody_instance_groups"
_STEP_LOG_SCHEMA = "step_no int, table_name string, rows_before bigint, changed_rows bigint, rows_after bigint"


class _PruneStep(NamedTuple):
    """A transformation of one table and the settings it uses. Rows it updates are flagged in a ``marked`` column."""

    title: str
    table: str
    apply: Callable[["_Prune", DataFrame], DataFrame]
    settings: tuple[str, ...] = ()


def _drop_matching_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


class _Prune:
    """Runs the prune steps and tracks table state. Each table is written once, after the last step that changes it."""

    def __init__(self, snapshot: Snapshot, folder: Location):
        self._state = snapshot
        self._pruned = Snapshot(snapshot.spark, folder, snapshot.as_of)
        self._purged_files: DataFrame | None = None

    def run(self) -> list[tuple[int, str, int, int, int]]:
        spark = self._state.spark
        last_steps = {step.table: step for step in self.STEPS}
        row_counts = dict(
            zip(
                TABLES,
                run_in_parallel(
                    spark, lambda name: self._state.table(name).count(), TABLES
                ),
            )
        )
        run_in_parallel(
            spark,
            lambda name: self._write(name, self._state.table(name)),
            TABLES.keys() - last_steps.keys(),
        )
        step_log = []
        for step_no, step in enumerate(self.STEPS, 1):
            df = step.apply(self, self._state.table(step.table))
            marked_count = df.filter("marked").count() if "marked" in df.columns else 0
            df = df.select(TABLES[step.table].schema.names)
            if step is last_steps[step.table]:
                df = self._write(step.table, df)
            rows_before, row_counts[step.table] = row_counts[step.table], df.count()
            step_log.append(
                (
                    step_no,
                    step.table,
                    rows_before,
                    rows_before - row_counts[step.table] + marked_count,
                    row_counts[step.table],
                )
            )
            self._state = self._state.replacing(step.table, df)
        return step_log

    def _write(self, table_name: str, df: DataFrame) -> DataFrame:
        write_table(
            df, table_name, self._pruned.location(table_name), self._pruned.as_of
        )
        return self._pruned.table(table_name)

    def _expire_deletions(self, side_tables_df: DataFrame) -> DataFrame:
        return _drop_matching_rows(side_tables_df, is_expired_deletion(self._state))

    def _date_groups(self, _: DataFrame) -> DataFrame:
        return materialize(mark_empty_groups(self._state))

    def _expire_groups(self, groups_df: DataFrame) -> DataFrame:
        return _drop_matching_rows(groups_df, is_purgeable_group(self._state))

    def _purge_files(self, files_df: DataFrame) -> DataFrame:
        self._purged_files = materialize(get_purgeable_files(self._state))
        return files_df.join(self._purged_files, "antibody_id", "left_anti")

    def _follow_files(self, side_tables_df: DataFrame) -> DataFrame:
        is_dependent = F.col("source_table").isin(*_FILE_DEPENDENT_TABLES)
        retained_df = join_lookups(
            side_tables_df.filter(is_dependent),
            Lookup(self._purged_files, "antibody_id"),
            how="left_anti",
        )
        return _drop_matching_rows(side_tables_df, is_dependent).unionByName(
            retained_df
        )

    def _expire_events(self, events_df: DataFrame) -> DataFrame:
        return _drop_matching_rows(events_df, is_expired_event(self._state))

    def _shorten_log(self, events_df: DataFrame) -> DataFrame:
        extent = event_log_extent(self._state.spark, self._state).first()
        return (
            _drop_matching_rows(events_df, F.col("event_id") < extent.boundary_event_id)
            if extent.is_too_large
            else events_df
        )

    def _follow_events(self, side_tables_df: DataFrame) -> DataFrame:
        boundary_id = F.lit(get_first_retained_event_id(self._state)).cast("bigint")
        return _drop_matching_rows(
            side_tables_df,
            F.col("source_table").isin(*EVENT_DEPENDENT_TABLES)
            & (F.col("event_id") < boundary_id),
        )

    def _untrack_hosts(self, instances_df: DataFrame) -> DataFrame:
        stale_hosts_df = materialize(
            stale_tracked_hosts(self._state.spark, self._state).select("host_id")
        )
        return join_lookups(
            instances_df, Lookup(stale_hosts_df, "host_id"), how="left_anti"
        )

    def _sweep_paths(self, _: DataFrame) -> DataFrame:
        return used_entries(self._state, "pathnames")

    def _sweep_names(self, _: DataFrame) -> DataFrame:
        return used_entries(self._state, "filenames")

    STEPS = (
        _PruneStep(
            "Deleted instances",
            "holder_rows",
            _expire_deletions,
            ("instance_seconds", "instance_cutoff"),
        ),
        _PruneStep(
            "Dating groups without instances", _GROUPS_TABLE, _date_groups, ("as_of",)
        ),
        _PruneStep(
            "Emptied groups",
            _GROUPS_TABLE,
            _expire_groups,
            ("group_seconds", "group_cutoff"),
        ),
        _PruneStep(
            "Files that are on no host",
            "antibodies",
            _purge_files,
            ("file_days", "file_cutoff"),
        ),
        _PruneStep(
            "Records of those files",
            "holder_rows",
            _follow_files,
            ("file_days", "file_cutoff"),
        ),
        _PruneStep(
            "Events, by age",
            "agent_events",
            _expire_events,
            ("event_seconds", "event_cutoff"),
        ),
        _PruneStep(
            "Events, by the size of the log",
            "agent_events",
            _shorten_log,
            ("event_threshold", "event_target"),
        ),
        _PruneStep(
            "Records of those events",
            "holder_rows",
            _follow_events,
            ("event_seconds", "event_cutoff"),
        ),
        _PruneStep(
            "Stale inventory",
            "antibody_instances",
            _untrack_hosts,
            ("untracked_hours", "deleted_host_hours"),
        ),
        _PruneStep("Orphaned paths", "pathnames", _sweep_paths),
        _PruneStep("Orphaned file names", "filenames", _sweep_names),
    )


def nightly_prune_run(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Run all eleven prune steps in order and write the result as a snapshot, with the event log partitioned by day.

    The folder is published only after all twelve tables are written, with each step's settings and cutoff in
    ``_prune.txt``. Returns each step's table, row counts before and after, and the number of rows deleted or marked.
    """
    snapshot = open_snapshot(spark, source)
    with require_new_output_location(
        spark, output, "pruned"
    ).publishing() as staging_dir, scratch_scope(spark):
        step_log, settings, lines = (
            _Prune(snapshot, staging_dir).run(),
            get_cached_settings(snapshot),
            [],
        )
        for step, (step_no, table_name, rows_before, changed_rows, _) in zip(
            _Prune.STEPS, step_log
        ):
            lines.append(
                f"{step_no}. {step.title}: {changed_rows} of {rows_before} rows of {table_name}"
            )
            lines += [
                f"   {NUMERIC_SETTINGS.get(name, name)}: {format_value(settings[name])}"
                for name in step.settings
            ]
        (staging_dir / PRUNE_LOG).write_text("".join(f"{line}\n" for line in lines))
        write_snapshot_metadata(staging_dir, snapshot.as_of, snapshot.server)
    return create_literal_df(spark, step_log, _STEP_LOG_SCHEMA)
