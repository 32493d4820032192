"""Server maintenance jobs, run against snapshots of the server's tables.

Each job claims its output folder and publishes each table there atomically. An interrupted job can be
rerun: existing tables are skipped and the rest are written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.frames import join_aggregates, union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.plans.details import INSTANCE_KEY
from fleetlens.plans.hosts import get_live_hosts
from fleetlens.plans.retention import (
    EVENT_DEPENDENT_TABLES,
    get_first_retained_event_id,
    is_expired_event,
)
from fleetlens.plans.vocabulary import UNSET_TIME
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import checkpoint, resolve_output_location

# Substring shared by the names of all side tables that hold queued inventory changes.
_QUEUE_TABLES = "temp_antibody_instances"


def _claim_job_folder(
    snapshot: Snapshot, output: PathLike | None, job_name: str
) -> Location:
    return resolve_output_location(snapshot.spark, output, job_name).claim(
        snapshot.job(job_name)
    )


def _store(
    df: DataFrame, folder: Location, table_name: str, *partition_columns: str
) -> DataFrame:
    """Write a table unless it already exists from an earlier run, then read it back."""
    table_path = folder / f"{table_name}.parquet"
    if not table_path.exists():
        with table_path.publishing() as staging_dir:
            df.write.partitionBy(*partition_columns).parquet(str(staging_dir))
    return df.sparkSession.read.schema(df.schema).parquet(table_path.pattern)


def pruned_event_store(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Split events and their dependent records into retained rows and an archive of expired rows.

    Both tables are partitioned by ``destination``, and events also by the day they were received.
    Returns the row count and event id range per table and destination, read back from the output.
    """
    snapshot = open_snapshot(spark, source)
    folder = _claim_job_folder(snapshot, output, "pruned_event_store")

    def destination_column(is_purged: Column) -> Column:
        return F.when(is_purged, "archived").otherwise("kept").alias("destination")

    received_day = F.expr("date(date_created) AS received_day")
    events_df = snapshot.events().select(
        "*", destination_column(is_expired_event(snapshot)), received_day
    )
    events_df = _store(events_df, folder, "agent_events", "destination", "received_day")
    boundary_id = F.lit(get_first_retained_event_id(snapshot)).cast("bigint")
    dependents_df = snapshot.side_table(*EVENT_DEPENDENT_TABLES).select(
        "*", destination_column(F.col("event_id") < boundary_id)
    )
    dependents_df = _store(dependents_df, folder, "holder_rows", "destination")
    written_dfs = [
        events_df.selectExpr("'agent_events' AS table_name", "destination", "event_id"),
        dependents_df.selectExpr(
            "source_table AS table_name", "destination", "event_id"
        ),
    ]
    return (
        union_by_name(written_dfs)
        .groupBy("table_name", "destination")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(event_id) AS min_event_id"),
            F.expr("max(event_id) AS max_event_id"),
        )
    )


def empty_group_marking(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write the group table with newly empty groups timestamped, so that a later prune can drop them."""
    snapshot = open_snapshot(spark, source)
    folder = _claim_job_folder(snapshot, output, "empty_group_marking")
    updated_df = checkpoint(mark_empty_groups(snapshot))
    _store(
        updated_df.drop("instance_rows", "marked"), folder, "antibody_instance_groups"
    )
    return updated_df.select(
        "antibody_instance_group_id", "instance_rows", "date_zero_file_count", "marked"
    )


def mark_empty_groups(snapshot: Snapshot) -> DataFrame:
    """Return groups with their ``instance_rows`` count. Empty groups with no timestamp get one and are ``marked``."""
    join_key = "antibody_instance_group_id"
    groups_df = snapshot.table("antibody_instance_groups")
    counts_df = (
        snapshot.table("antibody_instances")
        .groupBy(join_key)
        .agg(F.expr("count(*) AS instance_rows"))
    )
    emptied_at = F.when(F.col("marked"), timestamp_literal(snapshot.as_of)).otherwise(
        F.col("date_zero_file_count")
    )
    return (
        join_aggregates(groups_df, join_key, counts_df)
        .fillna(0, ["instance_rows"])
        .withColumn(
            "marked", F.expr("instance_rows = 0 AND date_zero_file_count IS NULL")
        )
        .withColumn("date_zero_file_count", emptied_at)
    )


def file_prevalence_refresh(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write the file catalogue with each file's live host count recomputed, and the date that count reached zero.

    Returns each file's old and new count, and whether it is ``present``, ``revived``, ``absent`` or ``vanished``.
    """
    snapshot = open_snapshot(spark, source)
    folder = _claim_job_folder(snapshot, output, "file_prevalence_refresh")
    catalogue_df = snapshot.table("antibodies")
    instances_df = snapshot.table("antibody_instances").select("host_id", "antibody_id")
    host_counts_df = (
        join_lookups(
            instances_df,
            Lookup(get_live_hosts(snapshot).select("host_id"), "host_id"),
            how="left_semi",
        )
        .groupBy("antibody_id")
        .agg(F.expr("count(DISTINCT host_id) AS hosts"))
    )
    is_present = F.expr("hosts IS NOT NULL")
    was_absent = F.col("date_zero_file_count") > timestamp_literal(UNSET_TIME)
    absent_since = F.when(was_absent, F.col("date_zero_file_count")).otherwise(
        timestamp_literal(snapshot.as_of)
    )
    updated_df = checkpoint(
        join_aggregates(catalogue_df, "antibody_id", host_counts_df).withColumns(
            {
                "previous_counter": F.col("usage_counter"),
                "usage_counter": F.zeroifnull("hosts"),
                "date_zero_file_count": F.when(~is_present, absent_since),
                "transition": F.when(is_present & was_absent, "revived")
                .when(is_present, "present")
                .when(was_absent, "absent")
                .otherwise("vanished"),
            }
        )
    )
    _store(updated_df.select(catalogue_df.columns), folder, "antibodies")
    return updated_df.select(
        "antibody_id",
        "previous_counter",
        "usage_counter",
        "date_zero_file_count",
        "transition",
    )


def inventory_queue_merge(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write the inventory with the server's queued additions and moves applied.

    Instances and changes with a null key column, and changes without a date, go to a quarantine table.
    """
    snapshot = open_snapshot(spark, source)
    folder = _claim_job_folder(snapshot, output, "inventory_queue_merge")
    instances_df = snapshot.table("antibody_instances")
    changes_df = snapshot.table("holder_rows").filter(
        F.col("source_table").contains(_QUEUE_TABLES)
    )
    has_full_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in INSTANCE_KEY))
    is_valid_change = has_full_key & F.expr("row_date IS NOT NULL")

    invalid_instances_df = instances_df.filter(~has_full_key).selectExpr(
        "*", "'antibody_instances' AS source_table"
    )
    quarantine_df = union_by_name(
        [invalid_instances_df, changes_df.filter(~is_valid_change)]
    )
    _store(
        quarantine_df.withColumn(
            "reason", F.when(has_full_key, "no_date").otherwise("no_place")
        ),
        folder,
        "quarantine",
    )
    return _store(
        apply_queued_changes(
            instances_df.filter(has_full_key), changes_df.filter(is_valid_change)
        ),
        folder,
        "inventory",
    )


def apply_queued_changes(instances_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply queued changes to instances in a single aggregation, returning one row per remaining instance key.

    Each change upserts an instance at its key, and a move also deletes the old key. The latest change
    per key takes precedence, and an upsert wins a tie with a delete.
    """
    upserts_df = changes_df.selectExpr(*INSTANCE_KEY, "row_date AS put_at")
    deletes_df = changes_df.dropna(
        subset=["other_pathname_id", "other_filename_id"]
    ).selectExpr(
        "host_id",
        "antibody_id",
        "other_pathname_id AS pathname_id",
        "other_filename_id AS filename_id",
        "row_date AS removed_at",
    )
    return (
        union_by_name(
            [
                instances_df.selectExpr(
                    *INSTANCE_KEY, "date_created", "true AS existed"
                ),
                upserts_df,
                deletes_df,
            ]
        )
        .groupBy(*INSTANCE_KEY)
        .agg(
            F.expr("bool_or(existed) AS existed"),
            F.expr("coalesce(min(date_created), min(put_at)) AS date_created"),
            F.expr("max(put_at) AS last_put"),
            F.expr("max(removed_at) AS last_removal"),
        )
        .filter("last_removal IS NULL OR last_put >= last_removal")
        .selectExpr(
            *INSTANCE_KEY,
            "CASE WHEN last_put IS NULL THEN 'kept' WHEN existed THEN 'updated' ELSE 'inserted' END AS status",
            "date_created",
        )
    )
