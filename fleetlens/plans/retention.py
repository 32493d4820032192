"""Dry runs of the server's nightly prune. Each reports what a step would delete without modifying any table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import has_mask
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.frames import join_aggregates, create_literal_df, union_by_name
from fleetlens.period import Period
from fleetlens.plans.hosts import get_inventory_sizes
from fleetlens.plans.settings import get_cached_settings
from fleetlens.plans.vocabulary import UNINSTALLED_MASK, UNSET_TIME
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot

DELETED_INSTANCES_TABLE = "antibody_instances_deleted"

# Side tables whose rows are deleted along with their parent event.
EVENT_DEPENDENT_TABLES = ("event_rule_events", "alert_event_data")

# Tables whose references prevent a file from being purged, mapped to their columns in file_purge_ledger.
FILE_REFERENCE_TABLES = {
    "file_rules": "file_rules",
    "antibody_groups": "ab_groups",
    "antibody_instance_groups": "ab_instance_groups",
    "antibody_instances_snapshots": "ab_instances_snapshots",
}

# Labels for the stages of the file purge funnel, from all files down to purgeable files.
FUNNEL_LABELS = (
    "Total row count",
    "0 prev count",
    "0 prev count that meet the criterion",
)


def prune_action(should_delete: Column) -> Column:
    """Return ``DELETE`` where the condition is true, and ``KEEP`` where it is false or null."""
    return F.when(should_delete, "DELETE").otherwise("KEEP").alias("action")


def is_expired_event(snapshot: Snapshot) -> Column:
    """Return whether an event is past retention, based on its received time because agent clocks are unreliable."""
    return F.col("date_created") < timestamp_literal(
        get_cached_settings(snapshot).event_cutoff
    )


def is_expired_deletion(snapshot: Snapshot) -> Column:
    """Return whether a ``holder_rows`` row is a deleted-instance record past its retention period."""
    is_expired = F.col("row_date") < timestamp_literal(
        get_cached_settings(snapshot).instance_cutoff
    )
    return (F.col("source_table") == DELETED_INSTANCES_TABLE) & is_expired


def is_purgeable_group(snapshot: Snapshot) -> Column:
    """Return whether a group is empty and either expired or of ``group_type <= 1``. Excludes placeholder group 0."""
    is_expired = F.col("date_zero_file_count") < timestamp_literal(
        get_cached_settings(snapshot).group_cutoff
    )
    is_empty = F.expr(
        "date_zero_file_count IS NOT NULL AND antibody_instance_group_id != 0"
    )
    return is_empty & (F.expr("group_type <= 1") | is_expired)


def build_retention_profile(
    df: DataFrame, time_col: str, should_delete: Column
) -> DataFrame:
    """Compute the keep/delete ``summary``, min/max timestamps (``extremes``) and ``daily`` counts in one scan."""
    daily_stats = df.groupBy(
        F.expr(f"date({time_col}) AS day"), prune_action(should_delete)
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr(f"min({time_col}) AS earliest"),
        F.expr(f"max({time_col}) AS latest"),
    )
    sections = daily_stats.selectExpr(f"""stack(4,
            'summary', action, rows, NULL, NULL,
            'extremes', 'Max {time_col}', NULL, NULL, latest,
            'extremes', 'Min {time_col}', NULL, earliest, NULL,
            'daily', replace(string(day), '-', '/'), rows, NULL, NULL
        ) AS (section, label, rows, earliest, latest)""")
    min_max_labels = [("extremes", f"Max {time_col}"), ("extremes", f"Min {time_col}")]
    placeholder_rows = create_literal_df(
        df.sparkSession, min_max_labels, "section string, label string"
    )
    return (
        union_by_name([sections, placeholder_rows])
        .groupBy("section", "label")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("coalesce(min(earliest), max(latest)) AS moment"),
        )
    )


def deleted_instance_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count expired and retained deleted-instance records, with their date range and daily distribution."""
    snapshot = open_snapshot(spark, source)
    records = snapshot.side_table(DELETED_INSTANCES_TABLE).selectExpr(
        "*", "row_date AS date_deleted"
    )
    return build_retention_profile(
        records, "date_deleted", is_expired_deletion(snapshot)
    )


def instance_group_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the empty groups that would be purged: ``group_type <= 1`` at once, others once expired, never group 0."""
    snapshot = open_snapshot(spark, source)
    groups = snapshot.table("antibody_instance_groups")
    return build_retention_profile(
        groups, "date_zero_file_count", is_purgeable_group(snapshot)
    )


def event_age_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count expired and retained events, with their date range and daily distribution."""
    snapshot = open_snapshot(spark, source)
    return build_retention_profile(
        snapshot.events(), "date_created", is_expired_event(snapshot)
    )


def event_log_extent(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the event log's size and id range, and its size and lowest id after size-based pruning."""
    snapshot = open_snapshot(spark, source)
    settings = get_cached_settings(snapshot)
    limits = {"threshold": settings.event_threshold, "percent": settings.event_target}
    return (
        snapshot.events()
        .selectExpr(
            "count(*) AS row_count",
            "min(event_id) AS min_event_id",
            "max(event_id) AS max_event_id",
        )
        .withColumns(
            {name: F.lit(value).cast("bigint") for name, value in limits.items()}
        )
        .selectExpr(
            "*",
            "(CAST(threshold AS DECIMAL(19, 0)) * (100 - percent)) div 100 AS new_size",
        )
        .selectExpr(
            "*",
            "max_event_id - new_size AS boundary_event_id",
            "(threshold != 0 AND percent > 0 AND percent <= 100 AND row_count > threshold) IS TRUE AS is_too_large",
        )
    )


def event_size_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the events that size-based pruning would delete. Returns no rows if the log is within its threshold.

    The server prunes by id, so gaps in the id sequence leave fewer events than the target size.
    """
    snapshot = open_snapshot(spark, source)
    log_stats = event_log_extent(spark, snapshot).first()
    return _count_by_event_boundary(
        snapshot.events().filter(F.lit(log_stats.is_too_large)),
        log_stats.boundary_event_id,
    )


def get_first_retained_event_id(snapshot: Snapshot) -> int | None:
    """Return the lowest id of any event received after the cutoff. Dependent records below this id are pruned."""
    if (cutoff := get_cached_settings(snapshot).event_cutoff) is None:
        return None
    retained_events = snapshot.received(Period(cutoff)).filter(
        F.col("date_created") > timestamp_literal(cutoff)
    )
    return retained_events.agg(F.min("event_id")).first()[0]


def dependent_event_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rule and alert records that would be deleted along with expired events."""
    snapshot = open_snapshot(spark, source)
    return _count_by_event_boundary(
        snapshot.side_table(*EVENT_DEPENDENT_TABLES),
        get_first_retained_event_id(snapshot),
        "source_table",
    )


def _count_by_event_boundary(
    df: DataFrame, boundary_event_id: int | None, *group_cols: str
) -> DataFrame:
    boundary = F.lit(boundary_event_id).cast("bigint")
    counts = df.groupBy(*group_cols, prune_action(F.col("event_id") < boundary)).agg(
        F.expr("count(*) AS row_count")
    )
    return counts.withColumn("boundary_event_id", boundary)


def _get_zero_prevalence_files(snapshot: Snapshot) -> DataFrame:
    """Return files marked as no longer on any host, with their reference count from each referencing table.

    The ``UNSET_TIME`` sentinel counts as past the cutoff, but not as a real zero-prevalence date.
    """
    groups_table = "antibody_instance_groups"
    side_table_refs = snapshot.side_table(
        *(name for name in FILE_REFERENCE_TABLES if name != groups_table)
    )
    group_refs = snapshot.table(groups_table).selectExpr(
        "antibody_id", f"'{groups_table}' AS source_table"
    )
    references = union_by_name([side_table_refs.select(group_refs.columns), group_refs])
    reference_counts = references.groupBy("antibody_id").agg(
        F.expr("true AS is_held"),
        *(
            F.expr(f"count_if(source_table = '{table}') AS {column}")
            for table, column in FILE_REFERENCE_TABLES.items()
        ),
    )
    zero_prevalence_time = F.col("date_zero_file_count")
    return (
        snapshot.table("antibodies")
        .filter(zero_prevalence_time.isNotNull())
        .select(
            "antibody_id",
            F.to_date(zero_prevalence_time).alias("day"),
            (zero_prevalence_time > timestamp_literal(UNSET_TIME)).alias("is_dated"),
            (
                zero_prevalence_time
                < timestamp_literal(get_cached_settings(snapshot).file_cutoff)
            ).alias("is_past_cutoff"),
        )
        .join(reference_counts, "antibody_id", "left")
        .withColumn("is_purgeable", F.expr("is_past_cutoff AND is_held IS NULL"))
    )


def get_purgeable_files(snapshot: Snapshot) -> DataFrame:
    """Return the ``antibody_id`` of each unreferenced file that has had zero prevalence for the retention period."""
    return (
        _get_zero_prevalence_files(snapshot)
        .filter("is_purgeable")
        .select("antibody_id")
    )


def file_purge_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count all files, zero-prevalence files, and purgeable (expired and unreferenced) files."""
    snapshot = open_snapshot(spark, source)
    counts = union_by_name(
        [
            snapshot.table("antibodies").selectExpr("true AS is_file"),
            _get_zero_prevalence_files(snapshot),
        ]
    ).selectExpr("count_if(is_file)", "count_if(is_dated)", "count_if(is_purgeable)")
    return counts.toDF(*FUNNEL_LABELS).unpivot([], None, "label", "file_count")


def file_purge_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """For each day with new files, count them and summarize the files that reached zero prevalence that day.

    The reference count columns show what prevents those files from being purged. ``totals`` is always 0; the
    report tool expects the column.
    """
    snapshot = open_snapshot(spark, source)
    files_df = snapshot.table("antibodies")
    created_counts = files_df.groupBy(F.expr("date(creation_date) AS day")).agg(
        F.expr("count(*) AS files_created")
    )
    zero_prevalence_counts = (
        _get_zero_prevalence_files(snapshot)
        .groupBy("day")
        .agg(
            F.expr("count_if(is_past_cutoff) AS past_cutoff"),
            F.expr("count_if(is_purgeable) AS purgeable"),
            *(
                F.expr(f"sum({column}) FILTER (WHERE is_dated) AS {column}")
                for column in FILE_REFERENCE_TABLES.values()
            ),
        )
    )
    return (
        join_aggregates(created_counts, "day", zero_prevalence_counts)
        .fillna(0)
        .selectExpr("*", "0L AS totals")
    )


def file_purge_fallout(spark: SparkSession, source: Source) -> DataFrame:
    """For each table and column, count the rows that reference a purgeable file and would be orphaned by the purge.

    Any ``antibody_instances`` rows are a warning sign: those files are marked zero-prevalence but are still on hosts.
    """
    snapshot = open_snapshot(spark, source)

    def get_file_references(table_name: str, label_expr: str) -> DataFrame:
        df = snapshot.table(table_name)
        stack_args = [
            f"'{column}', {column}"
            for column in df.columns
            if column.endswith("antibody_id")
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, antibody_id)"
        return df.selectExpr(f"{label_expr} AS table_name", stack_expr)

    references = [
        get_file_references("agent_events", "'agent_events'"),
        get_file_references("antibody_instances", "'antibody_instances'"),
        get_file_references("holder_rows", "source_table"),
    ]
    return (
        union_by_name(references)
        .groupBy("table_name", "column_name", "antibody_id")
        .count()
        .join(get_purgeable_files(snapshot), "antibody_id", "left_semi")
        .groupBy("table_name", "column_name")
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS file_count"))
    )


def stale_tracked_hosts(spark: SparkSession, source: Source) -> DataFrame:
    """Return hosts whose inventory would be purged because they were untracked, deleted or uninstalled too long ago."""
    snapshot = open_snapshot(spark, source)
    settings = get_cached_settings(snapshot)

    def is_expired(time_col: str, retention_hours: int, if_null: bool) -> Column:
        """Return whether ``time_col`` is past retention. A negative ``retention_hours`` disables the check."""
        if retention_hours < 0:
            return F.lit(False)
        hour = timedelta(hours=1)
        cutoff = snapshot.as_of - hour * min(
            retention_hours, (snapshot.as_of - datetime.min) // hour
        )
        return F.coalesce(F.col(time_col) < timestamp_literal(cutoff), F.lit(if_null))

    reasons = {
        "by_policy": is_expired(
            "date_tracking_disabled", settings.untracked_hours, if_null=False
        ),
        "by_deletion": F.expr("deleted = 1")
        & is_expired("delete_date", settings.deleted_host_hours, if_null=True),
        "by_uninstall": has_mask("upgrade_state", UNINSTALLED_MASK)
        & is_expired("uninstall_date", settings.deleted_host_hours, if_null=True),
    }
    return (
        snapshot.table("hostmain")
        .withColumns(reasons)
        .select("host_id", *reasons)
        .fillna(False)
        .filter(" OR ".join(reasons))
        .join(get_inventory_sizes(snapshot), "host_id")
    )
