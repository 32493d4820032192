"""Three dry-run text reports on what pruning would delete."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs import headers
from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.plans.dictionaries import orphan_space
from fleetlens.plans.retention import (
    DELETED_INSTANCES_TABLE,
    EVENT_DEPENDENT_TABLES,
    FUNNEL_LABELS,
    deleted_instance_retention,
    dependent_event_retention,
    event_age_retention,
    event_log_extent,
    event_size_retention,
    file_purge_funnel,
    file_purge_ledger,
    instance_group_retention,
    stale_tracked_hosts,
)
from fleetlens.plans.settings import (
    NUMERIC_SETTINGS,
    VERSION_SETTINGS,
    retention_settings,
    get_cached_settings,
)
from fleetlens.sinks.text_report import (
    SectionContent,
    ResultSet,
    Section,
    format_value,
    write_text_report,
)
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import require_new_output_location


def daily_prune_report(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write a report of what each nightly prune step would delete and the settings it uses.

    Rows far past their cutoff indicate that a step has been failing. Returns the keep and delete counts per
    scope. Each scope is evaluated on the original tables, so scopes may overlap.
    """
    sections = [
        Section(retention_settings, _render_versions),
        Section(deleted_instance_retention, _render_deleted_instances),
        Section(instance_group_retention, _render_instance_groups),
        Section(file_purge_funnel, _render_file_purge),
        Section(file_purge_ledger, _render_purge_ledger),
        Section(event_age_retention, _render_events_by_age),
        Section(event_log_extent, _render_event_log_limits),
        Section(
            event_size_retention,
            lambda rows, snapshot: (
                [_build_action_counts("events", rows)] if rows else []
            ),
        ),
        Section(dependent_event_retention, _render_event_dependents),
        Section(stale_host_count, _render_stale_hosts),
    ]
    report_path = require_new_output_location(spark, output, "report.rpt")
    (
        _,
        deletions_df,
        groups_df,
        funnel_df,
        _,
        by_age_df,
        extent_df,
        by_size_df,
        dependents_df,
        hosts_df,
    ) = write_text_report(
        open_snapshot(spark, source), report_path, sections, timed=True
    )
    summary_exprs = (
        "if(section = 'summary', row_count, 0)",
        "if(label = 'DELETE', row_count, 0)",
    )
    delete_count_expr = "if(action = 'DELETE', row_count, 0)"
    all_files_expr, _, purgeable_expr = (
        f"if(label = '{label}', file_count, 0)" for label in FUNNEL_LABELS
    )
    scopes = {
        DELETED_INSTANCES_TABLE: (deletions_df, *summary_exprs),
        "antibody_instance_groups": (groups_df, *summary_exprs),
        "antibodies": (funnel_df, all_files_expr, purgeable_expr),
        "events_by_age": (by_age_df, *summary_exprs),
        "events_by_size": (
            union_by_name([extent_df.selectExpr("row_count AS events"), by_size_df]),
            "events",
            delete_count_expr,
        ),
        **{
            name: (
                dependents_df.filter(f"source_table = '{name}'"),
                "row_count",
                delete_count_expr,
            )
            for name in EVENT_DEPENDENT_TABLES
        },
        "tracked_hosts": (hosts_df, "hosts", "stale_hosts"),
    }
    counts_df = union_by_name(
        df.selectExpr(
            f"'{scope}' AS scope", f"{total_expr} AS total", f"{delete_expr} AS doomed"
        )
        for scope, (df, total_expr, delete_expr) in scopes.items()
    )
    zero_counts_df = create_literal_df(
        spark,
        [(scope, 0, 0) for scope in scopes],
        "scope string, total long, doomed long",
    )
    return (
        union_by_name([counts_df, zero_counts_df])
        .groupBy("scope")
        .agg(F.expr("sum(total) AS total_rows"), F.expr("sum(doomed) AS delete_rows"))
        .selectExpr("*", "total_rows - delete_rows AS keep_rows")
    )


def file_purge_report(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write a report of how many catalogued files are no longer on any host, and how many of those are purgeable."""
    report_path = require_new_output_location(spark, output, "report.rpt")
    (funnel_df,) = write_text_report(
        open_snapshot(spark, source),
        report_path,
        [Section(file_purge_funnel, _render_file_purge)],
    )
    return funnel_df


def dictionary_pruning_report(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write a report of how many paths and file names are orphaned, and the space that deleting them would free."""
    report_path = require_new_output_location(spark, output, "report.rpt")
    (space_df,) = write_text_report(
        open_snapshot(spark, source),
        report_path,
        [Section(orphan_space, _render_orphans)],
    )
    return space_df


def stale_host_count(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return a single row with the total ``hosts`` count and the ``stale_hosts`` count."""
    stale_count_df = stale_tracked_hosts(spark, snapshot).selectExpr("count(*)")
    return (
        snapshot.table("hostmain")
        .selectExpr("count(*) AS hosts")
        .withColumn("stale_hosts", stale_count_df.scalar())
    )


def _render_versions(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    (settings,) = rows
    yield ResultSet(
        ["name", "value"],
        [(code, settings[name]) for name, code in VERSION_SETTINGS.items()],
    )
    yield f"Rows deleted per chunk: [{format_value(settings.chunk_size)}]"


def _render_deleted_instances(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield from _render_title("Records of deleted file instances")
    yield from _render_retention_period(snapshot, "instance", "seconds")
    yield f"Where that setting is missing or negative, {NUMERIC_SETTINGS['event_seconds']} stands in."
    yield from _render_age_profile(DELETED_INSTANCES_TABLE, "date_deleted", rows)


def _render_instance_groups(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield from _render_title("Emptied install groups")
    yield from _render_retention_period(snapshot, "group", "seconds")
    yield from _render_age_profile(
        "antibody_instance_groups", "date_zero_file_count", rows
    )


def _render_file_purge(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield from _render_title("Files that are on no host")
    yield from _render_retention_period(snapshot, "file", "days")
    if get_cached_settings(snapshot).file_days == 0:
        yield f"Warning: {NUMERIC_SETTINGS['file_days']} is not defined (0), so the counts below take the cutoff as now."
    yield ResultSet.of(
        sorted(rows, key=lambda row: FUNNEL_LABELS.index(row.label)),
        headers.FILE_PURGE_FUNNEL,
    )


def _render_purge_ledger(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    formatted_rows = (
        row.asDict() | {"day": row.day and f"{row.day:%Y/%m/%d}"} for row in rows
    )
    yield ResultSet.of(
        sorted(formatted_rows, key=lambda row: row["day"] or ""),
        headers.FILE_PURGE_LEDGER,
    )


def _render_events_by_age(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield from _render_title("Events, by age")
    yield from _render_retention_period(snapshot, "event", "seconds")
    yield from _render_age_profile("events", "date_created", rows)


def _render_event_log_limits(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    (extent,) = rows
    yield from _render_title("Events, by the size of the log")
    yield f"Events: [{extent.row_count}], with ids from [{format_value(extent.min_event_id)}] to [{format_value(extent.max_event_id)}]"
    yield f"Threshold ({NUMERIC_SETTINGS['event_threshold']}): [{format_value(extent.threshold)}]"
    yield f"Percent to delete ({NUMERIC_SETTINGS['event_target']}): [{format_value(extent.percent)}]"
    if extent.is_too_large:
        yield f"New size: [{extent.new_size}], from event id [{format_value(extent.boundary_event_id)}] on"
    else:
        yield "The log is within its threshold or has none, so nothing would be deleted for size."


def _render_event_dependents(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield from _render_title("Records that go with aged events")
    if rows:
        yield f"Lowest event id that stays: [{format_value(rows[0].boundary_event_id)}]"
    for table_name in EVENT_DEPENDENT_TABLES:
        yield _build_action_counts(
            table_name, (row for row in rows if row.source_table == table_name)
        )


def _render_stale_hosts(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield from _render_title("Inventory of deleted, uninstalled and untracked hosts")
    for name in ("untracked_hours", "deleted_host_hours"):
        yield f"{NUMERIC_SETTINGS[name]}: [{get_cached_settings(snapshot)[name]}]"
    yield ResultSet.of(rows, headers.STALE_HOSTS)


def _render_orphans(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    orphan_counts = {row.table_name: row.orphaned_rows for row in rows}
    yield f"Count of orphaned PATH names: {orphan_counts['pathnames']:,} rows"
    yield f"Count of orphaned FILE names: {orphan_counts['filenames']:,} rows"
    yield ResultSet.of(
        sorted(rows, key=lambda row: -(row.used_kb or 0)), headers.ORPHAN_SPACE
    )


def _render_title(title: str) -> SectionContent:
    return ["", title, "=" * len(title)]


def _render_retention_period(
    snapshot: Snapshot, prefix: str, unit: str
) -> SectionContent:
    """Render the retention period and cutoff for a settings prefix such as ``event``."""
    settings = get_cached_settings(snapshot)
    setting_name = f"{prefix}_{unit}"
    if settings[setting_name] is None:
        yield f"Period ({NUMERIC_SETTINGS[setting_name]}): not defined"
        yield "No period is defined, so nothing would be deleted."
    else:
        yield f"Period ({NUMERIC_SETTINGS[setting_name]}): [{settings[setting_name]}] {unit}"
        yield f"Cutoff Date: [{format_value(settings[f'{prefix}_cutoff'])}]"


def _build_action_counts(
    table_name: str, rows: Iterable[Row], action: str = "action"
) -> ResultSet:
    return ResultSet(
        [f"Table: [{table_name}]", "count"],
        sorted((row[action], row.row_count) for row in rows),
    )


def _render_age_profile(
    table_name: str, time_column: str, rows: list[Row]
) -> SectionContent:
    def get_section_rows(name: str) -> list[Row]:
        return sorted(
            (row for row in rows if row.section == name),
            key=lambda row: row.label or "",
        )

    yield _build_action_counts(table_name, get_section_rows("summary"), action="label")
    yield ResultSet.of(
        get_section_rows("extremes"), {"label": f"Table: [{table_name}]", "moment": ""}
    )
    yield ResultSet.of(
        get_section_rows("daily"), {"label": time_column, "row_count": "Count"}
    )
