"""The six single-table reports exported as CSV. Each job returns its rows as a typed DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.text import fold
from fleetlens.jobs import headers
from fleetlens.operators.chunks import WindowBisector, validate_row_cap
from fleetlens.period import Period
from fleetlens.plans.agent_errors import error_context
from fleetlens.plans.approvals import (
    approval_events,
    approval_metrics,
    rule_approvals_daily,
)
from fleetlens.plans.enforcement import block_analysis
from fleetlens.plans.unapproved import (
    DEFAULT_ROW_CAP,
    VENDOR_COLUMNS,
    get_default_period,
    enrich_candidates,
    materialize_candidates,
)
from fleetlens.sinks.chunked import ChunkedExport
from fleetlens.sinks.csv import wrap_in_literal_quotes, write_csv
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import (
    checkpoint,
    require_new_output_location,
    resolve_output_location,
)

# File name keyword that the report tool uses to identify chunks of the unapproved file report.
UNAPPROVED_KEYWORD = "Unapproved Files"

# Free-text columns that the legacy export format wraps in an extra pair of quotes.
LEGACY_QUOTED_COLUMNS = (
    "process_full",
    "file_path",
    "file_name_short",
    "file_name_full",
    *VENDOR_COLUMNS,
    "param1",
    "param2",
    "param3",
    "command_line",
)


def approval_metrics_report(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    days: int = 28,
) -> DataFrame:
    """Export each live host's status and approval coverage, sorted by ascending global approval ratio."""
    target = require_new_output_location(spark, output, "export")
    metrics_df = checkpoint(approval_metrics(spark, source, days=days))
    write_csv(
        metrics_df.orderBy("global_ratio", "host_id"), target, headers.APPROVAL_METRICS
    )
    return metrics_df


def rule_approvals_report(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    days: int = 28,
) -> DataFrame:
    """Export the daily count of files approved by each rule."""
    target = require_new_output_location(spark, output, "export")
    counts_df = checkpoint(rule_approvals_daily(spark, source, days=days))
    write_csv(
        counts_df.withColumn("day", F.date_format("day", "MM/dd/yyyy")),
        target,
        headers.RULE_APPROVALS,
    )
    return counts_df


def block_analysis_report(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    period: Period | None = None,
    include_allowed: bool = False,
) -> DataFrame:
    """Export the daily counts of enforcement events by outcome, cause and file."""
    target = require_new_output_location(spark, output, "export")
    blocks_df = checkpoint(
        block_analysis(spark, source, period=period, include_allowed=include_allowed)
    )
    write_csv(blocks_df, target, headers.BLOCK_ANALYSIS)
    return blocks_df


def approval_events_report(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    days: int = 14,
    limit: int | None = None,
    legacy_quotes: bool = False,
) -> DataFrame:
    """Export the files approved by custom rules, newest first.

    All rows are exported unless a ``limit`` is given (typically 300,000).
    """
    target = require_new_output_location(spark, output, "export")
    events_df = _limit_rows(
        approval_events(spark, source, days=days), _latest_first_order(), limit
    )
    write_csv(
        _apply_legacy_quotes(events_df, legacy_quotes),
        target,
        headers.APPROVAL_EVENTS,
        _latest_first_order(),
    )
    return events_df


def database_error_report(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    days: int = 7,
    limit: int | None = None,
) -> DataFrame:
    """Export the events around agent database errors, sorted by computer name and time.

    All rows are exported unless a ``limit`` is given, which drops the computers whose names sort last.
    """
    target = require_new_output_location(spark, output, "export")
    sort_keys = [
        fold("computer_name"),
        "event_time",
        "event_id",
        "local_state",
        "executed",
    ]
    events_df = _limit_rows(error_context(spark, source, days=days), sort_keys, limit)
    write_csv(events_df, target, headers.ERROR_CONTEXT, sort_keys)
    return events_df


def unapproved_file_report(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    period: Period | None = None,
    row_cap: int = DEFAULT_ROW_CAP,
    legacy_quotes: bool = False,
) -> DataFrame:
    """Export new unapproved files with their best-matching rules, one CSV file per time window.

    Each window holds at most ``row_cap`` candidates. If a five-minute window exceeds the cap, the job fails before
    writing anything. Rerunning with the same ``output`` writes only the missing files.
    """
    validate_row_cap(row_cap)
    snapshot = open_snapshot(spark, source)
    bisector = WindowBisector(period or get_default_period(snapshot))
    candidates = materialize_candidates(snapshot, bisector.period)
    folder = resolve_output_location(spark, output, "export")
    export = ChunkedExport(
        folder,
        UNAPPROVED_KEYWORD,
        bisector,
        bisector.plan(candidates.named, "event_time", row_cap),
    )
    export.require_fit()
    job_options = {
        "period": bisector.period,
        "row_cap": row_cap,
        "legacy_quotes": legacy_quotes,
    }
    folder.claim(snapshot.job("unapproved_file_report", **job_options))
    events_df = checkpoint(enrich_candidates(candidates, snapshot))
    export.write(
        _apply_legacy_quotes(events_df, legacy_quotes),
        "event_time",
        _latest_first_order(),
        headers.UNAPPROVED_FILES,
    )
    return events_df


def _latest_first_order() -> list[ColumnOrName]:
    """Return newest-first sort keys. An event has one row per instance, so instance columns break ties."""
    return [F.desc("event_time"), F.desc("event_id"), "local_state", "executed"]


def _limit_rows(
    df: DataFrame, sort_keys: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    return checkpoint(df if limit is None else df.orderBy(*sort_keys).limit(limit))


def _apply_legacy_quotes(df: DataFrame, legacy_quotes: bool) -> DataFrame:
    if not legacy_quotes:
        return df
    return df.withColumns(
        {
            name: wrap_in_literal_quotes(name)
            for name in LEGACY_QUOTED_COLUMNS
            if name in df.columns
        }
    )
