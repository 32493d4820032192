"""Health check bundle: writes all ten reports for one server and period to a single folder."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs import headers
from fleetlens.jobs.csv_reports import (
    UNAPPROVED_KEYWORD,
    approval_events_report,
    approval_metrics_report,
    block_analysis_report,
    database_error_report,
    rule_approvals_report,
    unapproved_file_report,
)
from fleetlens.jobs.load_report import fleet_load_report
from fleetlens.jobs.prune_reports import (
    daily_prune_report,
    dictionary_pruning_report,
    file_purge_report,
)
from fleetlens.operators.chunks import validate_row_cap
from fleetlens.operators.frames import create_literal_df
from fleetlens.period import Period
from fleetlens.plans.unapproved import DEFAULT_PERIOD_DAYS, DEFAULT_ROW_CAP
from fleetlens.session import run_in_parallel
from fleetlens.sinks.csv import read_export, write_csv
from fleetlens.sinks.text_report import summarize_error
from fleetlens.sources.console import validate_console_kinds, copy_console_exports
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import Snapshot, SnapshotError, Source, open_snapshot
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import resolve_output_location

log = logging.getLogger(__name__)

SCHEMA_CHECK_TABLE = "validation_schema"


@dataclass(frozen=True)
class Report:
    """Definition of a bundle report: the job that writes it, and how its output is named and read back."""

    job: Callable[..., DataFrame]
    # Keyword that the report tool looks for in the output name.
    keyword: str
    # Column-to-header mapping for a CSV report; None for a text report.
    headers: Mapping[str, str] | None = None
    # Default lookback window of a CSV report, in days.
    look_back: int | None = None
    # Column holding the event count, for reports whose rows aggregate several events.
    event_column: str | None = None

    @property
    def name(self) -> str:
        return self.job.__name__

    @property
    def file_format(self) -> str:
        return "csv" if self.headers else "rpt"


# Start the longest-running reports first so that the shorter ones run alongside them.
REPORTS = (
    Report(
        unapproved_file_report,
        UNAPPROVED_KEYWORD,
        headers.UNAPPROVED_FILES,
        DEFAULT_PERIOD_DAYS,
    ),
    Report(daily_prune_report, "Daily Prune"),
    Report(approval_events_report, "Approval Events", headers.APPROVAL_EVENTS, 14),
    Report(database_error_report, "Database Errors", headers.ERROR_CONTEXT, 7),
    Report(
        block_analysis_report,
        "Block Analysis",
        headers.BLOCK_ANALYSIS,
        14,
        "event_count",
    ),
    Report(
        approval_metrics_report,
        "Approval Metrics",
        headers.APPROVAL_METRICS,
        28,
        "unapproved_events",
    ),
    Report(fleet_load_report, "Fleet Load"),
    Report(dictionary_pruning_report, "FilePath Pruning"),
    Report(
        rule_approvals_report,
        "Rule Analysis",
        headers.RULE_APPROVALS,
        28,
        "event_count",
    ),
    Report(file_purge_report, "Purge Antibodies"),
)


@dataclass(frozen=True)
class Outcome:
    """Result of one attempt at a report: ``written``, ``kept`` from an earlier attempt, or ``failed``."""

    report: str
    file_format: str
    status: str
    output_name: str
    period_start: datetime | None
    row_count: int | None = None
    event_total: int | None = None
    error: str | None = None


_OUTCOME_SCHEMA = (
    "report string, file_format string, status string, output_name string, period_start timestamp_ntz,"
    " row_count bigint, event_total bigint, error string"
)


def resolve_report_keywords(
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each report name to the keyword used in its output name, applying any overrides."""
    keywords = {report.name: report.keyword for report in REPORTS} | dict(
        overrides or {}
    )
    if len(keywords) > len(REPORTS):
        raise ValueError(
            f"keywords can only be given for {[report.name for report in REPORTS]}"
        )
    if len(set(keywords.values())) < len(REPORTS):
        raise ValueError("no two reports may have the same keyword")
    return keywords


class ReportBundle:
    """A report folder tied to one snapshot and one set of options. Reusing it with any other is rejected.

    ``look_backs`` overrides the lookback days of CSV reports by name. ``period`` and ``row_cap`` apply to the
    unapproved file report, and ``include_allowed`` keeps allowed events in the block analysis. ``limit`` caps the
    row count of the approval events and database errors reports. ``keywords`` overrides the keywords used in output
    names. All options are validated before anything is written.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        output: PathLike,
        *,
        look_backs: Mapping[str, int] | None = None,
        period: Period | None = None,
        row_cap: int = DEFAULT_ROW_CAP,
        include_allowed: bool = False,
        limit: int | None = None,
        legacy_quotes: bool = False,
        keywords: Mapping[str, str] | None = None,
    ):
        validate_row_cap(row_cap)
        if limit is not None:
            _validate_positive_int("the limit", limit)
        self._keywords = resolve_report_keywords(keywords)
        days = _resolve_lookback_days(look_backs or {}, snapshot.as_of)
        periods = {
            job: Period.ending(snapshot.as_of, look_back)
            for job, look_back in days.items()
        }
        if period is not None:
            if period.end is None or unapproved_file_report.__name__ in (
                look_backs or {}
            ):
                raise ValueError(
                    "give the unapproved file report either a look-back or a period with an end"
                )
            periods[unapproved_file_report] = period
        if not any(map(snapshot.has, TABLES)):
            raise SnapshotError(f"there is no snapshot at {snapshot}")

        self._snapshot = snapshot
        self._periods = periods
        quoting = {"legacy_quotes": legacy_quotes}
        self._options = {
            unapproved_file_report: {
                "period": periods[unapproved_file_report],
                "row_cap": row_cap,
                **quoting,
            },
            block_analysis_report: {
                "period": periods[block_analysis_report],
                "include_allowed": include_allowed,
            },
            approval_events_report: {
                "days": days[approval_events_report],
                "limit": limit,
                **quoting,
            },
            database_error_report: {
                "days": days[database_error_report],
                "limit": limit,
            },
            approval_metrics_report: {"days": days[approval_metrics_report]},
            rule_approvals_report: {"days": days[rule_approvals_report]},
        }
        job_options = {job.__name__: options for job, options in self._options.items()}
        self.folder = Location(snapshot.spark, output).claim(
            snapshot.job("bundle", **job_options, keywords=self._keywords)
        )

    def collect(self, parallel_reports: int = 4) -> list[Outcome]:
        """Write the reports that are still missing. A failed report is recorded and does not stop the others."""
        outcomes = run_in_parallel(
            self._snapshot.spark, self._attempt, REPORTS, parallel_reports
        )
        attempt_log = (
            self.folder / "_attempts" / f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}.json"
        )
        attempt_log.write_text(
            json.dumps([asdict(outcome) for outcome in outcomes], indent=2, default=str)
        )
        self._pass_on_schema_check()
        return outcomes

    def manifest(self) -> DataFrame:
        """Collect the reports and return one row per :class:`Outcome`, with status ``ok`` or ``failed``."""
        outcomes_df = create_literal_df(
            self._snapshot.spark, map(astuple, self.collect()), _OUTCOME_SCHEMA
        )
        return outcomes_df.withColumn(
            "status", F.expr("if(status = 'failed', status, 'ok')")
        )

    def _pass_on_schema_check(self) -> None:
        """Export the server's schema validation results unchanged, if the snapshot has that optional table."""
        target = self.folder / f"{SCHEMA_CHECK_TABLE}.csv"
        if self._snapshot.has(SCHEMA_CHECK_TABLE) and not target.exists():
            schema_check_df = self._snapshot.undeclared(SCHEMA_CHECK_TABLE)
            column_headers = {
                f"column_{index}": header
                for index, header in enumerate(schema_check_df.columns)
            }
            write_csv(schema_check_df.toDF(*column_headers), target, column_headers)

    def _attempt(self, report: Report) -> Outcome:
        name = f"{self._keywords[report.name]}_{self._snapshot.as_of:%Y%m%d_%H%M%S}.{report.file_format}"
        target = self.folder / name
        start = self._periods[report.job].start if report.look_back else None
        try:
            status = "kept" if target.exists() else "written"
            if status == "written":
                log.info("Running %s", report.name)
                self._write(report, target)
            totals = _count_exported_rows(report, target) if report.headers else ()
        except Exception as error:
            log.error("%s failed: %s", report.name, summarize_error(error))
            log.debug("Trace of the failure of %s", report.name, exc_info=True)
            return Outcome(
                report.name,
                report.file_format,
                "failed",
                name,
                start,
                error=summarize_error(error),
            )
        return Outcome(report.name, report.file_format, status, name, start, *totals)

    def _write(self, report: Report, target: Location) -> None:
        # Chunks are written incrementally, so stage them in a hidden folder from which a retry can resume.
        is_chunked = report.job is unapproved_file_report
        output = self.folder / "_incomplete" / target.name if is_chunked else target
        report.job(
            self._snapshot.spark,
            self._snapshot,
            output,
            **self._options.get(report.job, {}),
        )
        if is_chunked:
            output.rename_to(target)


def _resolve_lookback_days(
    overrides: Mapping[str, int], as_of: datetime
) -> dict[Callable, int]:
    reports = [report for report in REPORTS if report.look_back]
    if overrides.keys() - (names := [report.name for report in reports]):
        raise ValueError(f"look-backs can only be given for {names}")
    for name, days in overrides.items():
        _validate_positive_int(f"the look-back of {name}", days)
        if days >= (as_of - datetime.min).days:
            raise ValueError(
                f"the look-back of {name} goes beyond the start of the calendar"
            )
    return {
        report.job: overrides.get(report.name, report.look_back) for report in reports
    }


def _validate_positive_int(label: str, value: object) -> None:
    if not isinstance(value, int) or value < 1:
        raise ValueError(f"{label} must be a whole number of at least 1, not {value!r}")


def _count_exported_rows(report: Report, export: Location) -> tuple[int, int | None]:
    """Return an export's row count and event total. The total is None if the report has no event column."""
    event_total_expr = (
        f"coalesce(sum(bigint({report.event_column})), 0)"
        if report.event_column
        else "NULL"
    )
    return tuple(
        read_export(export, report.headers)
        .selectExpr("count(*)", event_total_expr)
        .first()
    )


def collect_report_bundle(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    look_backs: Mapping[str, int] | None = None,
    period: Period | None = None,
    row_cap: int = DEFAULT_ROW_CAP,
    include_allowed: bool = False,
    console_exports: Mapping[str, PathLike | None] | None = None,
) -> DataFrame:
    """Write all ten reports to one folder and return its manifest, with each report marked ``ok`` or ``failed``.

    Rerunning with the same ``output`` writes only the missing reports. ``row_count`` is the number of records
    read back from a CSV report. See :class:`ReportBundle` for details of these options and for additional ones.
    """
    validate_console_kinds(console_exports or {})
    options = {
        "look_backs": look_backs,
        "period": period,
        "row_cap": row_cap,
        "include_allowed": include_allowed,
    }
    bundle = ReportBundle(
        open_snapshot(spark, source),
        resolve_output_location(spark, output, "bundle"),
        **options,
    )
    copy_console_exports(console_exports or {}, bundle.folder)
    return bundle.manifest().select(
        "report", "file_format", "status", "row_count", "output_name"
    )
