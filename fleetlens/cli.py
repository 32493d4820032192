"""Command-line interface. Run ``python -m fleetlens``, or ``spark-submit fleetlens/__main__.py`` on a cluster."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from fleetlens.jobs.assembly import assemble_snapshot, layout_from_json
from fleetlens.jobs.bundle import ReportBundle
from fleetlens.jobs.bundle_import import import_bundle, ingest_legacy_folder
from fleetlens.jobs.daily_counts import DailyCounts
from fleetlens.jobs.history import merge_snapshot
from fleetlens.jobs.preparation import snapshot_preparation
from fleetlens.operators.chunks import RowCapExceeded
from fleetlens.period import Period
from fleetlens.plans.unapproved import DEFAULT_PERIOD_DAYS, DEFAULT_ROW_CAP
from fleetlens.queries import QUERIES
from fleetlens.session import build_session
from fleetlens.sinks.text_report import IncompleteReport
from fleetlens.sources.console import copy_console_exports
from fleetlens.sources.database import Database, extract_snapshot
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import CatalogSnapshot, Snapshot, open_snapshot
from fleetlens.storage.location import Location
from fleetlens.streaming.approvals import FileSpread, RuleApprovals, RuleMatch
from fleetlens.streaming.blocks import BlockCounts, BlockSessions
from fleetlens.streaming.health import AgentHealth, ErrorContext
from fleetlens.streaming.intake import EventIngest, ResendDedup

log = logging.getLogger("fleetlens")

EXIT_OK = 0
EXIT_REPORT_FAILED = 1
EXIT_BAD_REQUEST = 2

# Jobs that continue after a partial failure, mapped to the status that marks a failure in their result.
FAILURE_STATUSES = {
    "collect_report_bundle": "failed",
    "unapproved_chunk_export": "too_large",
}

MONITORS = {
    "event_ingest": EventIngest,
    "resend_dedup": ResendDedup,
    "rule_approvals": RuleApprovals,
    "rule_match": RuleMatch,
    "file_spread": FileSpread,
    "block_counts": BlockCounts,
    "block_sessions": BlockSessions,
    "agent_health": AgentHealth,
    "error_context": ErrorContext,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.DEBUG if arguments.verbose else logging.INFO)
    try:
        return arguments.command(build_session(), arguments)
    except (IncompleteReport, RowCapExceeded) as error:
        log.error("%s", error, exc_info=arguments.verbose)
        return EXIT_REPORT_FAILED
    except (ValueError, FileExistsError) as error:
        log.error("%s", error, exc_info=arguments.verbose)
        return EXIT_BAD_REQUEST


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> Snapshot:
    if arguments.catalog is not None:
        snapshot = CatalogSnapshot(spark, arguments.catalog, arguments.as_of)
    else:
        snapshot = open_snapshot(spark, arguments.source, arguments.as_of)
    return (
        snapshot
        if arguments.prepared is None
        else snapshot.prepared_in(arguments.prepared)
    )


def _run_collect(spark: SparkSession, arguments: argparse.Namespace) -> int:
    snapshot = _snapshot(spark, arguments)
    end = arguments.end or snapshot.as_of
    period = Period(arguments.start or end - timedelta(days=DEFAULT_PERIOD_DAYS), end)
    if arguments.parallel_reports < 1:
        raise ValueError("at least one report must run at a time")
    bundle = ReportBundle(
        snapshot,
        arguments.output,
        look_backs=dict(arguments.look_back),
        period=period if arguments.start or arguments.end else None,
        row_cap=arguments.row_cap,
        include_allowed=arguments.include_allowed,
        limit=arguments.limit,
        legacy_quotes=arguments.legacy_quotes,
        keywords=dict(arguments.keyword),
    )
    exports = {
        "Computers": arguments.computers_export,
        "CustomRules": arguments.custom_rules_export,
    }
    copy_console_exports(exports, bundle.folder)
    outcomes = bundle.collect(arguments.parallel_reports)
    for outcome in outcomes:
        row_count_suffix = (
            "" if outcome.row_count is None else f" ({outcome.row_count} rows)"
        )
        print(f"{outcome.status:8}{outcome.output_name}{row_count_suffix}")
    return (
        EXIT_REPORT_FAILED
        if any(outcome.status == "failed" for outcome in outcomes)
        else EXIT_OK
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    snapshot = _snapshot(spark, arguments)
    options = dict(arguments.option)
    if arguments.output:
        options["output"] = arguments.output
    if arguments.start:
        options["period"] = Period(arguments.start, arguments.end or snapshot.as_of)
    elif arguments.end:
        raise ValueError("a period with an --end also needs a --start")
    query = QUERIES[arguments.query]
    _, _, *valid_options = inspect.signature(query).parameters
    if unknown_options := options.keys() - valid_options:
        raise ValueError(
            f"{arguments.query} has no option {sorted(unknown_options)}; its options are {valid_options}"
        )
    result_df = query(spark, snapshot, **options)
    if arguments.save is None:
        result_df.show(truncate=60)
    else:
        with Location(spark, arguments.save).publishing() as staging_dir:
            result_df.write.parquet(str(staging_dir))
    if (status := FAILURE_STATUSES.get(arguments.query)) and not result_df.filter(
        result_df.status == status
    ).isEmpty():
        return EXIT_REPORT_FAILED
    return EXIT_OK


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> int:
    tables = import_bundle(
        spark,
        arguments.bundle,
        arguments.output,
        dict(arguments.keyword),
        arguments.legacy_quotes,
    )
    for name, df in tables.items():
        print(f"{name} ({df.count()} rows)")
    return EXIT_OK


def _run_intake(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for row in ingest_legacy_folder(
        spark, arguments.folder, arguments.output, dict(arguments.keyword)
    ).collect():
        print(
            f"{row.file_name}:",
            (
                f"{row.table_name} ({row.row_count} rows)"
                if row.table_name
                else "not used"
            ),
        )
    return EXIT_OK


def _run_assemble(spark: SparkSession, arguments: argparse.Namespace) -> int:
    layout = layout_from_json(arguments.layout.read_text())
    snapshot = assemble_snapshot(
        _snapshot(spark, arguments), layout, arguments.output, arguments.server
    )
    print(f"Snapshot as of {snapshot.as_of} is in {snapshot.folder}")
    return EXIT_OK


def _run_merge(spark: SparkSession, arguments: argparse.Namespace) -> int:
    merge_snapshot(
        _snapshot(spark, arguments), arguments.history, arguments.server
    ).show(truncate=False)
    return EXIT_OK


def _run_prepare(spark: SparkSession, arguments: argparse.Namespace) -> int:
    snapshot = _snapshot(spark, arguments)
    snapshot_preparation(
        spark, snapshot, snapshot.prepared_folder, buckets=arguments.buckets
    ).show(truncate=False)
    return EXIT_OK


def _run_extract(spark: SparkSession, arguments: argparse.Namespace) -> int:
    database = Database(
        arguments.url,
        properties=(
            json.loads(arguments.properties.read_text()) if arguments.properties else {}
        ),
        table_prefix=arguments.table_prefix,
        max_connections=arguments.max_connections,
        statement_timeout_seconds=arguments.timeout,
    )
    snapshot = extract_snapshot(
        spark, database, arguments.output, arguments.as_of, arguments.server
    )
    print(f"Snapshot as of {snapshot.as_of} is in {snapshot.folder}")
    return EXIT_OK


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    monitor = MONITORS[arguments.monitor](
        open_snapshot(spark, arguments.source, arguments.as_of), arguments.output
    )
    if arguments.every is None:
        monitor.catch_up(arguments.inbox)
    else:
        monitor.start(arguments.inbox, arguments.every)
        spark.streams.awaitAnyTermination()
    return EXIT_OK


def _run_count(spark: SparkSession, arguments: argparse.Namespace) -> int:
    events_df = spark.read.schema(TABLES["agent_events"].schema).parquet(
        arguments.events
    )
    is_new = DailyCounts(spark, arguments.output).merge(arguments.load, events_df)
    print(f"Load {arguments.load} {'is now' if is_new else 'was already'} applied")
    return EXIT_OK


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError(
            "times are on the server's clock and take no zone"
        )
    return timestamp


def _parse_assignment(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (e.g. a number, boolean or list) or else as a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Health checks for an allow-listing fleet."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the full trace of every failure"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_collect_args(
        commands.add_parser("collect", help="write or finish the bundle of ten reports")
    )
    _add_import_args(
        commands.add_parser("import", help="load a bundle's reports into typed tables")
    )
    _add_intake_args(
        commands.add_parser(
            "intake", help="load a folder that was collected on the server itself"
        )
    )
    _add_run_args(commands.add_parser("run", help="run one query or job"))
    _add_extract_args(
        commands.add_parser("extract", help="copy the live database into a snapshot")
    )
    _add_assemble_args(
        commands.add_parser(
            "assemble", help="build a snapshot from tables in the server's own layout"
        )
    )
    _add_merge_args(
        commands.add_parser("merge", help="merge a snapshot into a lasting history")
    )
    _add_prepare_args(
        commands.add_parser(
            "prepare", help="keep a snapshot's large lookups in buckets for its reports"
        )
    )
    _add_watch_args(
        commands.add_parser(
            "watch", help="keep a monitor's table current as event files arrive"
        )
    )
    _add_count_args(
        commands.add_parser(
            "count", help="merge a load of events into a table of daily counts"
        )
    )
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="the snapshot folder")
    source_group.add_argument(
        "--catalog",
        metavar="PREFIX",
        help="read catalog tables, whose names follow this prefix",
    )
    parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the time to look back from (default: the snapshot's)",
    )
    parser.add_argument(
        "--prepared",
        metavar="FOLDER",
        help="of the prepared tables (default: within the snapshot)",
    )


def _add_source_and_period_args(parser: argparse.ArgumentParser) -> None:
    _add_source_args(parser)
    parser.add_argument(
        "--start", type=_parse_timestamp, help="the start of the period, included"
    )
    parser.add_argument(
        "--end", type=_parse_timestamp, help="the end of the period, excluded"
    )


def _add_collect_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_collect)
    _add_source_and_period_args(parser)
    parser.add_argument("--output", required=True, help="the bundle's folder")
    parser.add_argument(
        "--computers-export",
        help="the console's Computers list, to copy into the bundle",
    )
    parser.add_argument(
        "--custom-rules-export", help="the console's Custom Rules list, likewise"
    )
    parser.add_argument(
        "--look-back",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="REPORT=DAYS",
        help="of a CSV report",
    )
    parser.add_argument(
        "--include-allowed",
        action="store_true",
        help="keep allowed events in the block analysis",
    )
    parser.add_argument(
        "--row-cap",
        type=int,
        default=DEFAULT_ROW_CAP,
        help="unapproved files per chunk",
    )
    parser.add_argument(
        "--limit", type=int, help="cut the approval and error events to so many rows"
    )
    parser.add_argument(
        "--legacy-quotes", action="store_true", help="put extra quotes around free text"
    )
    parser.add_argument(
        "--parallel-reports", type=int, default=4, help="how many reports run at a time"
    )
    _add_keyword_args(parser)


def _add_import_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_import)
    parser.add_argument(
        "--bundle", required=True, help="the folder that holds the reports"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the Parquet tables"
    )
    parser.add_argument(
        "--legacy-quotes",
        action="store_true",
        help="take the extra quotes off free text",
    )
    _add_keyword_args(parser)


def _add_intake_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_intake)
    parser.add_argument("--folder", required=True, help="the folder that was received")
    parser.add_argument(
        "--output", required=True, help="a new folder for the Parquet tables"
    )
    _add_keyword_args(parser)


def _add_keyword_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keyword",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="REPORT=WORDS",
        help="rename an output",
    )


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_query)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in sorted(QUERIES.items())
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of the names below"
    )
    _add_source_and_period_args(parser)
    parser.add_argument("--output", help="where a job writes its export or tables")
    parser.add_argument(
        "--save",
        help="a new folder for the whole result as Parquet (default: show its first rows)",
    )
    parser.add_argument(
        "--option",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument",
    )


def _add_extract_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_extract)
    parser.add_argument("--url", required=True, help="the JDBC URL")
    parser.add_argument("--output", required=True, help="the snapshot's folder")
    parser.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as the login",
    )
    parser.add_argument(
        "--table-prefix",
        default="",
        help="what stands before each table's name, such as a schema",
    )
    parser.add_argument(
        "--max-connections",
        type=int,
        default=Database.max_connections,
        help="open at a time",
    )
    parser.add_argument(
        "--timeout",
        type=int,
        default=Database.statement_timeout_seconds,
        help="seconds per query",
    )
    parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the time on the server's clock (default: now, in UTC)",
    )
    parser.add_argument(
        "--server",
        help="the name by which a history knows the server (default: a digest of the URL)",
    )


def _add_assemble_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_assemble)
    _add_source_args(parser)
    parser.add_argument(
        "--layout",
        required=True,
        type=Path,
        help="a JSON file with the source's tables and columns",
    )
    parser.add_argument("--output", required=True, help="a new folder for the snapshot")
    parser.add_argument("--server", help="the name by which a history knows the server")


def _add_merge_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_merge)
    _add_source_args(parser)
    parser.add_argument(
        "--history",
        required=True,
        help="the history's folder, which the first merge makes",
    )
    parser.add_argument(
        "--server", help="the server's name, if the snapshot does not record it"
    )


def _add_prepare_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_prepare)
    _add_source_args(parser)
    parser.add_argument(
        "--buckets",
        type=int,
        help="for each table (default: the number of shuffle partitions)",
    )


def _add_watch_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_watch)
    parser.add_argument("monitor", choices=MONITORS)
    parser.add_argument(
        "--source", required=True, help="the snapshot with the hosts, names and rules"
    )
    parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="when the snapshot was taken, if it does not say",
    )
    parser.add_argument(
        "--inbox",
        required=True,
        help="the folder in which Parquet files of events arrive",
    )
    parser.add_argument("--output", required=True, help="the monitor's folder")
    parser.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute' (default: catch up and stop)",
    )


def _add_count_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_count)
    parser.add_argument(
        "--load",
        required=True,
        type=int,
        help="the load's number; a repeated one changes nothing",
    )
    parser.add_argument("--events", required=True, help="the load's Parquet files")
    parser.add_argument("--output", required=True, help="the table's folder")
