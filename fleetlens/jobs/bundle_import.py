"""Load a bundle's reports back into typed tables, for analysts who have the bundle but not the database."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs import headers
from fleetlens.jobs.bundle import REPORTS
from fleetlens.jobs.csv_reports import LEGACY_QUOTED_COLUMNS
from fleetlens.jobs.report_files import CONSOLE_KEYWORDS, ReportFiles
from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.session import run_in_parallel
from fleetlens.sources.csv import read_header, read_records, read_text_table
from fleetlens.sources.csv_parts import split_csv_files
from fleetlens.sources.fixed_width import read_result_sets
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import require_new_output_location

log = logging.getLogger(__name__)


class _TableSpec(NamedTuple):
    """A table to load, its source report, and its column-to-header mapping in that report."""

    name: str
    report: str
    headers: Mapping[str, str]


class _TableChunk(NamedTuple):
    """A subset of a table's rows and the paths of their source files, relative to the input folder."""

    names: Sequence[str]
    rows: DataFrame


_TABLE_SPECS = (
    *(
        _TableSpec(report.name, report.name, report.headers)
        for report in REPORTS
        if report.headers
    ),
    _TableSpec("agent_sync_percent", "fleet_load_report", headers.AGENT_SYNC),
    _TableSpec("host_load_averages", "fleet_load_report", headers.HOST_LOAD),
    _TableSpec("queue_backlog", "fleet_load_report", headers.QUEUE_BACKLOG),
    _TableSpec("daily_throughput", "fleet_load_report", headers.DAILY_THROUGHPUT),
    _TableSpec("performance_history", "fleet_load_report", headers.PERFORMANCE_HISTORY),
    _TableSpec("file_purge_ledger", "daily_prune_report", headers.FILE_PURGE_LEDGER),
    _TableSpec(
        "dictionary_pruning_report", "dictionary_pruning_report", headers.ORPHAN_SPACE
    ),
    _TableSpec("file_purge_report", "file_purge_report", headers.FILE_PURGE_FUNNEL),
)

# Reports that may be exported with legacy quoting.
_QUOTED_REPORTS = ("approval_events_report", "unapproved_file_report")

# Only some versions of the server record this column.
_OPTIONAL_COLUMN = "sql_latency_ms"

# Non-string columns, grouped by data type. A column name has the same type in every report.
_COLUMNS_BY_TYPE = {
    "date": "day",
    "timestamp_ntz": "event_time last_polled initialized file_first_execution custom_rule_last_modified date_created",
    "int": "connected file_trust root_trust",
    "bigint": """
        host_id sync_percent global_approval global_td global_rep global_other local_initialization local_unvalidated
        local_policy local_rule unapproved total_files unapproved_events event_count file_prevalence
        non_deleted_hosts hosts_included avg_file_operations avg_events
        agent_file_backlog agent_event_backlog server_file_backlog
        fo_processed files_created instances_created file_rules_created fo_per_host
        event_total event_hosts events_per_host
        file_count past_cutoff purgeable file_rules ab_groups ab_instance_groups ab_instances_snapshots totals
        rows_count total_kb used_kb unused_kb orphaned_rows orphaned_kb non_orphaned_kb
    """,
    "double": """
        file_rate_m projected_file_rate_m backlog_rate_m projected_backlog_rate_m ab_backlog_m ab_rows_m sql_latency_ms
    """,
    "decimal(38,10)": "whitelist_ratio global_ratio",
    "decimal(18,2)": "fo_hours task_hours",
    "decimal(9,6)": "orphaned_share",
}
_COLUMN_TYPES = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}

_PROFILE_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, total decimal(38,0)"
_FILE_STATS_SCHEMA = "file_name string, table_name string, row_count bigint, null_cells bigint, text_length bigint"


def import_bundle(
    spark: SparkSession,
    bundle: PathLike,
    output: PathLike | None = None,
    keywords: Mapping[str, str] | None = None,
    legacy_quotes: bool = False,
) -> dict[str, DataFrame]:
    """Write six CSV reports, eight result sets and two console exports as Parquet tables in a new folder.

    Returns the tables by name. See :class:`ReportFiles` for how files are matched; a CSV report may span any number
    of files. Missing tables are skipped with a warning. A CSV file without the expected header raises an error that
    names the file. Empty fields and ``NULL`` cells are read as null. ``legacy_quotes`` strips the extra pair of quotes
    from legacy-quoted records; other text is unchanged.
    """
    target = require_new_output_location(spark, output, "tables")
    files = ReportFiles(Location(spark, bundle), keywords)
    return _write_tables(_load_tables(files, legacy_quotes), target)


def ingest_legacy_folder(
    spark: SparkSession,
    folder: PathLike,
    output: PathLike | None = None,
    keywords: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import a legacy-format folder collected on the server itself, and return load statistics for every file.

    Returns a row for each ``file_name`` and the ``table_name`` loaded from it, with the ``row_count``, ``null_cells``
    and ``text_length`` of those records. A file from which nothing was loaded has one row of nulls.
    """
    target = require_new_output_location(spark, output, "tables")
    files = ReportFiles(Location(spark, folder), keywords)
    chunks_by_table = _load_tables(files, legacy_quotes=True)
    _write_tables(chunks_by_table, target)
    table_chunks = [
        (table, chunk) for table, chunks in chunks_by_table.items() for chunk in chunks
    ]
    file_stats = [
        row
        for rows in run_in_parallel(
            spark, lambda args: _compute_file_stats(files.folder, *args), table_chunks
        )
        for row in rows
    ]
    unused_files = set(files.names) - {name for name, *_ in file_stats}
    return create_literal_df(
        spark,
        sorted(file_stats + [(name, None, None, None, None) for name in unused_files]),
        _FILE_STATS_SCHEMA,
    )


def _load_tables(
    files: ReportFiles, legacy_quotes: bool
) -> dict[str, list[_TableChunk]]:
    folder = files.folder
    formats = {report.name: report.file_format for report in REPORTS}

    def load_table(table: _TableSpec) -> list[_TableChunk]:
        reader = _read_csv if formats[table.report] == "csv" else _read_result_set
        chunks = []
        for names, raw_df in reader(folder, files.holding(table.report), table):
            if legacy_quotes and table.report in _QUOTED_REPORTS:
                raw_df = _strip_legacy_quotes(raw_df)
            chunks.append(
                _TableChunk(names, raw_df.select(*map(_cast_column, raw_df.columns)))
            )
        return chunks

    chunks_by_table = {
        table.name: chunks
        for table, chunks in zip(
            _TABLE_SPECS, run_in_parallel(folder.spark, load_table, _TABLE_SPECS)
        )
    }
    for table in CONSOLE_KEYWORDS:
        chunks_by_table[table] = [
            _TableChunk([name], read_text_table(folder / name))
            for name in files.holding(table)
        ]
    for table in [table for table, chunks in chunks_by_table.items() if not chunks]:
        log.warning("%s has no %s; it is left out", folder, table)
        del chunks_by_table[table]
    return chunks_by_table


def _write_tables(
    chunks_by_table: Mapping[str, Sequence[_TableChunk]], target: Location
) -> dict[str, DataFrame]:
    tables = {
        name: union_by_name(chunk.rows for chunk in chunks)
        for name, chunks in chunks_by_table.items()
    }
    with target.publishing() as staging:
        staging.make_folder()
        run_in_parallel(
            target.spark,
            lambda name: tables[name].write.parquet(str(staging / f"{name}.parquet")),
            tables,
        )
    return {
        name: target.spark.read.schema(df.schema).parquet(
            (target / f"{name}.parquet").pattern
        )
        for name, df in tables.items()
    }


def _compute_file_stats(
    folder: Location, table: str, chunk: _TableChunk
) -> list[tuple]:
    """Return statistics for each source file of a chunk. Only one row per file is collected to the driver."""
    uris = {name: (folder / name).uri for name in chunk.names}
    df = chunk.rows.toDF(*(f"cell{index}" for index in range(len(chunk.rows.columns))))
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    length_expr = " + ".join(
        [
            "0L",
            *(
                f"zeroifnull(length({column}))"
                for column, dtype in df.dtypes
                if dtype == "string"
            ),
        ]
    )
    source_file = (
        F.col("_metadata.file_path") if len(uris) > 1 else F.lit(quote(*uris.values()))
    )
    stats_df = df.groupBy(source_file).agg(
        F.count("*"), F.expr(f"sum({null_count_expr})"), F.expr(f"sum({length_expr})")
    )
    stats_by_uri = {unquote(uri): stats for uri, *stats in stats_df.collect()}
    return [
        (name, table, *stats_by_uri.get(uri, (0, 0, 0))) for name, uri in uris.items()
    ]


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for reconciling a load with its source.

    Returns each column's row count, null count, and sum of integer values or string lengths.
    """

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        metrics = []
        for column, dtype in table.dtypes:
            value_expr = {
                "int": column,
                "bigint": column,
                "string": f"length({column})",
            }.get(dtype)
            total_expr = (
                f"coalesce(sum(CAST({value_expr} AS DECIMAL(38, 0))), 0)"
                if value_expr
                else "CAST(NULL AS DECIMAL(38, 0))"
            )
            metrics.append(
                f"struct('{name}', '{column}', count(*), count_if({column} IS NULL), {total_expr})"
            )
        metrics_df = table.selectExpr(f"array({', '.join(metrics)}) AS columns")
        return metrics_df.selectExpr("inline(columns)").toDF(*empty_df.columns)

    empty_df = create_literal_df(spark, [], _PROFILE_SCHEMA)
    return union_by_name(
        [empty_df, *(profile_table(name, table) for name, table in tables.items())]
    )


def _read_csv(
    folder: Location, names: Sequence[str], table: _TableSpec
) -> list[_TableChunk]:
    """Read a table's CSV files into chunks. A file that is split into parts gets its own chunk.

    Only the header record of each file is read on the driver.
    """
    expected_header = list(table.headers.values())
    names_by_line_end = {}
    for name, (header, line_end) in zip(
        names, run_in_parallel(folder.spark, read_header, [folder / n for n in names])
    ):
        if header != expected_header:
            raise ValueError(
                f"{folder / name} does not begin with the header of {table.report}"
            )
        names_by_line_end.setdefault(line_end, []).append(name)
    chunks = []
    for line_end, file_names in names_by_line_end.items():
        files = {name: folder / name for name in file_names}
        parts = dict(
            zip(
                file_names,
                split_csv_files(list(files.values()), expected_header, line_end),
            )
        )
        unsplit_names = [name for name in file_names if parts[name] == [files[name]]]
        for group in filter(
            None,
            [
                unsplit_names,
                *([name] for name in file_names if name not in unsplit_names),
            ],
        ):
            df = read_records(
                [part for name in group for part in parts[name]],
                expected_header,
                line_end,
            )
            chunks.append(_TableChunk(group, df.toDF(*table.headers)))
    return chunks


def _read_result_set(
    folder: Location, names: Sequence[str], table: _TableSpec
) -> list[_TableChunk]:
    """Read the first result set that matches the table's headers, if any."""
    required_headers = {
        column: header
        for column, header in table.headers.items()
        if column != _OPTIONAL_COLUMN
    }
    layouts = {
        tuple(layout.values()): layout for layout in (table.headers, required_headers)
    }
    for name in names:
        for header_row, rows in read_result_sets(folder / name):
            if columns := layouts.get(tuple(header_row)):
                return [
                    _TableChunk(
                        [name],
                        create_literal_df(
                            folder.spark,
                            rows,
                            ", ".join(f"{c} string" for c in columns),
                        ),
                    )
                ]
    return []


def _strip_legacy_quotes(df: DataFrame) -> DataFrame:
    """Strip the extra quotes from rows whose non-null free-text values are all quoted. Other rows keep their quotes."""
    text_columns = [column for column in LEGACY_QUOTED_COLUMNS if column in df.columns]
    is_legacy = " AND ".join(
        f"""({column} LIKE '"%' AND {column} LIKE '%"') IS NOT FALSE"""
        for column in text_columns
    )
    unquote_exprs = {
        column: f"if(is_legacy, nullif(substring({column}, 2, length({column}) - 2), ''), {column})"
        for column in text_columns
    }
    flagged_df = df.withColumn("is_legacy", F.expr(is_legacy))
    return flagged_df.selectExpr(
        *(f"{unquote_exprs.get(column, column)} AS {column}" for column in df.columns)
    )


def _cast_column(column: str) -> Column:
    value = F.col(column)
    dtype = _COLUMN_TYPES.get(column, "string")
    if dtype == "date":
        # Besides ISO format, reports write dates as MM/dd/yyyy or yyyy/MM/dd.
        value = F.translate(
            F.regexp_replace(value, r"\A(\d\d/\d\d)/(\d{4})", "$2/$1"), "/", "-"
        )
    return value.cast(dtype).alias(column)
