"""Test helpers for building small snapshots and comparing Spark results against DuckDB."""

import csv
import io
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.expected import expected_sql
from fleetlens.sources.schemas import TABLES

# As-of timestamp of both the sample snapshots and the snapshots built by tests.
AS_OF = datetime(2024, 1, 31)

NEW_FILE = 1003
RULE_APPROVED = 11
BLOCK = 21
PROMPT_ALLOWED = 22
ERROR = 31
RESTART = 32
CHECK_DONE = 33

SUBTYPES = {
    NEW_FILE: "New unapproved file to computer",
    RULE_APPROVED: "File Approved (custom rule)",
    BLOCK: "Execution block (unapproved file)",
    PROMPT_ALLOWED: "Execution prompt (user chose Allow)",
    ERROR: "Agent database error",
    RESTART: "Agent restart",
    CHECK_DONE: "Cache check complete",
}

# Maps each CSV report to the query that produces its rows.
CSV_REPORTS = {
    "approval_metrics_report": "approval_metrics",
    "rule_approvals_report": "rule_approvals_daily",
    "approval_events_report": "approval_events",
    "block_analysis_report": "block_analysis",
    "database_error_report": "error_context",
    "unapproved_file_report": "unapproved_files",
}


def get_sample_folder(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def lookups(kind: str, entries: dict) -> list[dict]:
    return [
        {"kind": kind, "code": str(code), "locale_id": 1033, "entry_text": text}
        for code, text in entries.items()
    ]


def make_standard_lookups(**settings: object) -> list[dict]:
    return [
        *lookups("event_subtype", SUBTYPES),
        *lookups(
            "rule_operation", {"1:1:0": "Allow", "1:4:0": "Block", "2:16:0": "Approve"}
        ),
        *lookups("file_flags", {4: "Installer"}),
        *lookups("local_state", {2: "Not approved"}),
        *lookups("setting", {name: str(value) for name, value in settings.items()}),
    ]


def events(*rows: dict, **defaults: object) -> list[dict]:
    """Build event rows with sequential IDs starting at 1, filling missing columns from ``defaults``."""
    return [
        {"event_id": event_id, **defaults, **row}
        for event_id, row in enumerate(rows, 1)
    ]


def make_allow_rule(
    rule_id: int,
    path: str | None,
    process: str | None = "*",
    **master_overrides: object,
) -> list[dict]:
    """Build an enabled master rule that allows execution, plus one child rule with ID ``rule_id + 1000``."""
    defaults = {
        "rule_name": f"rule {rule_id}",
        "rule_type": 17,
        "platform_name": "Windows",
        "priority_bucket": 1,
    }
    state = {
        "enabled": 1,
        "deleted": 0,
        "hidden": 0,
        "exec_op_type": 1,
        "exec_action_mask": 1,
        "exec_negation_mask": 0,
    }
    return [
        {
            "rule_id": rule_id,
            "path_pattern": path,
            "procname": process,
            **defaults,
            **state,
            **master_overrides,
        },
        {"rule_id": rule_id + 1000, "master_rule_id": rule_id, "deleted": 0},
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    schema = to_arrow_schema(TABLES[table_name].schema)
    assert {column for row in rows for column in row} <= set(schema.names)
    return pa.Table.from_pylist(rows, schema)


def write_snapshot(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write all twelve tables. Omitted tables are empty, except ``server_lookups``, which gets the standard lookups."""
    tables.setdefault("server_lookups", make_standard_lookups())
    assert set(tables) <= set(TABLES)
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return folder


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with any column types, nulls first. Floats are compared last because of possible rounding error."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [non_float_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def run_sql(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_path in (
            path for path in folder.glob("*.parquet") if path.stem in sql
        ):
            file_pattern = (
                table_path / "**/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], sort_rows(
            result.fetchall()
        )


def fetch_sql_rows(folder: Path, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: Path, sql: str) -> int:
    """Assert that the DataFrame's columns and rows match the DuckDB result of ``sql``, and return the row count."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted(df), expected)
    return len(expected)


def assert_matches_expected_sql(df: DataFrame, folder: Path, query_name: str) -> int:
    return assert_matches_sql(df, folder, expected_sql(query_name))


def read_file_texts(folder: Path, pattern: str) -> list[str]:
    """Read the non-hidden files matching ``pattern`` in name order, preserving line endings."""
    return [
        file.read_bytes().decode()
        for file in sorted(folder.glob(pattern))
        if not file.name.startswith(".")
    ]


def read_csv(folder: Path, pattern: str = "*.csv") -> tuple[list[str], list[list[str]]]:
    """Return the header and the records of all matching files in order. Every file must have the same header."""
    parsed_files = [
        list(csv.reader(io.StringIO(text, newline=""), strict=True))
        for text in read_file_texts(folder, pattern)
    ]
    assert all(records[0] == parsed_files[0][0] for records in parsed_files)
    return parsed_files[0][0], [
        record for records in parsed_files for record in records[1:]
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return all nodes of its final physical plan, with their metrics populated."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_table_scans(df: DataFrame, table_name: str) -> list:
    """Execute the DataFrame and return its Parquet scan nodes for the given snapshot table."""
    scans = (
        node
        for node in get_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return [
        scan
        for scan in scans
        if f"/{table_name}" in str(scan.relation().location().rootPaths().head())
    ]


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Return the number of rows the DataFrame reads from the table's files, before row-level filtering."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in get_table_scans(df, table_name)
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
