"""Validate Parquet files using their footers, without reading any rows.

Spark reads a column that is missing from a file as null, so filters would silently drop a damaged file's rows.
Validation inspects the file scans in a DataFrame's physical plan, so it works for views and catalog tables as well as
directories, and does not expect partition columns in the files. A file outside the table's partition directories is
also an error, because Spark silently ignores it.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.session import run_in_parallel
from fleetlens.storage.location import Location

# Up to this many files, reading the footers on the driver is faster than launching a job.
SMALL_SCAN_MAX_FILES = 64

_FILE_CHECK_SCHEMA = "file string, row_count bigint, fault string"

# Maps Parquet physical and converted types to Spark type names.
_TYPE_NAMES = {
    "INT64 NONE": "bigint",
    "INT64 INT_64": "bigint",
    "INT32 NONE": "int",
    "INT32 INT_32": "int",
    "DOUBLE NONE": "double",
    "BYTE_ARRAY UTF8": "string",
}

# A view may be built on columns of other types. Those are only checked for presence.
_COMPARED_TYPES = {*_TYPE_NAMES.values(), "timestamp_ntz", "struct"}


class _FileScan(NamedTuple):
    """A Parquet scan: its file URIs, their total size, and the path and type of each column it reads.

    ``folders`` holds the partition columns, which Spark derives from the file paths instead.
    """

    files: tuple[str, ...]
    size: int
    columns: tuple[tuple[str, str], ...]
    folders: tuple[str, ...]


def list_data_files(df: DataFrame) -> list[str]:
    """Return the URIs of the Parquet files backing ``df``."""
    return [uri for scan in _iter_file_scans(df) for uri in scan.files]


def check_data_files(df: DataFrame, table: str) -> DataFrame:
    """Return each Parquet ``file`` backing ``df`` with its ``row_count`` and first error (``fault``, null if valid)."""
    spark = df.sparkSession
    return union_by_name(
        [
            create_literal_df(spark, [], _FILE_CHECK_SCHEMA),
            *(_check_scan_files(spark, scan, table) for scan in _iter_file_scans(df)),
        ]
    )


def first_fault(df: DataFrame, table: str) -> str | None:
    """Return the first validation error, naming the column and file, or ``None`` if all files are valid."""
    return next(
        filter(
            None,
            (
                _find_first_scan_error(df.sparkSession, scan, table)
                for scan in _iter_file_scans(df)
            ),
        ),
        None,
    )


@lru_cache(maxsize=64)
def _find_first_scan_error(
    spark: SparkSession, scan: _FileScan, table: str
) -> str | None:
    """Return a scan's first validation error. Cached, so a table is revalidated only when its files change."""
    error_row = (
        _check_scan_files(spark, scan, table).filter("fault IS NOT NULL").first()
    )
    return error_row and error_row.fault


def _iter_file_scans(df: DataFrame) -> Iterator[_FileScan]:
    """Yield the Parquet scans in the physical plan of ``df``.

    Spark has already listed the files, but PySpark has no public API for the columns required from each scan.
    """
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.getClass().getSimpleName() == "FileSourceScanExec"
            and str(leaf.relation().fileFormat()) == "Parquet"
        ):
            file_index = leaf.relation().location()
            # Join the listing into one string so it takes a single JVM call rather than one per file.
            files = [
                uri
                for uri in string_utils.join(" ", file_index.inputFiles()).split(" ")
                if re.search("/[^_/][^/]*$", uri)
            ]
            schema = StructType.fromJson(json.loads(leaf.requiredSchema().json()))
            # Partitions of a catalog table can have arbitrary locations.
            uses_partition_discovery = (
                leaf.tableIdentifier().isEmpty()
                and file_index.getClass().getSimpleName() == "InMemoryFileIndex"
            )
            partition_columns = (
                tuple(file_index.partitionSchema().fieldNames())
                if uses_partition_discovery
                else ()
            )
            yield _FileScan(
                tuple(sorted(files)),
                file_index.sizeInBytes(),
                tuple(_iter_column_paths(schema)),
                partition_columns,
            )


def _iter_column_paths(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and type of each column, including nested fields.

    Columns added to a catalog table with a default value are skipped, since older files legitimately lack them.
    """
    for field in (field for field in schema if "EXISTS_DEFAULT" not in field.metadata):
        if isinstance(field.dataType, StructType):
            yield prefix + field.name, "struct"
            yield from _iter_column_paths(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType.simpleString()


def _check_scan_files(spark: SparkSession, scan: _FileScan, table: str) -> DataFrame:
    """Validate a scan's files on the executors, or in driver threads if there are few or only Hadoop can open them."""
    validate_file = _make_file_validator(table, scan.columns, scan.folders)

    def resolve_uri(uri: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def validate_with_arrow(uri: str) -> tuple:
        filesystem, path = resolve_uri(uri)
        with filesystem.open_input_file(path) as input_file:
            return validate_file(unquote(uri), input_file)

    def validate_with_hadoop(uri: str) -> tuple:
        return validate_file(
            unquote(uri),
            pa.BufferReader(_read_footer_bytes(Location(spark, unquote(uri)))),
        )

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result_columns = zip(*map(validate_with_arrow, batch["uri"].to_pylist()))
            arrays = map(
                pa.array, result_columns, (pa.string(), pa.int64(), pa.string())
            )
            yield pa.record_batch(list(arrays), ["file", "row_count", "fault"])

    if len(scan.files) <= SMALL_SCAN_MAX_FILES or not _is_file_accessible(
        resolve_uri, scan.files[0]
    ):
        return create_literal_df(
            spark,
            run_in_parallel(spark, validate_with_hadoop, scan.files, workers=16),
            _FILE_CHECK_SCHEMA,
        )
    uris_df = create_literal_df(spark, zip(scan.files), "uri string")
    num_partitions = min(
        len(scan.files) // SMALL_SCAN_MAX_FILES, spark.sparkContext.defaultParallelism
    )
    return uris_df.repartition(num_partitions, F.col("uri")).mapInArrow(
        validate_batches, _FILE_CHECK_SCHEMA
    )


def _is_file_accessible(
    resolve_uri: Callable[[str], tuple[FileSystem, str]], uri: str
) -> bool:
    try:
        filesystem, path = resolve_uri(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _read_footer_bytes(file: Location) -> bytes:
    """Read the end of a Parquet file: the footer, its 4-byte length and the magic bytes."""
    trailer = file.read_end(8)
    return (
        file.read_end(int.from_bytes(trailer[:4], "little") + 8)
        if trailer[4:] == b"PAR1"
        else trailer
    )


def _make_file_validator(
    table: str,
    expected_columns: tuple[tuple[str, str], ...],
    partition_columns: tuple[str, ...],
) -> Callable[[str, pa.NativeFile], tuple]:
    """Build a single-file validator. As a closure it is serialized with the task, so executors need only PyArrow."""

    def get_spark_type_name(column: pq.ColumnSchema) -> str:
        if column.logical_type.type == "TIMESTAMP":
            logical_type = json.loads(column.logical_type.to_json())
            type_name = (
                "timestamp" if logical_type["isAdjustedToUTC"] else "timestamp_ntz"
            )
            return (
                f"{type_name} in nanoseconds"
                if logical_type["timeUnit"] == "nanoseconds"
                else type_name
            )
        parquet_type = f"{column.physical_type} {column.converted_type}"
        return _TYPE_NAMES.get(parquet_type, parquet_type.removesuffix(" NONE"))

    def validate_file(
        file: str, input_file: pa.NativeFile
    ) -> tuple[str, int | None, str | None]:
        try:
            footer = pq.read_metadata(input_file)
        except (OSError, pa.ArrowInvalid) as error:
            return (
                file,
                None,
                f"table {table} has a file that cannot be read as Parquet, {file}: {error}",
            )
        for name in partition_columns:
            if f"/{name.lower()}=" not in unquote(file).lower():
                return (
                    file,
                    footer.num_rows,
                    f"table {table} is divided by {name}, but {file} is in no such folder",
                )
        actual_types = {}
        for column in map(footer.schema.column, range(footer.num_columns)):
            path = column.path.lower()
            actual_types |= {
                path[: dot.start()]: "struct" for dot in re.finditer(r"\.", path)
            } | {path: get_spark_type_name(column)}
        for path, expected_type in expected_columns:
            if (actual_type := actual_types.get(path.lower())) is None:
                return (
                    file,
                    footer.num_rows,
                    f"column {table}.{path} is missing from {file}",
                )
            if actual_type != expected_type and expected_type in _COMPARED_TYPES:
                return (
                    file,
                    footer.num_rows,
                    f"column {table}.{path} is {actual_type}, not {expected_type}, in {file}",
                )
        return file, footer.num_rows, None

    return validate_file
