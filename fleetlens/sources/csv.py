"""Read CSV files while preserving field values exactly."""

import codecs
import csv
import re
from collections import Counter
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.sources.csv_parts import split_csv_files
from fleetlens.storage.location import Location

# Match a complete record and its line ending. A field is quoted only if it starts with a quote.
_FIELD_PATTERN = rb'(?:"[^"]*+")*+(?!")[^,\r\n]*+'
_RECORD_PATTERN = re.compile(
    rb"(%b(?:,%b)*+)(\r\n|\n|\r(?=.))" % (_FIELD_PATTERN, _FIELD_PATTERN), re.DOTALL
)


def read_records(
    sources: Sequence[Location], headers: Sequence[str], line_end: str
) -> DataFrame:
    """Read CSV files or directories into string columns named by ``headers``. Empty fields become null.

    A record with the wrong field count is an error. ``line_end`` is required because, with auto-detection, Spark
    converts CRLF inside quoted fields to LF. One task reads each file, so split large ones with :func:`split_csv_files`.
    """
    reader = sources[0].spark.read.options(
        header=True, multiLine=True, escape='"', lineSep=line_end, mode="FAILFAST"
    )
    schema = StructType([StructField(name, StringType()) for name in headers])
    return reader.schema(schema).csv([source.pattern for source in sources])


def read_header(file: Location) -> tuple[list[str], str]:
    """Return the fields and line ending of a file's first record, regardless of its length. Skips any UTF-8 BOM."""
    read_size = 4096
    while True:
        head_bytes = file.read_start(read_size)
        reached_eof = len(head_bytes) < read_size
        record_match = _RECORD_PATTERN.match(
            head_bytes.removeprefix(codecs.BOM_UTF8) + b"\n" * reached_eof
        )
        if record_match is not None and record_match[1].strip():
            return (
                next(csv.reader([record_match[1].decode()])),
                record_match[2].decode(),
            )
        if record_match is not None or reached_eof:
            raise ValueError(f"{file} has no header")
        read_size *= 4


def read_text_table(export: Location) -> DataFrame:
    """Read an external CSV export, inferring the column names and line ending from its header.

    The data is scanned once up front, so records that do not match the header fail here rather than downstream.
    """
    files = export.glob("[^_.]*") or [export]
    headers, line_end = read_header(files[0])
    parts = [
        part
        for file_parts in split_csv_files(files, headers, line_end)
        for part in file_parts
    ]
    df = read_records(parts, _deduplicate_column_names(headers), line_end)
    try:
        df.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"{export} has a record without the {len(headers)} fields or line end of its header"
        ) from error
    return df


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make duplicate column names unique by appending their position, as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name_counts[name.lower()] == 1 else f"{name}{position}"
        for position, name in enumerate(names)
    ]
