"""CSV exports.

A field is quoted only if it contains a comma, a quote or a line break, and embedded quotes are doubled. Nulls and
empty strings are both written as empty fields. Records end in CRLF, and every file begins with the header.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.cells import format_cell
from fleetlens.operators.ordering import row_index_in_partition
from fleetlens.sinks.lines import LINE_END, write_lines
from fleetlens.sources.csv import read_records
from fleetlens.storage.location import Location

# With lineSep set to CRLF, Spark's CSV writer also rewrites every LF inside a field. To preserve field values,
# records are serialized with LF and then written with the text writer.
_RECORD_OPTIONS = {
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Spark quotes a record that starts with the comment character, so use a line break, which is quoted anyway.
    "comment": "\n",
}


def to_csv_record(df: DataFrame, columns: Iterable[str]) -> Column:
    """Serialize the given columns as one CSV record, without a line terminator."""
    schema = df.schema
    return F.to_csv(
        F.struct(*(format_cell(schema[name]) for name in columns)), _RECORD_OPTIONS
    )


def wrap_in_literal_quotes(column: ColumnOrName) -> Column:
    """Wrap a string in double quotes that become part of its value, as in the legacy export format."""
    return F.concat(F.lit('"'), column, F.lit('"'))


def format_header_line(headers: Iterable[str]) -> str:
    """Return the CSV header line, including its line terminator."""

    def quote_if_needed(header: str) -> str:
        return (
            '"' + header.replace('"', '""') + '"'
            if set(header) & set(',"\r\n')
            else header
        )

    return ",".join(map(quote_if_needed, headers)) + LINE_END


def prepend_header(
    record: Column, headers: Iterable[str], is_first_record: Column
) -> Column:
    """Prepend the header line to the record if it is the first in its file."""
    return F.concat(
        F.when(is_first_record, format_header_line(headers)).otherwise(""), record
    )


def write_csv(
    df: DataFrame,
    target: Location,
    headers: Mapping[str, str] | None = None,
    order: Sequence[ColumnOrName] = (),
) -> None:
    """Publish a directory of CSV files, written in parallel. Reading the files in name order preserves row order.

    ``headers`` maps the columns to export to their header labels; by default all columns are written under their
    own names. ``order`` is applied after serialization, since CSV records are cheaper to shuffle than wide rows.
    """
    headers = headers or {name: name for name in df.columns}
    record = to_csv_record(df, headers)
    if order:
        df, record = df.withColumn("_record", record).orderBy(*order), F.col("_record")
    # The explode stops Spark from computing row indexes for in-memory data at planning time, before it is partitioned.
    records_df = df.select(F.explode(F.array(record)).alias("record"))
    lines_df = records_df.select(
        prepend_header(F.col("record"), headers.values(), row_index_in_partition() == 0)
    )
    write_lines(lines_df, target, "csv", if_empty=format_header_line(headers.values()))


def read_export(export_dir: Location, headers: Mapping[str, str]) -> DataFrame:
    """Read an export written with ``headers`` as string columns, restoring the original column names."""
    return read_records([export_dir], list(headers.values()), LINE_END).toDF(*headers)
