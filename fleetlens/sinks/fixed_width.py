"""Fixed-width table exports: a header line, a dashed separator line, then one padded line per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.cells import format_cell
from fleetlens.functions.text import replace_tabs_and_newlines
from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.operators.ordering import numbered
from fleetlens.sinks.lines import write_lines
from fleetlens.storage.location import Location

NULL_CELL = "NULL"


def format_padded_row(cells: Sequence[str], widths: Sequence[int]) -> str:
    """Format one table row, right-padding every cell, including the last."""
    return " ".join(
        cell.ljust(width) for cell, width in zip(cells, widths, strict=True)
    )


def format_table_header(
    column_names: Sequence[str], widths: Sequence[int]
) -> list[str]:
    """Return the header line and the dashed separator line."""
    return [
        format_padded_row(column_names, widths),
        " ".join("-" * width for width in widths),
    ]


def format_table_lines(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Format a DataFrame of any size as ``line_no`` and ``line`` columns, with partitions in line order.

    Each column is sized to fit its name and its longest value, so nothing is truncated.
    """
    column_names = df.columns
    cell_exprs = {
        field.name: F.coalesce(
            replace_tabs_and_newlines(format_cell(field), " "), F.lit(NULL_CELL)
        )
        for field in df.schema
    }
    cells_df = numbered(df, order, "_row_no").withColumns(cell_exprs)
    widths = cells_df.agg(
        *(F.greatest(F.max(F.length(name)), F.lit(len(name))) for name in column_names)
    ).first()
    header_lines = format_table_header(column_names, widths)
    body_df = cells_df.select(
        (F.col("_row_no") + len(header_lines)).alias("line_no"),
        F.concat_ws(
            " ",
            *(F.rpad(name, width, " ") for name, width in zip(column_names, widths))
        ).alias("line"),
    )
    return union_by_name(
        [
            create_literal_df(
                df.sparkSession,
                enumerate(header_lines, 1),
                "line_no bigint, line string",
            ),
            body_df,
        ]
    )


def write_fixed_width(lines_df: DataFrame, target: Location) -> None:
    """Publish the output of :func:`format_table_lines` between two blank lines, as files to be read in name order."""
    blank_line_df = create_literal_df(lines_df.sparkSession, [("",)], "line string")
    write_lines(
        union_by_name([blank_line_df, lines_df.select("line"), blank_line_df]),
        target,
        "rpt",
    )
