"""Parse the result sets of a fixed-width text report. They are summaries, so their size is independent of fleet size."""

import re
from collections.abc import Iterator
from itertools import takewhile

from fleetlens.sinks.fixed_width import NULL_CELL
from fleetlens.storage.location import Location


def read_result_sets(
    report: Location,
) -> Iterator[tuple[list[str], list[list[str | None]]]]:
    """Yield the column names and rows of each table in the file, stripping padding and skipping notes.

    A table is detected by its dashed separator line, which also defines the column positions, and ends at an empty line.
    """
    lines = re.split("\r?\n", report.read_text().removeprefix("\N{BYTE ORDER MARK}"))
    for line_index, line in enumerate(lines[1:], 1):
        if re.fullmatch("-+( -+)*", line):
            column_slices = [
                slice(*dashes.span()) for dashes in re.finditer("-+", line)
            ]
            table_lines = [
                lines[line_index - 1],
                *takewhile(bool, lines[line_index + 1 :]),
            ]
            headers, *rows = (
                [text[column_slice].strip(" ") for column_slice in column_slices]
                for text in table_lines
            )
            yield headers, [
                [None if cell in (NULL_CELL, "") else cell for cell in row]
                for row in rows
            ]
