"""Text reports that combine several small result sets and their notes in one file.

Spark computes every result set. They are summaries with at most one row per calendar day, so their
size does not depend on the size of the tables, and they are formatted on the driver.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession

from fleetlens.session import run_in_parallel
from fleetlens.sinks.fixed_width import (
    NULL_CELL,
    format_table_header,
    format_padded_row,
)
from fleetlens.sinks.lines import LINE_END
from fleetlens.sources.snapshot import Snapshot
from fleetlens.storage.location import Location
from fleetlens.storage.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResultSet:
    """A small table in a text report."""

    headers: Sequence[str]
    rows: Sequence[Sequence]

    @classmethod
    def of(cls, rows: Iterable[Row], headers: Mapping[str, str]) -> "ResultSet":
        """Build a result set from ``rows``. ``headers`` maps each column to include to its display name."""
        return cls(
            list(headers.values()),
            [[row[column] for column in headers] for row in rows],
        )

    def lines(self) -> list[str]:
        cells = [[format_value(value) for value in row] for row in self.rows]
        widths = [max(1, *map(len, column)) for column in zip(self.headers, *cells)]
        return [
            "",
            *format_table_header(self.headers, widths),
            *(format_padded_row(row, widths) for row in cells),
            "",
        ]


SectionContent = Iterable[str | ResultSet]


@dataclass(frozen=True)
class Section:
    """A summary query and the function that renders its rows as notes and result sets."""

    query: Callable[[SparkSession, Snapshot], DataFrame]
    present: Callable[[list[Row], Snapshot], SectionContent]


class IncompleteReport(RuntimeError):
    """Raised when sections fail. The partial report, with error messages in their place, is at ``location``."""

    def __init__(self, errors: Mapping[str, str], location: Location):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
            + f" (see {location})"
        )
        self.location = location


def format_value(value: object) -> str:
    """Format a summary value the same way :func:`fleetlens.sinks.fixed_width.format_table_lines` formats cells."""
    match value:
        case None:
            return NULL_CELL
        case bool():
            return str(int(value))
        case datetime():
            return value.isoformat(" ", "milliseconds")
        case date():
            return format_value(datetime.combine(value, time()))
        case Decimal():
            return f"{value:f}"
        case _:
            return str(value).translate(str.maketrans("\t\n\r", "   "))


def summarize_error(error: Exception) -> str:
    """Return a one-line summary of an exception, without the stack trace or query plan that Spark appends."""
    first_line, _, _ = str(error).strip().partition("\n")
    return f"{type(error).__name__}: {first_line}"


def write_text_report(
    snapshot: Snapshot,
    target: Location,
    sections: Sequence[Section],
    timed: bool = False,
) -> list[DataFrame]:
    """Run the sections in parallel, write them in order, and return their results.

    A failing section does not stop the others. The partial report is written to an ``_incomplete`` directory next
    to the target, so it cannot be mistaken for a complete one, and :class:`IncompleteReport` is raised.
    """
    start_time = _utc_now()
    errors = {}

    def run_section(section: Section) -> tuple[DataFrame | None, SectionContent]:
        name = section.query.__name__
        try:
            result_df = checkpoint(section.query(snapshot.spark, snapshot))
            return result_df, list(section.present(result_df.collect(), snapshot))
        except Exception as error:
            errors[name] = summarize_error(error)
            log.warning("Section %s of %s failed: %s", name, target, errors[name])
            return None, [f"Result set {name} failed: {errors[name]}"]

    results, contents = zip(*run_in_parallel(snapshot.spark, run_section, sections))
    items = [item for content in contents for item in content]
    if timed:
        items = [
            ResultSet(["Start Time"], [[start_time]]),
            *items,
            ResultSet(["End Time"], [[_utc_now()]]),
        ]
    lines = [
        f"Collected from [{snapshot}] at {start_time:%Y-%m-%d %H:%M:%S}, as of {snapshot.as_of}"
    ]
    for item in items:
        lines += item.lines() if isinstance(item, ResultSet) else [item]

    location = (
        target.parent / "_incomplete" / f"{target.name}.{start_time:%Y%m%d-%H%M%S-%f}"
        if errors
        else target
    )
    location.write_text("".join(line + LINE_END for line in lines))
    if errors:
        raise IncompleteReport(errors, location)
    return list(results)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
