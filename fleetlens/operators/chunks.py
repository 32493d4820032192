"""Split a period into time windows with a capped row count."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import integer_divide
from fleetlens.functions.times import timestamp_literal, intervals_between
from fleetlens.operators.frames import union_by_name
from fleetlens.period import Period

MIN_WINDOW_DURATION = timedelta(minutes=5)


class RowCapExceeded(RuntimeError):
    """Raised when the row count exceeds the cap and truncating would lose data."""


def validate_row_cap(row_cap: int) -> None:
    """Raise ``ValueError`` if the row cap is less than 1."""
    if row_cap < 1:
        raise ValueError(f"the row cap must be at least 1, not {row_cap}")


def enforce_row_cap(df: DataFrame, row_cap: int) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`RowCapExceeded` if it has more than ``row_cap`` rows."""
    validate_row_cap(row_cap)
    if (row_count := df.count()) > row_cap:
        raise RowCapExceeded(
            f"{row_count} rows exceed the cap of {row_cap}; choose a shorter period"
        )
    return df


@dataclass(frozen=True)
class WindowBisector:
    """Recursively bisects a period into windows, stopping once they are no longer than ``shortest``.

    The smallest windows are called bins. Rows are counted once per bin and rolled up into coarser windows,
    so planning takes one scan regardless of depth.
    """

    period: Period
    shortest: timedelta = MIN_WINDOW_DURATION

    def __post_init__(self) -> None:
        if self.period.end is None:
            raise ValueError("only a period with an end can be divided")

    @property
    def depth(self) -> int:
        """The number of bisections from the full period down to a bin."""
        quotient, remainder = divmod(self.period.end - self.period.start, self.shortest)
        return (quotient if remainder else quotient - 1).bit_length()

    def bin_of(self, time_col: str) -> Column:
        elapsed = intervals_between(
            timestamp_literal(self.period.start), time_col, timedelta.resolution
        )
        return integer_divide(
            elapsed.cast("decimal(19,0)") * 2**self.depth, F.lit(self._microseconds)
        )

    def plan(self, df: DataFrame, time_col: str, *row_caps: int) -> DataFrame:
        """For each row cap, bisect every window that exceeds it and return the resulting windows.

        The windows, including empty ones, partition the period. ``fits`` is false for a bin still over the cap.
        """
        for row_cap in row_caps:
            validate_row_cap(row_cap)
        bin_counts = (
            df.filter(self.period.contains(time_col))
            .groupBy(self.bin_of(time_col).alias("bin"))
            .count()
        )
        exploded_caps = F.explode(F.lit(list(row_caps))).alias("row_cap")
        root_window = bin_counts.selectExpr(
            "0 AS depth", "0L AS place", "coalesce(sum(count), 0) AS row_count"
        )
        # Split a window only if it exceeds the cap. Derive both children from the parent so that empty ones are kept.
        child_windows = (
            bin_counts.selectExpr("*", f"explode(sequence(0, {self.depth})) AS depth")
            .filter("depth > 0")
            .selectExpr(
                "depth", "count", f"shiftright(bin, {self.depth} - depth) AS place"
            )
            .groupBy("depth", F.expr("shiftright(place, 1) AS parent"))
            .agg(
                F.expr("sum(count) AS both"),
                F.expr("sum(count * (place & 1)) AS later"),
            )
            .select("*", exploded_caps)
            .filter("both > row_cap")
            .selectExpr(
                "*", "posexplode(array(both - later, later)) AS (half, row_count)"
            )
            .selectExpr("row_cap", "depth", "2 * parent + half AS place", "row_count")
        )
        windows = (
            union_by_name([root_window.select("*", exploded_caps), child_windows])
            .filter(f"row_count <= row_cap OR depth = {self.depth}")
            .selectExpr(
                "*",
                "row_count <= row_cap AS fits",
                f"shiftleft(place, {self.depth} - depth) AS first_bin",
                f"shiftleft(place + 1, {self.depth} - depth) AS end_bin",
            )
        )
        bounds = {
            "chunk_start": self._bin_start("first_bin"),
            "chunk_end": self._bin_start("end_bin"),
        }
        return windows.withColumns(bounds).drop("place")

    @property
    def _microseconds(self) -> int:
        return (self.period.end - self.period.start) // timedelta.resolution

    def _bin_start(self, bin_col: str) -> Column:
        """Return the earliest timestamp, to the microsecond, that :meth:`bin_of` assigns to this bin."""
        num_bins = 2**self.depth
        elapsed = integer_divide(
            F.col(bin_col).cast("decimal(19,0)") * self._microseconds + (num_bins - 1),
            F.lit(num_bins),
        )
        return (
            timestamp_literal(self.period.start) + F.lit(timedelta.resolution) * elapsed
        )
