"""Reporting periods."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_literal


@dataclass(frozen=True)
class Period:
    """The half-open interval ``[start, end)`` in server time.

    An open-ended period also includes future-dated events from agents whose clocks run ahead.
    """

    start: datetime
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.start >= self.end:
            raise ValueError(
                f"the period's start ({self.start}) must be before its end ({self.end})"
            )

    def __str__(self) -> str:
        return f"[{self.start}, {self.end or '...'})"

    @classmethod
    def ending(cls, end: datetime, days: int) -> Self:
        """Return the period covering the ``days`` days before ``end``."""
        return cls(end - timedelta(days=days), end)

    @classmethod
    def whole_days(cls, as_of: datetime, days: int) -> Self:
        """Return the period covering the last ``days`` complete calendar days before ``as_of``."""
        return cls.ending(datetime.combine(as_of.date(), time()), days)

    @classmethod
    def after(cls, timestamp: datetime) -> Self:
        """Return the open-ended period strictly after ``timestamp``."""
        return cls(timestamp + timedelta.resolution)

    def contains(self, column: str) -> Column:
        """Check whether a timestamp column is within the period, in a form that supports predicate pushdown."""
        lower_bound = F.col(column) >= timestamp_literal(self.start)
        return (
            lower_bound
            if self.end is None
            else lower_bound & (F.col(column) < timestamp_literal(self.end))
        )
