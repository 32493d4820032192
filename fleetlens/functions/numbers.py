"""Integer and decimal arithmetic that matches the server's truncation and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName, as_column


def has_mask(flags: ColumnOrName, mask: int) -> Column:
    """Check whether every bit of ``mask`` is set in ``flags``."""
    return as_column(flags).bitwiseAND(mask) == mask


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, truncating toward zero. Returns null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def decimal_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, precision: int, scale: int
) -> Column:
    """Return the ratio of two integers as a decimal, rounded half up without floating-point arithmetic."""
    ratio = F.try_divide(
        as_column(dividend).cast("decimal(19,0)"),
        as_column(divisor).cast("decimal(19,0)"),
    )
    return ratio.cast(f"decimal({precision},{scale})")


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero, to suppress floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))
