"""Value formatting for exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from fleetlens.functions.times import format_timestamp_millis


def format_cell(field: StructField) -> Column:
    """Format a column as a string for export. Nulls are preserved, since each format represents them differently."""
    value = F.col(field.name)
    match field.dataType:
        case BooleanType():
            return value.cast("int").cast("string")
        case DateType() | TimestampNTZType() | TimestampType():
            return format_timestamp_millis(value)
        case BinaryType():
            return F.concat(F.lit("0x"), F.hex(value))
        case DecimalType(scale=scale) if scale > 0:
            # With ANSI mode off, a plain cast would write small decimals in scientific notation.
            return F.call_function("format_number", value, F.lit("0." + "0" * scale))
        case _:
            return value.cast("string")
