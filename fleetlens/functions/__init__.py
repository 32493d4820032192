"""Column expressions that use only Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as a column name like Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def exact_column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
