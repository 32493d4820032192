"""Grouping that matches the server's collation, and key validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import fold


def collapse(df: DataFrame, columns: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group by ``columns`` and aggregate, ignoring case and trailing spaces.

    Each string column takes the minimum original value in its group, so the result does not depend on row order.
    """
    dtypes = dict(df.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    keys = [f"_{name}_key" if name in string_cols else name for name in columns]
    keyed_df = df.withColumns({f"_{name}_key": fold(name) for name in string_cols})
    # min() on a string forces a sort-based aggregation. A leading hash key lets the sort compare a single number.
    aggregated_df = keyed_df.groupBy(F.xxhash64(*keys), *keys).agg(
        *(F.min(name).alias(name) for name in string_cols), *aggregates
    )
    return aggregated_df.select(
        *columns, *aggregated_df.columns[1 + len(keys) + len(string_cols) :]
    )


def find_first_invalid_key(df: DataFrame, key_cols: Sequence[str]) -> dict | None:
    """Return one key that is duplicated or contains a null, as a dict by column, or ``None`` if all are valid."""
    is_invalid = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key_cols)]
    )
    invalid_row = df.groupBy(*key_cols).count().filter(is_invalid).drop("count").first()
    return invalid_row and invalid_row.asDict()
