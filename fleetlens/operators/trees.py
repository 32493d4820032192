"""Expand paths into their ancestor directories for rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_directories(df: DataFrame, path_col: str, output_col: str) -> DataFrame:
    """Return one row for the full path and one for each prefix that ends before a slash or backslash.

    Prefixes that contain only separators are excluded.
    """
    prefix = F.expr("substring_index(_slashed, '/', _segments)")
    return (
        df.withColumn("_slashed", F.replace(path_col, F.lit("\\"), F.lit("/")))
        .withColumn(
            "_segments",
            F.expr("explode(sequence(1, array_size(split(_slashed, '/'))))"),
        )
        .filter(F.btrim(prefix, F.lit("/")) != "")
        .select(*df.columns, F.left(path_col, F.length(prefix)).alias(output_col))
    )
