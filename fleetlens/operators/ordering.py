"""Order-dependent operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.operators.frames import union_by_name
from fleetlens.operators.joins import get_shuffle_partitions
from fleetlens.storage.scratch import checkpoint, materialize


def row_index_in_partition() -> Column:
    """Return the zero-based row index in a partition: the documented low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def numbered(df: DataFrame, order_by: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Sort the rows and add a global row number starting at 1.

    The sort is range-partitioned, and each partition is offset by the row count of the preceding partitions.
    """
    sorted_df = checkpoint(df.orderBy(*order_by))
    row_counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_df.withColumn(name, partition_offset + row_index_in_partition())


def number_duplicates(df: DataFrame, name: str, piece_rows: int = 2**16) -> DataFrame:
    """Number the duplicates of each row from 0. The result is cheap to read several times.

    Duplicates are counted before the shuffle and regenerated after it. If a row has more than ``piece_rows``
    duplicates, they are generated in chunks of that size, distributed across all tasks.
    """
    counts = materialize(df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies")))
    overflow_chunks = (
        counts.filter(F.col("_copies") > piece_rows)
        .withColumn(
            "_first",
            F.expr(f"explode(sequence({piece_rows}L, _copies - 1, {piece_rows}))"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    duplicate_index = F.expr(
        f"explode(sequence(_first, least(_first + {piece_rows}, _copies) - 1))"
    )
    chunks = counts.withColumn("_first", F.expr("0L")).union(overflow_chunks)
    return chunks.select(*df.columns, duplicate_index.alias(name))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Replace each named column with its ``F.sum``, ``F.min`` or ``F.max`` over the group's preceding rows.

    ``bucket`` splits large groups and must be non-decreasing in the sort order. Only the per-bucket aggregates are
    combined in a single task. Each bucket is then seeded with an extra row that aggregates all preceding buckets.
    """
    bucketed = df.withColumns({"_bucket": bucket, "_is_input": F.lit(True)})
    preceding = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*preceding)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_input", *order_by)
        .rowsBetween(*preceding)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                name: aggregate(name).over(preceding_buckets)
                for name, aggregate in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        union_by_name([bucketed, seed_rows])
        .withColumns(
            {
                name: aggregate(name).over(preceding_rows)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_is_input")
        .drop("_bucket", "_is_input")
    )


def exact_median(
    df: DataFrame, key_col: str, value_col: str, bucket_width: float, name: str
) -> DataFrame:
    """Compute the exact median for each non-null key, averaging the two middle values for an even count.

    Spark's ``median`` holds all of a group's values in memory. This uses a histogram to find the bucket containing
    the median, then sorts only the distinct values in that bucket.
    """
    bucketed = df.filter(F.col(value_col).isNotNull()).select(
        key_col,
        F.col(value_col).alias("value"),
        F.floor(F.col(value_col) / bucket_width).alias("bucket"),
    )
    key_window = Window.partitionBy(key_col)
    median_buckets = (
        bucketed.groupBy(key_col, "bucket")
        .count()
        .withColumn("through", F.sum("count").over(key_window.orderBy("bucket")))
        .withColumn("total", F.sum("count").over(key_window))
        .filter("2 * (through - count) <= total AND 2 * through >= total")
        .selectExpr(key_col, "bucket", "through - count AS below", "total")
    )
    bucket_window = Window.partitionBy(key_col, "bucket").orderBy("value")
    return (
        bucketed.groupBy(key_col, "bucket", "value")
        .count()
        .join(median_buckets, [key_col, "bucket"])
        .withColumn("through", F.col("below") + F.sum("count").over(bucket_window))
        .filter("2 * (through - count) <= total AND 2 * through >= total")
        .groupBy(key_col)
        .agg(F.avg("value").alias(name))
    )
