"""Time-proximity joins and interval merging that avoid pairwise row comparisons."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import time_bucket
from fleetlens.operators.joins import Lookup, join_lookups


def select_boundary_anchors(
    anchors: DataFrame, key: str, time: str, radius: timedelta
) -> DataFrame:
    """Keep the first and last anchor per key and time bucket. These match every row that the others would."""
    bucket_bounds = anchors.groupBy(key, time_bucket(time, radius)).agg(
        F.array(F.min(time), F.max(time)).alias("ends")
    )
    return bucket_bounds.select(key, F.explode(F.array_distinct("ends")).alias(time))


def flag_near_anchors(
    df: DataFrame, anchors: DataFrame, key: str, time: str, radius: timedelta, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags rows strictly within ``radius`` of an anchor with the same key.

    Timestamps are bucketed with a width of ``radius``. A row is near an anchor if it is near the latest one in
    its own or the previous bucket, or the earliest one in the next. Each row therefore joins to a single summary
    row, regardless of how many anchors are nearby.
    """
    bucket_bounds = (
        anchors.select(
            key,
            time,
            time_bucket(time, radius).alias("_slot"),
            F.expr("explode(array(-1, 0, 1)) AS _step"),
        )
        .groupBy(key, F.expr("_slot + _step AS _slot"))
        .agg(
            (F.max(F.when(F.expr("_step >= 0"), F.col(time))) + radius).alias(
                "_near_until"
            ),
            (F.min(F.when(F.expr("_step < 0"), F.col(time))) - radius).alias(
                "_near_from"
            ),
        )
    )
    joined_df = join_lookups(
        df.withColumn("_slot", time_bucket(time, radius)),
        Lookup(bucket_bounds, key, "_slot"),
    )
    is_near = (F.col(time) < F.col("_near_until")) | (F.col(time) > F.col("_near_from"))
    return joined_df.select(*df.columns, F.coalesce(is_near, F.lit(False)).alias(name))


def filter_near_anchors(
    df: DataFrame, anchors: DataFrame, key: str, time: str, radius: timedelta
) -> DataFrame:
    """Return the rows strictly within ``radius`` of an anchor with the same key, without duplicating any."""
    return (
        flag_near_anchors(df, anchors, key, time, radius, "_near")
        .filter("_near")
        .drop("_near")
    )


def sessionize_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    name: str,
) -> DataFrame:
    """Add each interval's session start as column ``name``. Intervals at most ``gap`` apart share a session.

    All intervals for a key are sorted in one task, so pre-aggregate events to one interval per time bucket.
    The interval count is then bounded by the time range covered, even for a hot key.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        prev_max_end.isNull() | (F.col(start_col) > prev_max_end + gap),
        F.col(start_col),
    )
    return intervals.withColumn(name, session_start).withColumn(
        name, F.max(name).over(window)
    )
