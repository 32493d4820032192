"""Event delivery metrics: ingestion lag, event volume and distinct host counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import (
    timestamp_literal,
    seconds_between,
    intervals_between,
)
from fleetlens.operators.frames import join_aggregates, union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.operators.ordering import exact_median, aggregate_preceding_rows
from fleetlens.period import Period
from fleetlens.plans.lookups import build_policy_lookup
from fleetlens.plans.vocabulary import nullify_zero_id
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import materialize

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _get_events_with_lag(snapshot: Snapshot) -> DataFrame:
    """Return events with their delivery ``lag`` in seconds, which is negative if the agent's clock runs ahead."""
    events = snapshot.events().filter(
        "event_time IS NOT NULL AND date_created IS NOT NULL"
    )
    return events.select(
        "event_id",
        "host_id",
        "event_time",
        seconds_between("event_time", "date_created").alias("lag"),
    )


def host_delivery_lag(
    spark: SparkSession,
    source: Source,
    *,
    late_seconds: int = 3600,
    piece_rows: int = 2**20,
) -> DataFrame:
    """Compute delivery lag statistics per host, to find hosts with late events or clock skew.

    An event is out of order if it occurred before an event with a lower id on the same host. The log is scanned once.
    A host with up to ``piece_rows`` events is processed in one task; larger hosts are split into chunks of that size.
    """
    events = materialize(
        _get_events_with_lag(open_snapshot(spark, source)).filter("host_id IS NOT NULL")
    )
    host_stats = materialize(
        events.groupBy("host_id").agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(lag < 0) AS ahead_events"),
            F.count_if(F.col("lag") > late_seconds).alias("late_events"),
            F.expr("max(lag) AS max_lag"),
            F.expr(
                f"(double(max(event_id)) - min(event_id) + 1) * {piece_rows} / count(*) AS ids_per_piece"
            ),
        )
    )
    skewed_hosts = materialize(
        host_stats.filter(F.col("event_count") > piece_rows).select(
            "host_id", "ids_per_piece"
        )
    )
    regular_events, skewed_events = (
        join_lookups(events, Lookup(skewed_hosts, "host_id"), how=how)
        for how in ("left_anti", "inner")
    )
    out_of_order_count = F.expr("count_if(event_time < latest) AS out_of_order_events")

    preceding_window = (
        Window.partitionBy("host_id")
        .orderBy("event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    regular_stats = (
        regular_events.withColumn("latest", F.max("event_time").over(preceding_window))
        .groupBy("host_id")
        .agg(out_of_order_count, F.expr("median(lag) AS median_lag"))
    )
    chunk_id = F.expr("floor(event_id / ids_per_piece)")
    with_running_max = aggregate_preceding_rows(
        skewed_events.selectExpr("*", "event_time AS latest"),
        ["host_id"],
        ["event_id"],
        chunk_id,
        latest=F.max,
    )
    medians = exact_median(
        skewed_events, "host_id", "lag", bucket_width=10, name="median_lag"
    )
    skewed_stats = join_aggregates(
        with_running_max.groupBy("host_id").agg(out_of_order_count), "host_id", medians
    )
    return join_aggregates(
        host_stats, "host_id", union_by_name([regular_stats, skewed_stats])
    ).select(
        "host_id",
        "event_count",
        "ahead_events",
        "late_events",
        "out_of_order_events",
        "median_lag",
        "max_lag",
    )


def approx_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate delivery lag percentiles per policy, which show how long a reporting period stays incomplete.

    The rank error of each percentile is at most 1/10,000 of the policy's event count.
    """
    snapshot = open_snapshot(spark, source)
    return (
        join_lookups(
            _get_events_with_lag(snapshot).drop("event_time"),
            build_policy_lookup(snapshot),
        )
        .groupBy("policy")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("percentile_approx(lag, array(0.5, 0.95, 0.99), 10000) AS lags"),
        )
        .selectExpr(
            "policy",
            "event_count",
            "lags[0] AS lag_p50",
            "lags[1] AS lag_p95",
            "lags[2] AS lag_p99",
        )
    )


def undelivered_events_timeline(
    spark: SparkSession, source: Source, *, days: int = 21
) -> DataFrame:
    """Compute the agent backlog at each full hour: events that had occurred but not yet been received.

    The hours during which an event was pending are encoded as one bitmask per day. Each host's masks are merged
    with a bitwise OR, and identical masks are aggregated before they are exploded into hours.
    """
    snapshot = open_snapshot(spark, source)
    period = Period.whole_days(snapshot.as_of, days)
    hour = timedelta(hours=1)

    def count_hours_before(column: str) -> Column:
        """Count the timeline's hour boundaries that are strictly before the timestamp in ``column``."""
        elapsed_hours = intervals_between(
            timestamp_literal(period.start - hour + timedelta.resolution), column, hour
        )
        return F.least(F.greatest(elapsed_hours, F.lit(0)), F.lit(24 * days)).cast(
            "int"
        )

    pending_masks = (
        snapshot.received(Period.after(period.start))
        .filter("event_time < date_created")
        .withColumns(
            {
                "first": count_hours_before("event_time"),
                "stop": count_hours_before("date_created"),
            }
        )
        .filter("first < stop")
        .selectExpr(
            "*",
            "explode(sequence(int(first div 24), int((stop - 1) div 24))) AS day_no",
        )
        .selectExpr(
            "*",
            "greatest(first - 24 * day_no, 0) AS first_bit",
            "least(stop - 24 * day_no, 24) AS stop_bit",
        )
        .selectExpr("*", "shiftleft(1, stop_bit) - shiftleft(1, first_bit) AS hours")
    )
    event_counts = pending_masks.groupBy("day_no", "hours").agg(
        F.expr("count(*) AS events"), F.expr("min(event_time) AS oldest")
    )
    host_counts = (
        pending_masks.filter("host_id IS NOT NULL")
        .groupBy("day_no", "host_id")
        .agg(F.expr("bit_or(hours) AS hours"))
        .groupBy("day_no", "hours")
        .agg(F.expr("count(*) AS hosts"))
    )
    hourly_counts = (
        union_by_name([event_counts, host_counts])
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter("bit_get(hours, hour) = 1")
        .withColumn("hour_no", F.expr("bigint(24 * day_no + hour)"))
    )
    return (
        union_by_name(
            [hourly_counts, spark.range(24 * days, numPartitions=1).toDF("hour_no")]
        )
        .groupBy(
            (timestamp_literal(period.start) + F.lit(hour) * F.col("hour_no")).alias(
                "moment"
            )
        )
        .agg(
            F.expr("coalesce(sum(events), 0) AS waiting_events"),
            F.expr("coalesce(sum(hosts), 0) AS waiting_hosts"),
            F.expr("min(oldest) AS oldest_event_time"),
        )
    )


def host_volume_anomalies(
    spark: SparkSession, source: Source, *, days: int = 21, min_score: float = 10
) -> DataFrame:
    """Find the days on which a host's event volume was far above its baseline.

    The score is the difference from the host's median daily count, in units of the median absolute deviation.
    Both statistics are robust to the spike itself. ``days`` must be odd, so that both medians are integers.
    """
    if days % 2 == 0:
        raise ValueError(f"the number of days must be odd, not {days}")
    snapshot = open_snapshot(spark, source)
    return (
        snapshot.received(Period.whole_days(snapshot.as_of, days))
        .filter("host_id IS NOT NULL")
        .groupBy("host_id", F.expr("date(date_created) AS day"))
        .agg(F.expr("count(*) AS event_count"))
        .groupBy("host_id")
        .agg(F.expr("collect_list(struct(day, event_count)) AS active"))
        .withColumn(
            "counts",
            F.expr(
                f"concat(active.event_count, array_repeat(0L, {days} - size(active)))"
            ),
        )
        .withColumn("usual_count", F.expr(f"sort_array(counts)[{days // 2}]"))
        .withColumn(
            "deviation",
            F.expr(
                f"sort_array(transform(counts, n -> abs(n - usual_count)))[{days // 2}]"
            ),
        )
        .selectExpr("host_id", "inline(active)", "usual_count", "deviation")
        .withColumn(
            "score", F.expr("(event_count - usual_count) / greatest(deviation, 1)")
        )
        .filter(F.col("score") >= min_score)
    )


def approx_daily_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct hosts and files per day and over a trailing seven-day window.

    The log is scanned once to build daily HyperLogLog sketches; weekly estimates use the union of seven sketches.
    """
    daily_sketches = (
        open_snapshot(spark, source)
        .events()
        .filter("date_created IS NOT NULL")
        .groupBy(F.expr("date(date_created) AS received"))
        .agg(
            F.expr("count(*) AS events"),
            F.hll_sketch_agg("host_id", _SKETCH_BITS).alias("hosts"),
            F.hll_sketch_agg(nullify_zero_id(), _SKETCH_BITS).alias("files"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(received, age) AS day"))
        .agg(
            F.expr("max(if(age = 0, events, NULL)) AS event_count"),
            F.expr("max(if(age = 0, hll_sketch_estimate(hosts), NULL)) AS day_hosts"),
            F.expr("max(if(age = 0, hll_sketch_estimate(files), NULL)) AS day_files"),
            F.expr("hll_sketch_estimate(hll_union_agg(hosts)) AS week_hosts"),
            F.expr("hll_sketch_estimate(hll_union_agg(files)) AS week_files"),
        )
        .filter("event_count IS NOT NULL")
    )
