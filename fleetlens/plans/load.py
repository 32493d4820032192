"""Reports on the load the fleet generates and on server throughput and backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import decimal_ratio, integer_divide
from fleetlens.functions.text import starts_with_any
from fleetlens.operators.frames import join_aggregates
from fleetlens.period import Period
from fleetlens.plans.hosts import get_live_hosts
from fleetlens.plans.settings import get_cached_settings
from fleetlens.sources.schemas import PERFORMANCE_SAMPLE_SCHEMA
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot

# The defcon_code of a disabled agent, and the labels of the cohorts that include and exclude disabled agents.
DEFCON_DISABLED = 80
ALL_AGENTS_LABEL = "overall (all non deleted)"
ENABLED_AGENTS_LABEL = "non-disabled (defcon <> 80)"

_MS_PER_HOUR = 3_600_000


def _get_recently_polled_hosts(snapshot: Snapshot, days: int) -> DataFrame:
    return get_live_hosts(snapshot).filter(
        Period.after(snapshot.days_ago(days)).contains("last_poll_date")
    )


def agent_sync_percent(
    spark: SparkSession, source: Source, *, days: int = 3
) -> DataFrame:
    """Return the average file sync percentage of agents that polled recently, with and without disabled agents."""
    hosts = _get_recently_polled_hosts(open_snapshot(spark, source), days)
    backlog = hosts.selectExpr(
        "defcon_code",
        "try_divide(100 * double(ab_queue_size), 1 + ab_cache_size) AS percent",
    )
    averages = backlog.agg(
        F.avg("percent").alias(ALL_AGENTS_LABEL),
        F.expr(f"avg(percent) FILTER (WHERE defcon_code != {DEFCON_DISABLED})").alias(
            ENABLED_AGENTS_LABEL
        ),
    )
    # Round off floating-point error first, or an average ending in exactly .5 could be truncated the wrong way.
    return averages.unpivot([], None, "cohort", "waiting").selectExpr(
        "cohort", "bigint(round(100.5 - waiting, 9)) AS sync_percent"
    )


def host_load_averages(
    spark: SparkSession, source: Source, *, days: int = 1
) -> DataFrame:
    """Return the host count and the average daily file operations and events per connected host."""
    snapshot = open_snapshot(spark, source)
    return (
        snapshot.table("hostmain")
        .withColumn(
            "included", Period.after(snapshot.days_ago(days)).contains("perf_last_poll")
        )
        .selectExpr(
            "deleted",
            "included",
            "if(included, ab_queue_diff + total_ab_operations_diff, NULL) AS operations",
            "if(included, total_events_diff, NULL) AS events",
        )
        .agg(
            F.expr("count_if(deleted = 0) AS non_deleted_hosts"),
            F.expr("count_if(included) AS hosts_included"),
            integer_divide(F.sum("operations"), F.count("operations")).alias(
                "avg_file_operations"
            ),
            integer_divide(F.sum("events"), F.count("events")).alias("avg_events"),
        )
    )


def queue_backlog(spark: SparkSession, source: Source, *, days: int = 1) -> DataFrame:
    """Return the file operation and event backlogs on connected agents, and the file backlog on the server."""
    snapshot = open_snapshot(spark, source)
    server_backlog = snapshot.side_table("temp_antibody_instances").selectExpr(
        "count(*)"
    )
    return (
        _get_recently_polled_hosts(snapshot, days)
        .selectExpr(
            "sum(ab_queue_size) AS agent_file_backlog",
            "sum(event_queue_size) AS agent_event_backlog",
        )
        .withColumn("server_file_backlog", server_backlog.scalar())
    )


def daily_throughput(
    spark: SparkSession, source: Source, *, days: int = 21
) -> DataFrame:
    """Return the server's ingest volume and processing time for each recent day on which it processed files.

    If the snapshot is partitioned by time, only the recent partitions of all five tables are read.
    """
    snapshot = open_snapshot(spark, source)
    period = Period(snapshot.days_ago(days))

    def aggregate_by_day(df: DataFrame, time_col: str, *agg_exprs: str) -> DataFrame:
        return df.groupBy(F.expr(f"date({time_col}) AS day")).agg(
            *map(F.expr, agg_exprs)
        )

    task_runs = snapshot.dated("task_executions", period)
    task_totals = aggregate_by_day(
        task_runs.withColumn(
            "on_files", starts_with_any("task_name", "ProcessFileInstances")
        ),
        "execution_time",
        "sum(coalesce(output_size, 0)) FILTER (WHERE on_files) AS fo_processed",
        "sum(coalesce(duration_ms, 0)) FILTER (WHERE on_files) AS fo_ms",
        "sum(duration_ms) AS task_ms",
    )
    events = snapshot.received(period)
    file_rules = snapshot.dated("holder_rows", period).filter(
        "source_table = 'file_rules'"
    )
    return join_aggregates(
        task_totals.filter("fo_processed IS NOT NULL"),
        "day",
        aggregate_by_day(
            events,
            "date_created",
            "count(*) AS event_total",
            "count(DISTINCT host_id) AS event_hosts",
        ),
        aggregate_by_day(
            snapshot.dated("antibodies", period),
            "creation_date",
            "count(*) AS files_created",
        ),
        aggregate_by_day(
            snapshot.dated("antibody_instances", period),
            "date_created",
            "count(*) AS instances_created",
        ),
        aggregate_by_day(file_rules, "row_date", "count(*) AS file_rules_created"),
    ).select(
        "day",
        "fo_processed",
        "files_created",
        "instances_created",
        "file_rules_created",
        decimal_ratio("fo_ms", F.lit(_MS_PER_HOUR), 18, 2).alias("fo_hours"),
        integer_divide("fo_processed", "event_hosts").alias("fo_per_host"),
        "event_total",
        "event_hosts",
        integer_divide("event_total", "event_hosts").alias("events_per_host"),
        decimal_ratio("task_ms", F.lit(_MS_PER_HOUR), 18, 2).alias("task_hours"),
    )


def has_latency_metrics(snapshot: Snapshot) -> bool:
    """Return whether the server schema is version 7.2, the only one that records database latency."""
    return (get_cached_settings(snapshot).schema_version or "").startswith("7.2.")


def performance_history(
    spark: SparkSession, source: Source, *, samples: int = 21
) -> DataFrame:
    """Return the server's latest processing rate and backlog samples, numbered from 1, newest first."""
    snapshot = open_snapshot(spark, source)
    newest_first = [F.desc("execution_time"), "performance"]
    latest = (
        snapshot.table("task_executions")
        .filter("performance IS NOT NULL")
        .orderBy(*newest_first)
        .limit(samples)
        .select(
            F.row_number().over(Window.orderBy(*newest_first)).alias("sample_no"),
            *(f"performance.{name}" for name in PERFORMANCE_SAMPLE_SCHEMA.names),
            F.expr("execution_time AS date_created"),
        )
    )
    return (
        latest
        if has_latency_metrics(snapshot)
        else latest.withColumn("sql_latency_ms", F.expr("double(NULL)"))
    )
