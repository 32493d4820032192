"""The fleet load text report."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.jobs import headers
from fleetlens.operators.frames import union_by_name
from fleetlens.plans.load import (
    ALL_AGENTS_LABEL,
    agent_sync_percent,
    daily_throughput,
    host_load_averages,
    performance_history,
    queue_backlog,
    has_latency_metrics,
)
from fleetlens.sinks.text_report import (
    SectionContent,
    ResultSet,
    Section,
    write_text_report,
)
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import require_new_output_location


def fleet_load_report(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write agent sync, load per host, backlog, daily throughput and performance history as one text file.

    Returns every metric in long format, keyed by section, row and measure, for tracking across runs.
    """
    snapshot = open_snapshot(spark, source)
    sections = [
        Section(agent_sync_percent, _make_table_renderer(headers.AGENT_SYNC)),
        Section(host_load_averages, _make_table_renderer(headers.HOST_LOAD)),
        Section(queue_backlog, _make_table_renderer(headers.QUEUE_BACKLOG)),
        Section(daily_throughput, _throughput_table),
        Section(performance_history, _history_table),
    ]
    report_path = require_new_output_location(spark, output, "report.rpt")
    sync_df, averages_df, backlog_df, throughput_df, history_df = write_text_report(
        snapshot, report_path, sections
    )
    # Throughput has only one row per day for three weeks, so an unpartitioned window is safe.
    day_rank = F.row_number().over(Window.orderBy(F.desc("day")))
    numbered_dfs = [
        sync_df.withColumn(
            "row_no", F.when(F.col("cohort") == ALL_AGENTS_LABEL, 1).otherwise(2)
        ).drop("cohort"),
        averages_df.withColumn("row_no", F.lit(1)),
        backlog_df.withColumn("row_no", F.lit(1)),
        throughput_df.withColumn("row_no", day_rank).drop("day"),
        history_df.withColumnRenamed("sample_no", "row_no").drop(
            "date_created", *_get_unrecorded_columns(snapshot)
        ),
    ]
    return union_by_name(
        _unpivot_metrics(section.query.__name__, df)
        for section, df in zip(sections, numbered_dfs)
    )


def _unpivot_metrics(section_name: str, rows: DataFrame) -> DataFrame:
    metric_exprs = (
        f"double({name}) AS {name}" for name in rows.columns if name != "row_no"
    )
    labelled_df = rows.selectExpr(
        f"'{section_name}' AS section", "row_no", *metric_exprs
    )
    return labelled_df.unpivot(["section", "row_no"], None, "measure", "figure")


def _get_unrecorded_columns(snapshot: Snapshot) -> list[str]:
    return [] if has_latency_metrics(snapshot) else ["sql_latency_ms"]


def _make_table_renderer(
    titles: Mapping[str, str],
) -> Callable[[list[Row], Snapshot], SectionContent]:
    return lambda rows, snapshot: [ResultSet.of(rows, titles)]


def _throughput_table(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    yield ResultSet.of(
        sorted(rows, key=lambda row: row.day, reverse=True), headers.DAILY_THROUGHPUT
    )


def _history_table(rows: list[Row], snapshot: Snapshot) -> SectionContent:
    titles = {
        name: title
        for name, title in headers.PERFORMANCE_HISTORY.items()
        if name not in _get_unrecorded_columns(snapshot)
    }
    yield ResultSet.of(sorted(rows, key=lambda row: row.sample_no), titles)
