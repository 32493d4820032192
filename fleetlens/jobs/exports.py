"""Exports of plain tables, in the formats that the report tool imports."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import null_to_empty
from fleetlens.operators.chunks import WindowBisector, validate_row_cap
from fleetlens.operators.frames import join_aggregates, create_literal_df
from fleetlens.period import Period
from fleetlens.plans.lookups import names
from fleetlens.plans.unapproved import (
    DEFAULT_ROW_CAP,
    get_default_period,
    select_candidates,
)
from fleetlens.plans.vocabulary import is_new_unapproved
from fleetlens.sinks.chunked import ChunkedExport
from fleetlens.sinks.csv import to_csv_record, wrap_in_literal_quotes, write_csv
from fleetlens.sinks.fixed_width import format_table_lines, write_fixed_width
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import (
    materialize,
    require_new_output_location,
    resolve_output_location,
)

log = logging.getLogger(__name__)

_CATALOGUE_COLUMNS = (
    "antibody_id",
    "file_hash",
    "company",
    "creation_date",
    "trust_value",
)
_CANDIDATE_HEADERS = {
    name: name for name in ("event_id", "event_time", "host_id", "name", "param1")
}


def event_csv_export(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write the full event log as CSV, without a shuffle, and return each event's CSV record."""
    events_df = (
        open_snapshot(spark, source)
        .events()
        .select(
            "event_id",
            "event_time",
            F.to_date("event_time").alias("day"),
            is_new_unapproved().alias("is_new_unapproved"),
            "username",
            "param1",
            F.col("param2").cast("binary"),
            wrap_in_literal_quotes(null_to_empty("param3")).alias("param3"),
        )
    )
    write_csv(events_df, require_new_output_location(spark, output, "events"))
    return events_df.select(
        "event_id", to_csv_record(events_df, events_df.columns).alias("record")
    )


def fixed_width_export(
    spark: SparkSession, source: Source, output: PathLike | None = None
) -> DataFrame:
    """Write the file catalogue as a fixed-width table, sorted by file ID, and return its numbered lines."""
    target = require_new_output_location(spark, output, "catalogue")
    catalogue_df = open_snapshot(spark, source).table("antibodies")
    lines_df = format_table_lines(
        catalogue_df.select(*_CATALOGUE_COLUMNS), order=["antibody_id"]
    )
    write_fixed_width(lines_df, target)
    return lines_df


def unapproved_chunk_export(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    period: Period | None = None,
    min_chunks: int = 8,
    row_cap: int = DEFAULT_ROW_CAP,
    stop_after: int | None = None,
) -> DataFrame:
    """Export a period's unenriched candidates in time-based chunks, and summarize each chunk by reading it back.

    Chunk size is capped at the candidate count divided by ``min_chunks`` (rounded up) or ``row_cap``, whichever is
    smaller. A window that cannot be split to fit is marked ``too_large``: no file is written for it, and the CLI exits
    with an error. ``stop_after`` limits the number of chunks written, leaving the rest ``missing``. Rerunning with
    the same ``output`` writes only the missing chunks.
    """
    validate_row_cap(row_cap)
    snapshot = open_snapshot(spark, source)
    bisector = WindowBisector(period or get_default_period(snapshot))
    events_df = snapshot.events(bisector.period)
    candidates_df = materialize(
        select_candidates(
            events_df, snapshot, ["event_time", "host_id", "param1"], [names(snapshot)]
        )
    )
    row_cap = min(max(math.ceil(candidates_df.count() / min_chunks), 1), row_cap)
    folder = resolve_output_location(spark, output, "candidates")
    folder.claim(
        snapshot.job("unapproved_chunk_export", period=bisector.period, row_cap=row_cap)
    )
    export = ChunkedExport(
        folder,
        "candidates",
        bisector,
        bisector.plan(candidates_df, "event_time", row_cap),
    )
    export.write(
        candidates_df,
        "event_time",
        ["event_time", "event_id"],
        _CANDIDATE_HEADERS,
        at_most=stop_after,
    )
    for name in export.too_large():
        log.error(
            "The window %s has more than %d candidates and was not exported",
            name,
            row_cap,
        )
    return _summarize_chunks(spark, export)


def _summarize_chunks(spark: SparkSession, export: ChunkedExport) -> DataFrame:
    statuses = {
        chunk.name: "written" if chunk.fits else "too_large" for chunk in export.chunks
    }
    statuses |= {chunk.name: "missing" for chunk in export.missing()}
    stats_df = (
        export.read(_CANDIDATE_HEADERS)
        .groupBy("chunk_name")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(bigint(event_id)) AS min_event_id"),
            F.expr("max(bigint(event_id)) AS max_event_id"),
        )
    )
    summary_df = join_aggregates(
        create_literal_df(spark, statuses.items(), "chunk_name string, status string"),
        "chunk_name",
        stats_df,
    )
    return summary_df.withColumn(
        "row_count", F.expr("if(status = 'written', coalesce(row_count, 0), NULL)")
    )
