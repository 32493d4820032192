"""Orphan (unreferenced) entry analysis for the append-only path and file name dictionaries.

References are heavily skewed towards a few ids, so ids are always deduplicated or aggregated before the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import decimal_ratio
from fleetlens.operators.frames import union_by_name
from fleetlens.plans.quality import REFERENCING_TABLES
from fleetlens.plans.retention import is_expired_deletion, is_expired_event
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot

# Each dictionary's id and text column. Any column whose name ends with the id column's name is a foreign key to it.
DICTIONARIES = {
    "pathnames": ("pathname_id", "pathname_ci"),
    "filenames": ("filename_id", "filename_ci"),
}


def _entries(snapshot: Snapshot, dictionary: str) -> DataFrame:
    id_column, text_column = DICTIONARIES[dictionary]
    return snapshot.table(dictionary).selectExpr(
        f"'{dictionary}' AS dictionary",
        f"{id_column} AS entry_id",
        f"{text_column} AS entry_text",
    )


def _get_dictionary_references(
    snapshot: Snapshot, dictionary: str, **extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Return one ``entry_id`` row per reference to the dictionary, scanning each table once.

    Each keyword argument adds a column, given as a mapping from referencing table to expression. The column is
    null for tables missing from the mapping.
    """
    id_column, _ = DICTIONARIES[dictionary]

    def get_table_references(table_name: str) -> DataFrame:
        table = snapshot.table(table_name)
        foreign_keys = [
            column for column in table.columns if column.endswith(id_column)
        ]
        extra_exprs = (
            exprs_by_table[table_name].alias(column)
            for column, exprs_by_table in extra_columns.items()
            if table_name in exprs_by_table
        )
        return table.select(
            F.expr(
                f"stack({len(foreign_keys)}, {', '.join(foreign_keys)}) AS entry_id"
            ),
            *extra_exprs,
        )

    return union_by_name(map(get_table_references, REFERENCING_TABLES)).filter(
        "entry_id IS NOT NULL"
    )


def _flag_orphan_entries(
    snapshot: Snapshot, dictionary: str, only: Column | None = None
) -> DataFrame:
    """Return the dictionary entries with an ``is_orphan`` flag. ``only`` is an optional filter on ``entry_id``."""
    entries = _entries(snapshot, dictionary)
    references = _get_dictionary_references(snapshot, dictionary)
    if only is not None:
        entries = entries.filter(only)
        references = references.filter(only)
    referenced_ids = references.distinct().selectExpr("entry_id", "false AS is_orphan")
    return entries.join(referenced_ids, "entry_id", "left").fillna(True, ["is_orphan"])


def used_entries(snapshot: Snapshot, dictionary: str) -> DataFrame:
    """Return the dictionary rows that are still referenced, with all their columns."""
    id_column, _ = DICTIONARIES[dictionary]
    return snapshot.table(dictionary).join(
        _get_dictionary_references(snapshot, dictionary).distinct().toDF(id_column),
        id_column,
        "left_semi",
    )


def orphan_entries(spark: SparkSession, source: Source) -> DataFrame:
    """List the unreferenced dictionary entries that a cleanup can delete."""
    snapshot = open_snapshot(spark, source)
    entries = union_by_name(
        _flag_orphan_entries(snapshot, dictionary) for dictionary in DICTIONARIES
    )
    return entries.filter("is_orphan").select("dictionary", "entry_id", "entry_text")


def orphan_space(spark: SparkSession, source: Source) -> DataFrame:
    """Count each dictionary's orphans and estimate their storage, assuming a uniform entry size.

    Table sizes are those reported by the server.
    """
    snapshot = open_snapshot(spark, source)
    counts = union_by_name(
        _flag_orphan_entries(snapshot, dictionary).selectExpr(
            f"'{dictionary}' AS table_name",
            "count(*) AS rows_count",
            "count_if(is_orphan) AS orphaned_rows",
        )
        for dictionary in DICTIONARIES
    )
    size_columns = {
        metric: snapshot.decode(metric, "table_name").try_cast("bigint")
        for metric in ("total_kb", "used_kb")
    }
    return (
        counts.withColumns(size_columns)
        .withColumn(
            "orphaned_share", decimal_ratio("orphaned_rows", "rows_count", 9, 6)
        )
        .withColumn("orphaned_kb", F.expr("bigint(used_kb * orphaned_share)"))
        .selectExpr(
            "table_name",
            "rows_count",
            "total_kb",
            "used_kb",
            "total_kb - used_kb AS unused_kb",
            "orphaned_rows",
            "orphaned_share",
            "orphaned_kb",
            "used_kb - orphaned_kb AS non_orphaned_kb",
        )
    )


def approx_orphan_share(
    spark: SparkSession, source: Source, *, sample_size: int = 20_000
) -> DataFrame:
    """Estimate each dictionary's share of orphans, to decide whether a full count is worth the shuffle.

    Entries are sampled by a hash of their id. The same predicate filters the referencing tables during the scan,
    so each sampled entry is classified exactly and almost nothing is shuffled. The default sample size gives a
    standard error of at most 0.0036. The share is exact for a dictionary no larger than the sample size.
    """
    snapshot = open_snapshot(spark, source)

    def estimate_share(dictionary: str) -> DataFrame:
        row_count = snapshot.table(dictionary).count()
        is_sampled = F.shiftrightunsigned(F.xxhash64("entry_id"), 2) < 2**62 * min(
            sample_size, row_count
        ) // max(row_count, 1)
        return _flag_orphan_entries(snapshot, dictionary, only=is_sampled).selectExpr(
            f"'{dictionary}' AS dictionary",
            f"{row_count}L AS rows_count",
            "avg(int(is_orphan)) AS estimated_share",
        )

    return union_by_name(map(estimate_share, DICTIONARIES))


def dictionary_holders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the entries each table references, and those it references exclusively and would orphan if truncated."""
    snapshot = open_snapshot(spark, source)
    holder_labels = {table_name: F.lit(table_name) for table_name in REFERENCING_TABLES}
    holder_labels["holder_rows"] = F.expr("'holder_rows.' || source_table")

    def count_references_by_entry(dictionary: str) -> DataFrame:
        existing_ids = _entries(snapshot, dictionary).selectExpr(
            "entry_id", "true AS is_entry"
        )
        return (
            _get_dictionary_references(snapshot, dictionary, holder=holder_labels)
            .groupBy("entry_id", "holder")
            .count()
            .groupBy("entry_id")
            .agg(F.expr("collect_list(struct(holder, count)) AS holders"))
            .join(existing_ids, "entry_id", "left")
            .selectExpr(
                f"'{dictionary}' AS dictionary",
                "is_entry",
                "size(holders) = 1 AS is_sole",
                "inline(holders)",
            )
        )

    return (
        union_by_name(map(count_references_by_entry, DICTIONARIES))
        .groupBy("dictionary", "holder")
        .agg(
            F.expr("sum(count) AS reference_count"),
            F.expr("count_if(is_entry) AS held_entries"),
            F.expr("count_if(is_entry AND is_sole) AS sole_entries"),
        )
    )


def orphans_after_purge(spark: SparkSession, source: Source) -> DataFrame:
    """Find the referenced entries that would be orphaned once expired events and deleted instances are purged."""
    snapshot = open_snapshot(spark, source)
    expired_reference_dates = {
        "agent_events": F.when(is_expired_event(snapshot), F.col("date_created")),
        "holder_rows": F.when(is_expired_deletion(snapshot), F.col("row_date")),
    }
    return union_by_name(
        _get_dictionary_references(
            snapshot, dictionary, purged_use=expired_reference_dates
        )
        .groupBy("entry_id")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("count(purged_use) AS lost_references"),
            F.expr("max(purged_use) AS last_used"),
        )
        .filter("lost_references = uses")
        .join(_entries(snapshot, dictionary), "entry_id")
        .select("dictionary", "entry_id", "lost_references", "last_used")
        for dictionary in DICTIONARIES
    )
