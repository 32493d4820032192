"""Data quality checks for a snapshot.

Tables are copied sequentially from a live server, so they may contain duplicate rows and dangling foreign
keys. In the reports, these problems would show up only as blank values.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.frames import join_aggregates, create_literal_df, union_by_name
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.session import run_in_parallel
from fleetlens.sources.file_counts import find_incomplete_partitions
from fleetlens.sources.footers import check_data_files
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot
from fleetlens.storage.scratch import checkpoint

# Tables that contain foreign keys.
REFERENCING_TABLES = (
    "agent_events",
    "antibody_instances",
    "antibodies",
    "antibody_instance_groups",
    "holder_rows",
)


def snapshot_load_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every data file against its table's schema, and count rows, duplicates, nulls and key violations.

    Rows with different keys cannot be duplicates, so the wide, keyed tables shuffle only their keys. Full rows
    are compared only where a key violation is found.
    """
    snapshot = open_snapshot(spark, source)
    snapshot.check_tables()
    summary = checkpoint(
        union_by_name(
            _summarize_key_quality(snapshot, table_name) for table_name in TABLES
        )
    )
    for (table_name,) in (
        summary.filter("key_faults > 0").select("table_name").collect()
    ):
        duplicate_count = _count_duplicate_rows(
            snapshot.table(table_name), TABLES[table_name].key
        )
        updated_count = F.when(
            F.col("table_name") == table_name, duplicate_count.scalar()
        ).otherwise(F.col("repeated_rows"))
        summary = summary.withColumn("repeated_rows", updated_count)
    return summary


def _summarize_key_quality(snapshot: Snapshot, table_name: str) -> DataFrame:
    df = snapshot.table(table_name)
    key_cols = TABLES[table_name].key
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in df.columns)
    invalid_key_expr = " OR ".join(
        ["copies > 1", *(f"{column} IS NULL" for column in key_cols)]
    )
    key_counts = df.groupBy(*(key_cols or df.columns)).agg(
        F.expr("count(*) AS copies"), F.expr(f"sum({null_count_expr}) AS nulls")
    )
    return key_counts.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies - 1), 0) AS repeated_rows",
        "coalesce(sum(nulls), 0) AS null_cells",
        (
            f"coalesce(sum(if({invalid_key_expr}, copies, 0)), 0) AS key_faults"
            if key_cols
            else "bigint(NULL) AS key_faults"
        ),
    )


def _count_duplicate_rows(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    keyed_df = df.withColumn("_key", F.struct(*key_cols))
    duplicate_keys = keyed_df.groupBy("_key").count().filter("count > 1")
    row_counts = (
        join_lookups(keyed_df, Lookup(duplicate_keys, "_key"), how="left_semi")
        .groupBy(*df.columns)
        .count()
    )
    return row_counts.selectExpr("coalesce(sum(count - 1), 0)")


def snapshot_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each table's damaged files from Parquet footers alone, with the first error in file name order.

    Other queries fail on the first error. This one distinguishes a single bad file from a table that must be recopied.
    Missing files and files with unreadable footers count as damaged, but their rows are unknown and not counted.
    """
    snapshot = open_snapshot(spark, source)

    def audit_table(table_name: str) -> DataFrame:
        df = snapshot.unchecked(table_name, TABLES[table_name].schema)
        missing_files = find_incomplete_partitions(
            df, table_name, snapshot.written_files(table_name)
        )
        file_checks = check_data_files(df, table_name).selectExpr("*", "1L AS files")
        return union_by_name(
            [
                file_checks,
                create_literal_df(
                    spark, missing_files, "file string, files bigint, fault string"
                ),
            ]
        ).selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(row_count) FILTER (WHERE fault IS NULL), 0) AS sound_rows",
            "coalesce(sum(row_count) FILTER (WHERE fault IS NOT NULL), 0) AS damaged_rows",
            "coalesce(sum(files) FILTER (WHERE fault IS NOT NULL), 0) AS damaged_files",
            "min_by(fault, file) FILTER (WHERE fault IS NOT NULL) AS first_fault",
        )

    return union_by_name(run_in_parallel(spark, audit_table, TABLES))


def table_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's row count, file count and size in KB, using only file listings and Parquet footers.

    Files do not preallocate space, so the full size is reported as used.
    """
    snapshot = open_snapshot(spark, source)
    file_reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)

    def get_table_stats(table_name: str) -> DataFrame:
        table_name_expr = f"'{table_name}' AS table_name"
        file_sizes = file_reader.load(snapshot.location(table_name).pattern).selectExpr(
            table_name_expr, "length"
        )
        return union_by_name(
            [
                snapshot.table(table_name).selectExpr(
                    table_name_expr, "count(*) AS row_count"
                ),
                file_sizes,
            ]
        )

    return (
        union_by_name(map(get_table_stats, TABLES))
        .groupBy("table_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(length) AS file_count"),
            F.expr("(coalesce(sum(length), 0) + 1023) div 1024 AS total_kb"),
        )
        .selectExpr("*", "total_kb AS used_kb", "0L AS unused_kb")
    )


class _ForeignKey(NamedTuple):
    """A foreign key column and its target table, inferred from the column name ending in the target's key."""

    table: str
    column: str
    target: str


_FOREIGN_KEYS = [
    _ForeignKey(table, column, target)
    for table in REFERENCING_TABLES
    for column in TABLES[table].schema.names
    for target, spec in TABLES.items()
    if len(spec.key) == 1
    and column.endswith(spec.key)
    and column not in TABLES[table].key
]


def dangling_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, zero, matched and dangling rows for every foreign key column.

    Each table is scanned once, and ids are aggregated before the join, so a hot key contributes only one row.
    """
    snapshot = open_snapshot(spark, source)

    def unpivot_foreign_keys(table_name: str) -> DataFrame:
        stack_args = [
            f"{fk_index}, {fk.column}"
            for fk_index, fk in enumerate(_FOREIGN_KEYS)
            if fk.table == table_name
        ]
        return snapshot.table(table_name).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link_no, id)"
        )

    target_keys = union_by_name(
        snapshot.table(target).selectExpr(
            f"'{target}' AS target", f"{TABLES[target].key[0]} AS id", "true AS found"
        )
        for target in dict.fromkeys(fk.target for fk in _FOREIGN_KEYS)
    )
    counts = (
        union_by_name(map(unpivot_foreign_keys, REFERENCING_TABLES))
        .groupBy("link_no", "id")
        .count()
        .withColumn(
            "target", F.get(F.lit([fk.target for fk in _FOREIGN_KEYS]), "link_no")
        )
        .join(target_keys, ["id", "target"], "left")
        .groupBy("link_no")
        .agg(
            F.expr("sum(if(id IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(id = 0, count, 0)) AS zero_rows"),
            F.expr("sum(if(id != 0 AND found, count, 0)) AS matched_rows"),
            F.expr("sum(if(id != 0 AND found IS NULL, count, 0)) AS dangling_rows"),
            F.expr("count_if(id != 0 AND found IS NULL) AS dangling_ids"),
        )
    )
    fk_rows = [
        (fk_index, fk.table, fk.column) for fk_index, fk in enumerate(_FOREIGN_KEYS)
    ]
    fk_df = create_literal_df(
        spark, fk_rows, "link_no int, table_name string, column_name string"
    )
    return join_aggregates(fk_df, "link_no", counts).drop("link_no").fillna(0)
