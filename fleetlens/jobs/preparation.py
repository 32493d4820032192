"""Prepare a snapshot for repeated reporting by bucketing the large event lookup tables once."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.joins import get_shuffle_partitions
from fleetlens.plans.details import INSTANCE_STATES
from fleetlens.plans.lookups import NAME_TEXTS, PATH_TEXTS
from fleetlens.plans.profiles import FILE_PROFILES
from fleetlens.session import run_in_parallel
from fleetlens.sources.prepared import PreparedTable
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.location import PathLike
from fleetlens.storage.scratch import resolve_output_location

PREPARED_TABLES = (FILE_PROFILES, INSTANCE_STATES, PATH_TEXTS, NAME_TEXTS)


def snapshot_preparation(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write the file profiles, the inventory and both dictionaries as bucketed tables, and return their row counts.

    Reports use them automatically if ``output`` is the snapshot's ``prepared_folder``, and otherwise through
    :meth:`~fleetlens.sources.snapshot.Snapshot.prepared_in`. A valid table built from the same sources is ``kept``
    and any other is ``written``, so a rerun after a failure or a new load rebuilds only missing or stale tables.
    ``buckets`` defaults to the number of shuffle partitions, and a join to a table runs one task per bucket.
    """
    if buckets is not None and buckets < 1:
        raise ValueError("there must be at least one bucket")
    snapshot = open_snapshot(spark, source).prepared_in(
        resolve_output_location(spark, output, "prepared")
    )

    def prepare_table(table: PreparedTable) -> tuple[str, str, int]:
        if (existing_df := table.read(snapshot)) is not None:
            return table.name, "kept", existing_df.count()
        table.write(snapshot, buckets or get_shuffle_partitions(spark))
        return (
            table.name,
            "written",
            table.read(snapshot.prepared_in(snapshot.prepared_folder)).count(),
        )

    results = run_in_parallel(spark, prepare_table, PREPARED_TABLES)
    return create_literal_df(
        spark, results, "table_name string, status string, row_count bigint"
    )
