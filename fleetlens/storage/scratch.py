"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held on an executor's own disk, so losing an executor costs only the tasks it was running.
"""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import temporary_defaults
from fleetlens.storage.buckets import write_buckets
from fleetlens.storage.location import Location, PathLike

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[Location | None] = ContextVar("scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder. It must be configured, except in local mode, which defaults to a temp folder."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="fleetlens-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return Location(spark, folder)


def resolve_output_location(
    spark: SparkSession, output: PathLike | None, name: str
) -> Location:
    """Return ``output`` if given, otherwise a new path ending in ``name`` under the checkpoint folder."""
    if output is not None:
        return Location(spark, output)
    location = get_checkpoint_folder(spark) / f"fleetlens-output-{uuid4().hex}" / name
    log.info("No output was given; writing to %s", location)
    return location


def require_new_output_location(
    spark: SparkSession, output: PathLike | None, name: str
) -> Location:
    """Like :func:`resolve_output_location`, but fail fast if the path exists. For jobs that cannot resume."""
    location = resolve_output_location(spark, output, name)
    location.require_absent()
    return location


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and ordering."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that lasts until the application or :func:`scratch_scope` ends.

    Unlike a checkpoint, the table has size statistics, which let Spark choose broadcast joins downstream. Upstream
    shuffle files are no longer needed and are cleaned up immediately. Partition columns come last.
    """
    return _store(frame, _get_scratch_folder(frame.sparkSession), partition_by)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame that ``build`` returns, and delete the intermediate tables it created."""
    folder = _get_scratch_folder(spark)
    with scratch_scope(spark):
        return _store(build(), folder)


def materialize_bucketed(
    frame: DataFrame, key: str | Sequence[str], buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` for shuffle-free joins. The table outlives any scratch scope.

    If the catalog rejects the table, fall back to an unbucketed one, so joins shuffle but the job does not fail.
    """
    spark = frame.sparkSession
    keys = [key] if isinstance(key, str) else key
    folder = _get_application_folder(spark, str(get_checkpoint_folder(spark)))
    try:
        with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            return write_buckets(
                frame, folder / f"fleetlens_{uuid4().hex}", keys, buckets
            )
    except AnalysisException as error:
        log.warning(
            "The catalog does not take a scratch table, so joins on %s will shuffle more: %s",
            key,
            error,
        )
        return _store(frame, folder)


def _store(
    frame: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = frame.sparkSession
    table_path = folder / uuid4().hex
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        writer = frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(str(table_path), partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(table_path.pattern)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, so that streams do not accumulate them."""
    with _get_scratch_folder(spark).drafting() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a new scratch path with the same lifetime as a table from :func:`materialize`."""
    return _get_scratch_folder(spark) / uuid4().hex


def _get_scratch_folder(spark: SparkSession) -> Location:
    return _scope_folder.get() or _get_application_folder(
        spark, str(get_checkpoint_folder(spark))
    )


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> Location:
    return Location(spark, parent).temporary_folder()
