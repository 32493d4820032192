"""Run this package's Python functions on executors, which need NumPy and PyArrow installed but not this library."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import islice
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.arrays import columns, run_bounds
from fleetlens.session import apply_defaults
from fleetlens.storage.scratch import get_checkpoint_folder

Batches = Iterator[pa.RecordBatch]
GroupKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

# A task holds several batches in off-heap memory at once. The batch size does not affect results.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def make_arrow_udf(schema: str) -> Callable:
    """Return a decorator that turns a function over Arrow arrays into a UDF with return type ``schema``."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(schema)


def map_batches(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_session(frame.sparkSession)
    return frame.mapInArrow(func, schema)


def map_records(
    frame: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, buffering ``batch_rows`` output rows at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = func(row for batch in batches for row in batch.to_pylist())
        return (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in chunks(results, batch_rows)
        )

    return map_batches(frame, process_partition, schema)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: GroupKernel,
    schema: str,
) -> DataFrame:
    """Call ``kernel(batch, bounds)`` on batches of complete, sorted groups. Keys must be non-null integers.

    Unlike ``applyInArrow``, this passes thousands of small groups per call. The caller must first split large
    groups so that each fits in a task's memory.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch, bounds in iter_group_aligned_batches(batches, keys):
            yield from kernel(batch, bounds)

    return map_batches(
        frame.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def iter_group_aligned_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. Yield each batch with its group bounds."""
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = run_bounds(*columns(rows, *keys))[:-1]
        pending_group = rows.slice(bounds[-1])
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def schema_to_ddl(frame: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in frame.dtypes)


def chunks(items: Iterator, size: int) -> Iterator[list]:
    """Split an iterator into lists of ``size`` items. The last list may be shorter."""
    return iter(lambda: list(islice(items, size)), [])


def _prepare_session(spark: SparkSession) -> None:
    apply_defaults(spark, _BATCH_DEFAULTS)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    """Zip the library's source and ship it to every executor, including those that start later."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_location = (
        get_checkpoint_folder(SparkSession.active()).temporary_folder()
        / f"{package_dir.name}-{uuid4().hex}.zip"
    )
    zip_location.write_bytes(buffer.getvalue())
    context.addPyFile(zip_location.uri)
