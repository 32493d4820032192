"""Bucketed Parquet tables, which can be joined on the bucket key without a shuffle.

Spark gets bucketing metadata only from a catalog, so each table is registered just long enough to write or open it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.storage.location import Location


def write_buckets(
    df: DataFrame, target: Location, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write one sorted file per bucket to a new folder and return the bucketed table."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=target.uri)
        return df.sparkSession.table(table_name)


def read_buckets(
    source: Location, schema: StructType, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_buckets` from any application. The keys and bucket count must match."""
    spark, bucket_cols = source.spark, ", ".join(keys)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": source.uri},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    table_name = f"spark_catalog.default.fleetlens_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
