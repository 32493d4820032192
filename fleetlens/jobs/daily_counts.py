"""A table of daily event counts, updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import day_number
from fleetlens.operators.frames import union_by_name
from fleetlens.storage.batch_tables import UpsertTable
from fleetlens.storage.location import Location, PathLike
from fleetlens.storage.scratch import materialize, scratch_scope

_KEY_COLUMNS = ("day", "host_id", "subtype")
_SCHEMA = (
    "day date, host_id bigint, subtype int,"
    " event_count bigint, last_received timestamp_ntz, first_load int, last_load int"
)


class DailyCounts:
    """Event counts by event date, host and subtype. Late-arriving events update the day on which they occurred."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._table = UpsertTable(
            Location(spark, folder), _SCHEMA, _KEY_COLUMNS, part=day_number("day")
        )

    def merge(self, load_id: int, events_df: DataFrame) -> bool:
        """Merge a load of events, upserting only the affected rows. Return False if the load was already applied."""
        if self._table.has(load_id):
            return False
        incoming_df = events_df.groupBy(
            F.expr("date(event_time) AS day"), "host_id", "subtype"
        ).agg(
            F.expr("count(*) AS event_count"),
            F.expr("max(date_created) AS last_received"),
            F.lit(load_id).alias("first_load"),
            F.lit(load_id).alias("last_load"),
        )
        with scratch_scope(events_df.sparkSession):
            incoming_df = materialize(incoming_df)
            merged_df = (
                union_by_name(
                    [
                        self._table.read(matching=incoming_df.select(*_KEY_COLUMNS)),
                        incoming_df,
                    ]
                )
                .groupBy(*_KEY_COLUMNS)
                .agg(
                    F.expr("sum(event_count) AS event_count"),
                    F.expr("max(last_received) AS last_received"),
                    F.expr("min(first_load) AS first_load"),
                    F.expr("max(last_load) AS last_load"),
                )
            )
            self._table.upsert(load_id, merged_df)
        return True

    def applied_loads(self) -> list[int]:
        return [int(load_id) for load_id in self._table.batches()]

    def read(self) -> DataFrame:
        return self._table.read()
