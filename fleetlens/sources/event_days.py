"""Daily partitioning of the event log, so filters on event time or received time read only the relevant days.

Spark cannot skip data based on a TIMESTAMP_NTZ column, so date columns are stored alongside the timestamps::

    agent_events.parquet/event_day=2024-01-30/arrival=prompt/...      received on that day or the next
    agent_events.parquet/event_day=2024-01-30/arrival=irregular/...   late-arriving, future-dated, or null timestamp

Event-time filters prune partitions directly. So do received-time filters for on-time events, which are nearly all.
The few irregular events are stored in separate files, where ``received_day`` statistics allow some data skipping.
Without the ``arrival`` partition, a single late event would force a scan of its entire day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.period import Period

EVENT_LOG_TABLE = "agent_events"

EVENT_DAY = "event_day"
ARRIVAL = "arrival"
RECEIVED_DAY = "received_day"
PARTITION_COLUMNS = (EVENT_DAY, ARRIVAL)
DAY_COLUMNS = (*PARTITION_COLUMNS, RECEIVED_DAY)

_PROMPT, _IRREGULAR = "prompt", "irregular"
_MAX_ON_TIME_LAG_DAYS = 1

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_day_columns(events_df: DataFrame) -> DataFrame:
    """Add :data:`DAY_COLUMNS`."""
    event_day = F.to_date("event_time")
    received_day = F.to_date("date_created")
    arrival = F.when(
        F.datediff(received_day, event_day).between(0, _MAX_ON_TIME_LAG_DAYS), _PROMPT
    ).otherwise(_IRREGULAR)
    return events_df.withColumns(
        {EVENT_DAY: event_day, ARRIVAL: arrival, RECEIVED_DAY: received_day}
    )


def repartition_by_day(events_df: DataFrame) -> DataFrame:
    """Rebalance events by :data:`PARTITION_COLUMNS` for writing. A small day goes to one task, a large one to many."""
    return with_day_columns(events_df).hint("rebalance", *PARTITION_COLUMNS)


def day_partition_path() -> Column:
    """Return an expression for an event's relative partition path, built from :data:`PARTITION_COLUMNS`."""
    return F.expr(
        f"'{EVENT_DAY}=' || coalesce(string({EVENT_DAY}), '{_NULL_PARTITION}') || '/{ARRIVAL}=' || {ARRIVAL}"
    )


def filter_by_event_time(events_df: DataFrame, period: Period) -> DataFrame:
    """Return events that occurred in ``period`` by agent time, pruning partitions if the log is partitioned."""
    if EVENT_DAY in events_df.columns:
        events_df = events_df.filter(F.col(EVENT_DAY).between(*_get_day_bounds(period)))
    return events_df.filter(period.contains("event_time"))


def filter_by_received_time(events_df: DataFrame, period: Period) -> DataFrame:
    """Return events that the server received in ``period``, regardless of event time."""
    if set(DAY_COLUMNS) <= set(events_df.columns):
        first_day, last_day = _get_day_bounds(period)
        in_lag_window = F.col(EVENT_DAY).between(
            F.date_sub(first_day, _MAX_ON_TIME_LAG_DAYS), last_day
        )
        events_df = events_df.filter(
            in_lag_window | (F.col(ARRIVAL) == _IRREGULAR)
        ).filter(F.col(RECEIVED_DAY).between(first_day, last_day))
    return events_df.filter(period.contains("date_created"))


def _get_day_bounds(period: Period) -> list[Column]:
    """Return the first and last day that overlap ``period``, as date literals."""
    last_day = (
        date.max if period.end is None else (period.end - timedelta.resolution).date()
    )
    return [F.expr(f"DATE '{day}'") for day in (period.start.date(), last_day)]
