"""Typed access to the server's settings."""

from datetime import datetime, timedelta
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_literal
from fleetlens.sources.snapshot import Snapshot, Source, open_snapshot

# Maps output column names to the server's setting names.
VERSION_SETTINGS = {
    "schema_version": "DBSchemaVersion",
    "server_version": "ServerVersion",
}
NUMERIC_SETTINGS = {
    "event_seconds": "PurgeEventLogPeriod",
    "instance_seconds": "PurgeFileInstancePeriod",
    "group_seconds": "PurgeFileInstanceGroupPeriod",
    "file_days": "PurgeAntibodiesPeriodDays",
    "event_threshold": "PurgeEventThreshold",
    "event_target": "PurgeEventTarget",
    "deleted_host_hours": "ConfigurationTrackingDeleteRetentionHours",
    "untracked_hours": "ConfigurationTrackingDisabledDeleteRetentionHours",
}

_settings_cache: WeakKeyDictionary[Snapshot, Row] = WeakKeyDictionary()
_settings_lock = Lock()


def retention_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the server's versions and the nightly prune's retention periods, thresholds and cutoffs.

    Unparseable numbers are treated as unset. A null cutoff expires nothing, whereas the default period
    of -1 puts the cutoff just after ``as_of``, which expires everything.
    """
    snapshot = open_snapshot(spark, source)

    def build_value_expr(kind: str, code: str) -> str:
        return f"max(if(kind = '{kind}' AND code = '{code}', entry_text, NULL))"

    raw_settings = snapshot.lookups().selectExpr(
        *(
            f"{build_value_expr('setting', code)} AS {name}"
            for name, code in VERSION_SETTINGS.items()
        ),
        *(
            f"try_cast({build_value_expr('setting', code)} AS BIGINT) AS {name}"
            for name, code in NUMERIC_SETTINGS.items()
        ),
        f"try_cast({build_value_expr('task_chunk_size', 'DailyPruneTask')} AS BIGINT) AS chunk_size",
    )
    effective_settings = raw_settings.withColumn(
        "instance_seconds",
        F.expr("if(instance_seconds >= 0, instance_seconds, event_seconds)"),
    ).fillna(
        -1,
        ["instance_seconds", "group_seconds", "deleted_host_hours", "untracked_hours"],
    )
    second = timedelta(seconds=1)
    day = timedelta(days=1)
    return effective_settings.select(
        timestamp_literal(snapshot.as_of).alias("as_of"),
        *VERSION_SETTINGS,
        "chunk_size",
        "event_seconds",
        _cutoff(snapshot.as_of, "event_seconds", second).alias("event_cutoff"),
        "instance_seconds",
        _cutoff(snapshot.as_of, "instance_seconds", second).alias("instance_cutoff"),
        "group_seconds",
        _cutoff(snapshot.as_of, "group_seconds", second).alias("group_cutoff"),
        "file_days",
        _cutoff(snapshot.as_of, "file_days", day).alias("file_cutoff"),
        "event_threshold",
        "event_target",
        "deleted_host_hours",
        "untracked_hours",
    )


def _cutoff(as_of: datetime, period_col: str, unit: timedelta) -> Column:
    """Return ``as_of`` minus a period, clamped to the ``datetime`` range so that "forever" values do not overflow."""
    min_period = -((datetime.max - as_of) // unit)
    max_period = (as_of - datetime.min) // unit
    clamped_period = F.expr(
        f"nvl2({period_col}, least(greatest({period_col}, {min_period}), {max_period}), NULL)"
    )
    return timestamp_literal(as_of) - F.lit(unit) * clamped_period


def get_cached_settings(snapshot: Snapshot) -> Row:
    """Return the :func:`retention_settings` row, cached per snapshot, so cutoffs can be pushed down as literals."""
    with _settings_lock:
        if snapshot not in _settings_cache:
            _settings_cache[snapshot] = retention_settings(
                snapshot.spark, snapshot
            ).first()
        return _settings_cache[snapshot]
