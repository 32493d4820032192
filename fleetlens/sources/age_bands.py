"""Age-band partitioning for growing tables other than the event log, so lookback queries read only recent files.

The catalog and inventory span years, but reports need only the last few weeks. Daily partitions would create
thousands of small files, so these tables are partitioned into at most nine age bands, each named after its last day::

    antibodies.parquet/creation_date_through=9999-12-31/...   the week before the snapshot, and anything later
    antibodies.parquet/creation_date_through=2024-01-23/...   the week before that
    antibodies.parquet/creation_date_through=2022-11-08/...   older than 64 weeks, or null date

The bands double in length after four weeks, so a lookback of one to 64 weeks reads at most twice its own range.
Partition values are absolute dates, so they stay valid no matter when the table is read.
"""

from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.period import Period

# The timestamp column that each table's age band is derived from.
TABLE_DATE_COLUMNS = {
    "antibody_instances": "date_created",
    "antibodies": "creation_date",
    "holder_rows": "row_date",
    "task_executions": "execution_time",
}

# Boundaries between consecutive bands, as ages in weeks.
_BAND_BOUNDARY_WEEKS = (1, 2, 3, 4, 8, 16, 32, 64)


def band_column_name(table_name: str) -> str:
    """Return the name of a table's age-band partition column."""
    return f"{TABLE_DATE_COLUMNS[table_name]}_through"


def with_age_band(df: DataFrame, table_name: str, as_of: datetime) -> DataFrame:
    """Add the partition column named by :func:`band_column_name`, based on each row's age at ``as_of``."""
    band_ends = [
        date.max,
        *(
            as_of.date() - timedelta(weeks=weeks, days=1)
            for weeks in _BAND_BOUNDARY_WEEKS
        ),
    ]
    cases = (
        f"WHEN date({TABLE_DATE_COLUMNS[table_name]}) > DATE '{older_end}' THEN DATE '{band_end}'"
        for band_end, older_end in pairwise(band_ends)
    )
    return df.withColumn(
        band_column_name(table_name),
        F.expr(f"CASE {' '.join(cases)} ELSE DATE '{band_ends[-1]}' END"),
    )


def filter_by_period(df: DataFrame, table_name: str, period: Period) -> DataFrame:
    """Return the rows within ``period``, pruning age bands if the table is partitioned."""
    if band_column_name(table_name) in df.columns:
        df = df.filter(
            f"{band_column_name(table_name)} >= DATE '{period.start.date()}'"
        )
    return df.filter(period.contains(TABLE_DATE_COLUMNS[table_name]))
