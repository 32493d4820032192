import random
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from fleetlens.session import build_session
from fleetlens.sources.schemas import TABLES
from fleetlens.sources.snapshot import AS_OF_ENV_VAR
from tests.support import AS_OF, get_sample_folder, session_settings, write_snapshot


@pytest.fixture(scope="session", autouse=True)
def snapshot_time() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, AS_OF.isoformat())
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet() -> Path:
    """A snapshot of 200 hosts."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_fleet() -> Path:
    """A snapshot of 20 hosts."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def rough_fleet(small_fleet: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """The small fleet with injected nulls, duplicate rows, inconsistent case and whitespace, and ``host_id`` skew."""
    rand = random.Random(7).random

    def corrupt_row(row: dict, key_columns: tuple[str, ...]) -> dict:
        for column in [name for name in row if name not in key_columns]:
            if column == "host_id" and rand() < 1 / 3:
                row[column] = 1
            elif rand() < 0.03:
                row[column] = None
            elif isinstance(row[column], str) and rand() < 0.06:
                row[column] = row[column].upper() + (" " if rand() < 0.5 else "")
        return row

    tables = {}
    for name, spec in TABLES.items():
        rows = pq.read_table(small_fleet / f"{name}.parquet").to_pylist()
        if name != "server_lookups":
            rows = [corrupt_row(row, (*spec.key, "source_table")) for row in rows]
        tables[name] = (
            rows if spec.key else rows + [row for row in rows if rand() < 0.1]
        )
    return write_snapshot(tmp_path_factory.mktemp("rough"), **tables)


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def snapshot_of(tmp_path: Path) -> Callable[..., Path]:
    """Return a factory that writes a new snapshot from lists of rows keyed by table name."""
    counter = count()
    return lambda **tables: write_snapshot(
        tmp_path / f"snapshot{next(counter)}", **tables
    )


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
