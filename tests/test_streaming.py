"""Test that monitor results are unaffected by event arrival order and failures."""

import os
import random
import re
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from fleetlens.cli import MONITORS
from fleetlens.jobs.daily_counts import DailyCounts
from fleetlens.period import Period
from fleetlens.sources.snapshot import Snapshot
from fleetlens.streaming.blocks import BlockSessions
from fleetlens.streaming.intake import EventIngest, ResendDedup, stream_event_ingest
from tests.support import (
    BLOCK,
    ERROR,
    NEW_FILE,
    ago,
    make_arrow_table,
    assert_matches_expected_sql,
    events,
    collect_sorted,
    session_settings,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_file(inbox, rows):
    """Atomically write the rows to a new Parquet file in the inbox."""
    target = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(make_arrow_table("agent_events", rows), inbox / "_arriving")
    (inbox / "_arriving").rename(target)


@contextmanager
def parts_read(monkeypatch):
    """Record the table partitions passed to any Parquet reader while the context is active."""

    def spy_parquet(reader, *paths, original=DataFrameReader.parquet):
        df = original(reader, *paths)
        partitions.update(re.findall(r"part=\d+", " ".join(df.inputFiles())))
        return df

    partitions = set()
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", spy_parquet)
        yield partitions


def split_into_shuffled_thirds(folder):
    rows = pq.read_table(folder / "agent_events.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("name", [name for name in MONITORS if name != "event_ingest"])
def test_monitor_handles_out_of_order_events_and_batch_replay(
    spark, rough_fleet, tmp_path, inbox, name
):
    def create_monitor():
        return MONITORS[name](Snapshot(spark, rough_fleet), tmp_path / "monitor")

    first_batch, second_batch, third_batch = split_into_shuffled_thirds(rough_fleet)
    write_inbox_file(inbox, first_batch)
    failing_monitor = create_monitor()
    failing_monitor.catch_up(inbox)

    def store_and_fail(batch_df, batch_id, original=failing_monitor.store):
        original(batch_df, batch_id)
        raise RuntimeError("lost before the batch was acknowledged")

    failing_monitor.store = store_and_fail
    write_inbox_file(inbox, second_batch)
    with pytest.raises(StreamingQueryException, match="acknowledged"):
        failing_monitor.catch_up(inbox)

    write_inbox_file(inbox, third_batch)
    restarted_monitor = create_monitor()
    restarted_monitor.catch_up(inbox)
    assert (
        assert_matches_expected_sql(
            restarted_monitor.result(), rough_fleet, f"stream_{name}"
        )
        > 0
    )


def test_ingest_stores_complete_events_exactly_once(
    spark, rough_fleet, tmp_path, inbox
):
    monitor_dir = tmp_path / "monitor"
    for batch_id, rows in enumerate(split_into_shuffled_thirds(rough_fleet)):
        write_inbox_file(inbox, rows)
        EventIngest(Snapshot(spark, rough_fleet), monitor_dir).catch_up(inbox)
        # Delete the commit log entry so the batch is replayed on the next start.
        for commit_file in monitor_dir.glob(f"checkpoints/*/commits/*{batch_id}*"):
            commit_file.unlink()
    stored_df = Snapshot(spark, monitor_dir).events()
    quarantine_df = spark.read.parquet(str(monitor_dir / "quarantine.parquet"))
    assert {row.outcome for row in quarantine_df.collect()} == {
        "no_time",
        "no_host",
        "no_subtype",
    }
    assert collect_sorted(
        stored_df.union(quarantine_df.drop("outcome"))
    ) == collect_sorted(Snapshot(spark, rough_fleet).events())


@pytest.mark.parametrize(
    "files, days",
    [(1, 99), (6, 99), (1, 7)],
    ids=["one file", "many files", "last week"],
)
def test_event_log_is_replayed_in_multiple_batches_with_restart(
    spark, small_fleet, tmp_path, monkeypatch, files, days
):
    log_dir = tmp_path / "source" / "agent_events.parquet"
    monitor_dir = tmp_path / "monitor"
    log_dir.mkdir(parents=True)
    rows = pq.read_table(
        small_fleet / "agent_events.parquet",
        filters=[("date_created", ">", ago(days=days))],
    )
    for start in range(files):
        write_inbox_file(log_dir, rows.to_pylist()[start::files])

    def count_commits():
        return len(list(monitor_dir.glob("checkpoints/agent_events/commits/[0-9]")))

    def spy_writers(monitor, stream, original=EventIngest.writers):
        commits_at_each_start.append(count_commits())
        return original(monitor, stream)

    commits_at_each_start = []
    monkeypatch.setattr(EventIngest, "writers", spy_writers)
    for _ in range(2):
        assert_matches_expected_sql(
            stream_event_ingest(spark, log_dir.parent, monitor_dir),
            log_dir.parent,
            "stream_event_ingest",
        )
    assert (
        commits_at_each_start == [0, 1, count_commits(), count_commits()]
        and count_commits() >= 3
    )
    copied_row_count = sum(
        pq.read_metadata(file).num_rows
        for file in (monitor_dir / "replay").rglob("part-*.parquet")
    )
    assert copied_row_count == (len(rows) if files == 1 else 0)


@pytest.mark.parametrize(
    "name", ["error_context", "block_sessions", "block_counts", "file_spread"]
)
def test_batch_reads_only_nearby_history_partitions(
    spark, empty_fleet, tmp_path, inbox, monkeypatch, name
):
    def make_day_events(days_ago):
        rows = ({"subtype": subtype} for subtype in (BLOCK, ERROR, NEW_FILE))
        return events(
            *rows,
            host_id=1,
            event_time=ago(days=days_ago, hours=12),
            antibody_id=10**7 - 10**5 * days_ago,
        )

    monitor = MONITORS[name](Snapshot(spark, empty_fleet), tmp_path / "monitor")
    write_inbox_file(
        inbox, [row for days_ago in range(30) for row in make_day_events(days_ago)]
    )
    monitor.catch_up(inbox)
    write_inbox_file(inbox, make_day_events(10))
    with parts_read(monkeypatch) as partitions:
        monitor.catch_up(inbox)
    assert (
        len({path.name for path in (tmp_path / "monitor").rglob("part=*")}) == 30
        and 1 <= len(partitions) <= 5
    )


def test_daily_counts_merge_reads_only_affected_partitions(
    spark, small_fleet, tmp_path, monkeypatch
):
    counts = DailyCounts(spark, tmp_path)
    snapshot = Snapshot(spark, small_fleet)
    counts.merge(1, snapshot.events())
    with parts_read(monkeypatch) as partitions:
        counts.merge(2, snapshot.events(Period(ago(days=2), ago(days=1))))
    assert len(partitions) == 1


def test_multi_day_session_extends_at_both_ends(spark, empty_fleet, tmp_path, inbox):
    monitor = BlockSessions(Snapshot(spark, empty_fleet), tmp_path / "monitor")
    for half_hour_steps in (range(1, 144), [0], [144, 145]):
        blocks = (
            {"event_time": ago(minutes=30 * step), "antibody_id": step % 100 + 1}
            for step in half_hour_steps
        )
        write_inbox_file(inbox, events(*blocks, subtype=BLOCK, host_id=1))
        monitor.catch_up(inbox)
    assert collect_sorted(monitor.result()) == [
        (1, ago(minutes=30 * 145), ago(minutes=0), 146, 100)
    ]


def test_running_monitor_updates_result_after_each_batch(
    spark, empty_fleet, tmp_path, inbox
):
    monitor = ResendDedup(Snapshot(spark, empty_fleet), tmp_path / "monitor")
    (query,) = monitor.start(inbox, interval="100 milliseconds")
    try:
        for copies in (1, 2):
            write_inbox_file(inbox, events({"event_id": copies}))
            query.processAllAvailable()
            assert collect_sorted(monitor.result(), "copies") == [(copies,)]
    finally:
        query.stop()


def test_file_with_old_modification_time_is_processed(
    spark, empty_fleet, tmp_path, inbox
):
    monitor = ResendDedup(Snapshot(spark, empty_fleet), tmp_path / "monitor")
    write_inbox_file(inbox, events({}))
    monitor.catch_up(inbox)
    write_inbox_file(inbox, events({"event_id": 2}))
    os.utime(inbox / "1.parquet", (10**9, 10**9))
    monitor.catch_up(inbox)
    assert collect_sorted(monitor.result(), "copies") == [(2,)]


def test_late_block_event_merges_two_sessions(spark, empty_fleet, tmp_path, inbox):
    monitor = BlockSessions(Snapshot(spark, empty_fleet), tmp_path / "monitor")
    blocks = [(90, 1), (30, 1), (-0.01, 0), (60, 2)]
    *on_time_events, late_event = events(
        *(
            {"event_time": ago(minutes=minutes), "antibody_id": antibody_id}
            for minutes, antibody_id in blocks
        ),
        subtype=BLOCK,
        host_id=1,
    )
    write_inbox_file(inbox, on_time_events)
    monitor.catch_up(inbox)
    assert monitor.result().count() == 3
    write_inbox_file(inbox, [late_event])
    monitor.catch_up(inbox)
    assert collect_sorted(monitor.result()) == [
        (1, ago(minutes=90), ago(minutes=30), 3, 2),
        (1, ago(minutes=-0.01), ago(minutes=-0.01), 1, 0),
    ]


def test_deduplication_requires_exact_match_per_field(
    spark, empty_fleet, tmp_path, inbox
):
    param_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("A", None),
        ("a ", None),
        ("a", "null"),
        ("a", None),
    ]
    write_inbox_file(
        inbox,
        events(
            *({"param1": param1, "param2": param2} for param1, param2 in param_pairs)
        ),
    )
    monitor = ResendDedup(Snapshot(spark, empty_fleet), tmp_path / "monitor")
    monitor.catch_up(inbox)
    assert collect_sorted(monitor.result(), "event_id", "copies") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, empty_fleet, tmp_path, inbox
):
    write_inbox_file(inbox, events({}))
    ResendDedup(Snapshot(spark, empty_fleet), tmp_path / "monitor").catch_up(inbox)
    assert (
        "RocksDB"
        in (
            tmp_path / "monitor" / "checkpoints" / "aggregate" / "offsets" / "0"
        ).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
