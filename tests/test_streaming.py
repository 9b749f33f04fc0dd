"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spinmart.errors import TableNotFoundError
from spinmart.functions.clock import DAY_MS
from spinmart.incremental import dimensions
from spinmart.plans import load
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming import loads, runner, sessions, trending
from spinmart.streaming.sessions import SESSION_GAP_MS, LISTENING_SESSIONS
from spinmart.streaming.catalogue import Catalogue
from spinmart.tables import DIM_USER, EVENT_COLUMNS, FACT_SONGPLAY, STAGING_EVENTS
from tests.support import (
    LOG_KEYS,
    assert_matches_sql,
    make_event,
    create_input_df,
    collect_multiset,
)


class FileStreamSource:
    """Streams a table from the edge-case dataset as three files, one per micro-batch."""

    def __init__(
        self, warehouse: Warehouse, source_dir: str, landing_dir: Path, table: str
    ):
        self._warehouse = warehouse
        self._table = table
        self._landing = landing_dir
        self.rows = pq.read_table(f"{source_dir}/{table}.parquet")

    def land(self, *parts: int) -> None:
        table_dir = self._landing / f"{self._table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in parts:
            rows = self.rows.take(list(range(part, self.rows.num_rows, 3)))
            pq.write_table(rows, table_dir / f"{part}.parquet")

    def run(
        self, job: runner.BatchJob, warehouse_cls: type[Warehouse] = Warehouse
    ) -> None:
        """Process all pending files, simulating a process restart."""
        spark = self._warehouse.spark
        stream_df = Dataset(spark, str(self._landing)).stream(
            self._table, maxFilesPerTrigger="1"
        )
        runner.catch_up(
            warehouse_cls(spark, self._warehouse.root), "feed", stream_df, job
        )


class FailsAfterCommit(Warehouse):
    """Fails after a batch is committed to the warehouse but before Spark checkpoints it."""

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        raise ConnectionError


@pytest.fixture
def feed(warehouse, awkward_dir, tmp_path):
    return lambda table="staging_events": FileStreamSource(
        warehouse, awkward_dir, tmp_path / "landing", table
    )


@pytest.fixture
def stream_with_restart(feed):
    def run(job: runner.BatchJob, table: str = "staging_events") -> None:
        source = feed(table)
        source.land(2, 0)
        source.run(job)
        source.land(1)
        source.run(job)

    return run


def test_staged_events_match_batch(stream_with_restart, warehouse, awkward_dir):
    stream_with_restart(loads.stage_log_lines(LOG_KEYS), "log_lines")
    staged_df = warehouse.read(STAGING_EVENTS, tracking=True)
    staged_df = staged_df.select("line_id", "file_path", *EVENT_COLUMNS)
    assert_matches_sql(staged_df, "accepted_log_lines", awkward_dir)


def test_fact_rows_match_batch(spark, stream_with_restart, warehouse, awkward_dir):
    stream_with_restart(
        loads.append_songplays(Dataset(spark, awkward_dir).songs, Catalogue())
    )
    assert_matches_sql(warehouse.read(FACT_SONGPLAY), "fact_rows", awkward_dir)


def test_users_match_batch(stream_with_restart, warehouse, awkward_dir):
    stream_with_restart(dimensions.merge_users)
    assert_matches_sql(
        warehouse.read(DIM_USER, tracking=True), "latest_users", awkward_dir
    )


def test_trending_titles_match_batch(stream_with_restart, warehouse, awkward_dir):
    stream_with_restart(trending.count_plays)
    top_titles_df = trending.top_titles_per_window(
        warehouse.read(trending.WINDOW_PLAYS)
    )
    assert_matches_sql(top_titles_df, "trending_songs", awkward_dir)


def test_listening_sessions_match_batch(stream_with_restart, warehouse, awkward_dir):
    stream_with_restart(sessions.merge_plays)
    assert_matches_sql(
        warehouse.read(LISTENING_SESSIONS), "listening_sessions", awkward_dir
    )


def test_late_arriving_play_merges_two_sessions_across_midnight(spark, warehouse):
    def merge_and_collect_sessions(*timestamps: int) -> list[tuple]:
        with warehouse.transaction() as txn:
            plays_df = create_input_df(
                spark, "staging_events", [make_event(ts=ts) for ts in timestamps]
            )
            sessions.merge_plays(txn, plays_df)
        return sorted(
            collect_multiset(
                warehouse.read(LISTENING_SESSIONS), "first_ts", "last_ts", "plays"
            )
        )

    before_midnight = 3 * DAY_MS - SESSION_GAP_MS
    after_midnight = 3 * DAY_MS + SESSION_GAP_MS
    assert (
        len(
            merge_and_collect_sessions(
                before_midnight, after_midnight, after_midnight + SESSION_GAP_MS + 1
            )
        )
        == 3
    )
    assert merge_and_collect_sessions(3 * DAY_MS)[0] == (
        before_midnight,
        after_midnight,
        3,
    )


def copy_events(changes, events) -> None:
    changes.append(STAGING_EVENTS, events)


def test_writes_exactly_once_despite_failures_before_and_after_commit(feed, warehouse):
    def copy_then_fail(changes, events) -> None:
        copy_events(changes, events)
        raise ConnectionError

    source = feed()
    source.land(0, 1, 2)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        source.run(copy_then_fail)
    assert not warehouse.snapshot().exists(STAGING_EVENTS)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        source.run(copy_events, FailsAfterCommit)
    assert 0 < warehouse.read(STAGING_EVENTS).count() < source.rows.num_rows
    source.run(copy_events)
    assert warehouse.read(STAGING_EVENTS).count() == source.rows.num_rows


def test_reads_late_file_with_old_modification_time(feed, warehouse, tmp_path):
    source = feed()
    source.land(0, 1)
    source.run(copy_events)
    source.land(2)
    (late_file,) = (tmp_path / "landing").rglob("2.parquet")
    os.utime(late_file, (1, 1))
    source.run(copy_events)
    assert warehouse.read(STAGING_EVENTS).count() == source.rows.num_rows


def test_streaming_from_missing_table_raises(feed):
    with pytest.raises(TableNotFoundError, match="staging_events"):
        feed().run(copy_events)


def test_stream_reprocesses_input_after_reset(feed, warehouse):
    source = feed()
    source.land(0)
    source.run(copy_events)
    initial_count = warehouse.read(STAGING_EVENTS).count()
    load.reset(warehouse)
    source.run(copy_events)
    assert warehouse.read(STAGING_EVENTS).count() == initial_count > 0
