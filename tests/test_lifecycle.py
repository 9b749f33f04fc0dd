"""Tests for data removal, idempotent repairs, storage cleanup and catalog synchronization.

The malformed lines below are synthetic test data.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spinmart.functions.clock import DAY_MS
from spinmart.incremental import dimensions, refresh
from spinmart.incremental.daily_plays import DAILY_PLAYS
from spinmart.lifecycle import queries, removal, repairs, upkeep
from spinmart.plans import load
from spinmart.sources import files
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse
from spinmart.sql_specs import sql_spec
from spinmart.tables import (
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    LOAD_ERRORS,
    QUARANTINED_EVENTS,
    STAGING_EVENTS,
)
from tests.support import (
    LOG_KEYS,
    MONDAY_MS,
    make_event,
    create_input_df,
    lines,
    log_line,
    collect_multiset,
    run_sql,
    song,
    table,
    write_dataset,
)

TUESDAY_MS = MONDAY_MS + DAY_MS


def read_stored_user_ids(warehouse: Warehouse) -> set[int]:
    arrow_tables = (
        pq.ParquetFile(path).read() for path in Path(warehouse.root).rglob("*.parquet")
    )
    user_columns = {"userid", "user_id"}
    columns = (
        tbl[name]
        for tbl in arrow_tables
        for name in user_columns & set(tbl.schema.names)
    )
    return {user for column in columns for user in column.to_pylist()}


def table_counts(spec_name: str, data_dir: str) -> dict[str, int]:
    counts = run_sql(sql_spec(spec_name), data_dir).to_pydict()
    return dict(zip(counts["table_name"], counts["row_count"]))


def test_interrupted_erasure_removes_all_copies_on_retry(spark, warehouse, monkeypatch):
    staged = [
        make_event(),
        make_event(userid=2),
        make_event(userid=2, ts=TUESDAY_MS),
        make_event(userid=2, ts=None),
    ]
    events = create_input_df(spark, "staging_events", staged)
    songs = create_input_df(spark, "staging_songs", [song()])
    load.append(warehouse, load.typed_steps(events, songs))
    with warehouse.transaction() as txn:
        refresh.prepare(txn)
        name_updates = [
            make_event(userid=user, ts=None, firstname="Lee") for user in (1, 2)
        ]
        dimensions.merge_users(
            txn, create_input_df(spark, "staging_events", name_updates)
        )
    expected_plays = collect_multiset(
        warehouse.read(FACT_SONGPLAY).filter("user_id = 1")
    )
    requests_df = table(spark, "userid long", [(2,), (2,), (None,), (9,)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "reclaim", lambda _: 1 / 0)
        removal.erase_users(warehouse, requests_df)
    state = warehouse.snapshot().state
    assert removal.erase_users(warehouse, requests_df) == []

    assert warehouse.snapshot().state == state
    assert read_stored_user_ids(warehouse) == {1}
    assert collect_multiset(warehouse.read(FACT_SONGPLAY)) == expected_plays
    assert collect_multiset(warehouse.read(DIM_USER), "first_name") == {("Lee",): 1}
    assert collect_multiset(warehouse.read(DAILY_PLAYS)) == {
        (date(2021, 1, 4), 1, 1): 1
    }


@pytest.fixture
def from_two_files(spark, warehouse, tmp_path) -> Warehouse:
    bad_file_events = [
        make_event(),
        make_event(level="paid", ts=TUESDAY_MS),
        make_event(userid=2, useragent=None),
    ]
    log_lines = lines([log_line(make_event())], "good") + lines(
        [*map(log_line, bad_file_events), "{"], "bad", 2
    )
    song_lines = lines([json.dumps(song()), "{"], "bad")
    data_dir = write_dataset(tmp_path, log_lines=log_lines, song_lines=song_lines)
    load.rebuild(warehouse, Dataset(spark, data_dir).json_sources)
    return warehouse


def test_file_withdrawal_restores_users_and_preserves_other_files(
    spark, from_two_files
):
    warehouse = from_two_files
    bad_files_df = table(spark, "file_path string", [("bad",)])
    expected_plays = (
        warehouse.read(FACT_SONGPLAY, tracking=True)
        .filter("file_path = 'good'")
        .collect()
    )
    removal.withdraw_files(warehouse, bad_files_df)
    state = warehouse.snapshot().state
    removal.withdraw_files(warehouse, bad_files_df)

    assert warehouse.snapshot().state == state
    assert (
        len(expected_plays) == 1
        and warehouse.read(FACT_SONGPLAY, tracking=True).collect() == expected_plays
    )
    assert collect_multiset(warehouse.read(DIM_USER), "user_id", "level") == {
        (1, "free"): 1
    }
    assert collect_multiset(warehouse.read(LOAD_ERRORS), "source") == {("songs",): 1}
    assert (
        warehouse.read(DIM_TIME).count() == 1
        and warehouse.read(QUARANTINED_EVENTS).isEmpty()
    )


def test_stages_only_first_valid_repair_of_rejected_line(spark, from_two_files):
    submissions = [
        (5, 1, "still bad"),
        (5, 3, log_line(make_event(userid=8))),
        (5, 2, log_line(make_event())),
    ]
    submissions.append((1, 1, log_line(make_event(userid=9))))
    rows = [
        {
            "repair_id": n,
            "line_id": line_id,
            "submitted_at": datetime(2021, 2, day),
            "raw_line": text,
        }
        for n, (line_id, day, text) in enumerate(submissions)
    ]
    before = collect_multiset(from_two_files.read(STAGING_EVENTS), "userid")
    for _ in range(2):
        with from_two_files.transaction() as txn:
            repairs_df = create_input_df(spark, "log_repairs", rows)
            repairs.reload_repairs(txn, repairs_df, repairs_df.limit(0), LOG_KEYS)
    assert txn.state == txn.base.state
    assert collect_multiset(txn.read(STAGING_EVENTS), "userid") == before + Counter(
        [(1,)]
    )
    assert collect_multiset(txn.read(repairs.REPAIRED_LINES)) == {("logs", 5, 2): 1}
    assert collect_multiset(txn.read(LOAD_ERRORS), "source") == {("songs",): 1}


def test_reclaim_preserves_uncommitted_writes_and_unowned_folders(spark, warehouse):
    events = create_input_df(spark, "staging_events", [make_event()])
    unowned_folder = Path(warehouse.root, "data", f"staging_events-{'0' * 32}")
    unowned_folder.mkdir(parents=True)
    for _ in range(2):
        with warehouse.transaction() as txn:
            txn.overwrite(STAGING_EVENTS, events)
    with warehouse.transaction() as txn:
        txn.append(STAGING_EVENTS, events)
        assert warehouse.reclaim() > 0
    assert warehouse.reclaim() == files.remove_owned_folder(spark, warehouse.root) == 0
    assert warehouse.retired_folders() == [str(unowned_folder)]
    assert warehouse.read(STAGING_EVENTS).count() == 2


def test_catalog_reflects_upserts_and_drops_and_preserves_unowned_entries(
    spark, warehouse
):
    spark.sql("CREATE DATABASE listeners")
    spark.sql("CREATE VIEW listeners.dim_time AS SELECT 'theirs' AS owner")
    reader_session = spark.newSession()
    for _ in range(2):
        warehouse.register_in_catalog("listeners")
    for ts, users in enumerate([(1, 2, 3), (2, 3), (3,)]):
        with Warehouse(spark, warehouse.root).transaction() as txn:
            events = [make_event(userid=user, ts=ts, level=str(ts)) for user in users]
            dimensions.merge_users(
                txn, create_input_df(spark, "staging_events", events)
            )
            txn.create(DIM_TIME)
    users = reader_session.table("listeners.dim_user")
    assert users.dtypes == warehouse.read(DIM_USER).dtypes
    assert collect_multiset(users, "user_id", "level") == Counter(
        [(1, "0"), (2, "1"), (3, "2")]
    )

    with warehouse.transaction() as txn:
        txn.drop(DIM_USER.name)
        txn.drop(DIM_TIME.name)
    assert not reader_session.catalog.tableExists("listeners.dim_user")
    assert reader_session.table("listeners.dim_time").first().owner == "theirs"


def test_compaction_merges_staging_folders(spark, warehouse):
    for user in range(3):
        with warehouse.transaction() as txn:
            txn.append(
                STAGING_EVENTS,
                create_input_df(spark, "staging_events", [make_event(userid=user)]),
            )
    upkeep.compact_auxiliary_tables(warehouse)
    assert len(warehouse.snapshot().folders(STAGING_EVENTS)) == 1
    assert collect_multiset(warehouse.read(STAGING_EVENTS)) == collect_multiset(
        txn.read(STAGING_EVENTS)
    )
