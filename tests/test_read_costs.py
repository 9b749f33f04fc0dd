"""Tests that jobs avoid redundant table scans without changing their results."""

from __future__ import annotations

import pytest

from spinmart.errors import LoadRejectedError
from spinmart.functions.clock import MAX_TIMESTAMP_MS, HOUR_MS
from spinmart.incremental import level_history
from spinmart.lifecycle import removal
from spinmart.plans import load, star
from spinmart.sources.warehouse import Snapshot, Transaction, Warehouse
from spinmart.tables import (
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    QUARANTINED_EVENTS,
    STAGING_EVENTS,
)
from tests.support import (
    NO_BROADCAST_CONF,
    MONDAY_MS,
    make_event,
    create_input_df,
    get_physical_plan,
    collect_multiset,
    settings,
    song,
)

EDGE_CASE_EVENTS = [
    make_event(ts=None),
    make_event(ts=2**62),
    make_event(ts=None, page="Home"),
    make_event(userid=None),
    make_event(useragent=None),
    make_event(page=None),
    make_event(song=None),
    {},
]
EVENTS = [
    make_event(userid=n % 9, ts=MONDAY_MS + 700 * n) for n in range(300)
] + 2 * EDGE_CASE_EVENTS


def build_load_steps(
    spark, events: list[dict], strict: bool = False
) -> list[load.LoadStep]:
    songs = create_input_df(spark, "staging_songs", [song(), song()])
    return load.typed_steps(
        create_input_df(spark, "staging_events", events), songs, strict=strict
    )


def test_large_load_scans_staging_once_for_invalid_events(
    spark, warehouse, tmp_path, monkeypatch
):
    baseline = Warehouse(spark, str(tmp_path / "plain"))
    load.append(baseline, build_load_steps(spark, EVENTS))
    scanned_files = []
    original_write = Transaction._write

    def spy_write(txn, name, df):
        if name == QUARANTINED_EVENTS.name:
            scanned_files.append(set(df.inputFiles()))
        return original_write(txn, name, df)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    with settings(spark, NO_BROADCAST_CONF):
        load.append(warehouse, build_load_steps(spark, EVENTS))

    time_step_files, play_step_files = scanned_files
    assert (
        time_step_files
        == play_step_files
        != set(warehouse.read(STAGING_EVENTS).inputFiles())
    )
    for table in (QUARANTINED_EVENTS, DIM_TIME, FACT_SONGPLAY):
        actual, expected = (
            collect_multiset(w.read(table).drop("songplay_id"))
            for w in (warehouse, baseline)
        )
        assert actual == expected


@pytest.mark.parametrize(
    ("unfit", "steps_done"),
    [(make_event(page="Home", ts=None), 5), (make_event(userid=None), 6)],
)
def test_large_strict_load_stops_at_failing_step(spark, warehouse, unfit, steps_done):
    with settings(spark, NO_BROADCAST_CONF), pytest.raises(LoadRejectedError):
        load.append(
            warehouse, build_load_steps(spark, [make_event(), unfit], strict=True)
        )
    assert len(load.committed_steps(warehouse.snapshot())) == steps_done


def test_events_staged_between_steps_are_validated(spark, warehouse):
    steps = build_load_steps(spark, [make_event()])
    with settings(spark, NO_BROADCAST_CONF):
        load.append(warehouse, steps[:-1])
        with warehouse.transaction() as txn:
            txn.append(
                STAGING_EVENTS,
                create_input_df(spark, "staging_events", [make_event(userid=None)]),
            )
        load.resume(warehouse, steps)
    assert collect_multiset(warehouse.read(QUARANTINED_EVENTS), "target_table") == {
        ("fact_songplay",): 1
    }


def test_reclaim_between_or_during_steps_does_not_fail_load(
    spark, warehouse, monkeypatch
):
    steps = build_load_steps(spark, [make_event(), make_event(userid=None)])
    original_write = Transaction._write

    def reclaim_then_write(txn, name, df):
        warehouse.reclaim()
        return original_write(txn, name, df)

    with settings(spark, NO_BROADCAST_CONF):
        load.append(warehouse, steps[:-1])
        assert warehouse.reclaim() > 0
        load.resume(warehouse, steps)
        load.append(warehouse, steps[:-1])
        monkeypatch.setattr(Transaction, "_write", reclaim_then_write)
        load.resume(warehouse, steps)
    assert warehouse.read(QUARANTINED_EVENTS).count() == 3


def test_row_count_uses_parquet_footers(spark, warehouse):
    with warehouse.transaction() as txn:
        for _ in range(2):
            txn.append(STAGING_EVENTS, create_input_df(spark, "staging_events", EVENTS))
    original_conf = spark.conf.getAll
    count_df = load.row_count(warehouse.snapshot(), STAGING_EVENTS)

    assert "PushedAggregation: [COUNT(*)]" in get_physical_plan(count_df)
    assert collect_multiset(count_df, "row_count") == {(2 * len(EVENTS),): 1}
    assert count_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_row_count_is_zero_for_empty_table_and_counts_upserted_rows_once(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.create(DIM_USER)
        empty_count_df = load.row_count(txn, DIM_USER)
        for users in ((1, 2), (2, 3)):
            events = create_input_df(
                spark, "staging_events", [make_event(userid=user) for user in users]
            )
            txn.revise(DIM_USER, star.users(events))
    assert collect_multiset(empty_count_df) == {(0,): 1}
    assert collect_multiset(load.row_count(warehouse.snapshot(), DIM_USER)) == {(3,): 1}


@pytest.fixture
def searches(monkeypatch):
    """Record the table and paths of each scan for rows to delete."""
    calls, original_read = [], Snapshot.read_located

    def spy_read(snapshot, table, paths):
        calls.append((table, list(paths)))
        return original_read(snapshot, table, paths)

    monkeypatch.setattr(Snapshot, "read_located", spy_read)
    return calls


@pytest.mark.parametrize(
    "plans", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_folder_is_fully_scanned_only_when_first_file_has_no_match(
    spark, warehouse, searches, plans
):
    def stage_one_file_per_event(txn, *users):
        df = create_input_df(
            spark, "staging_events", [make_event(userid=user) for user in users]
        )
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            txn.append(STAGING_EVENTS, df.coalesce(1))

    with settings(spark, plans), warehouse.transaction() as txn:
        for users in ((0, 1, 0), (1, None, 0), (None, 2, 2)):
            stage_one_file_per_event(txn, *users)
        folders = txn.folders(STAGING_EVENTS)
        removal.remove_rows(txn, STAGING_EVENTS, spark.range(1).toDF("userid"))

    scanned_paths = [path for _, paths in searches for path in paths]
    assert [
        sum(path.startswith(f"{folder}/") for path in scanned_paths)
        for folder in folders
    ] == [1, 3, 3]
    assert collect_multiset(warehouse.read(STAGING_EVENTS), "userid") == {
        (1,): 2,
        (2,): 2,
        (None,): 2,
    }
    assert set(folders) & set(txn.folders(STAGING_EVENTS)) == {folders[2]}


def test_erasure_looks_up_users_in_staging_once(spark, warehouse, monkeypatch):
    load.append(warehouse, build_load_steps(spark, EVENTS))
    staged_df = warehouse.read(STAGING_EVENTS)
    staged_files = set(staged_df.inputFiles())
    expected = collect_multiset(staged_df.filter("NOT userid <=> 1"))
    join_types, original_lookup = [], removal.lookup

    def spy_lookup(df, keys_df, on, how):
        if staged_files & set(df.inputFiles()):
            join_types.append(how)
        return original_lookup(df, keys_df, on, how)

    monkeypatch.setattr(removal, "lookup", spy_lookup)
    removal.erase_users(
        warehouse, spark.sql("SELECT explode(array(1L, 1L, NULL, 99L)) AS userid")
    )
    assert join_types == ["left_semi", "left_anti"]
    assert collect_multiset(warehouse.read(STAGING_EVENTS)) == expected


def test_initial_level_history_skips_redundant_observations(
    spark, warehouse, monkeypatch
):
    unchanged_events = [make_event(ts=MONDAY_MS + 10_000 * n) for n in range(-500, 500)]
    boundaries = (
        -MAX_TIMESTAMP_MS,
        -1000,
        0,
        MONDAY_MS,
        MONDAY_MS + HOUR_MS,
        MAX_TIMESTAMP_MS,
    )
    boundary_events = [
        make_event(userid=user, ts=boundary + offset, level=level)
        for user, levels in {2: ["free"] * 3, 3: ["free", "paid", "free"]}.items()
        for boundary in boundaries
        for offset, level in enumerate(levels, start=-1)
    ]
    tied_events = [make_event(userid=3, level=level) for level in ("free", None)]
    events = create_input_df(
        spark,
        "staging_events",
        2 * (unchanged_events + boundary_events + tied_events + EDGE_CASE_EVENTS),
    )
    observations = level_history._deduplicate_observations(
        level_history._extract_observations(events)
    )
    expected_history = collect_multiset(level_history.build_level_periods(events))
    input_counts = []
    original_periods = level_history._periods

    def spy_periods(df):
        input_counts.append(df.count())
        return original_periods(df)

    monkeypatch.setattr(level_history, "_periods", spy_periods)
    with warehouse.transaction() as txn:
        level_history.start_history(txn, events)

    assert input_counts[0] < observations.count() / 10
    assert (
        collect_multiset(warehouse.read(level_history.LEVEL_HISTORY))
        == expected_history
    )
    actual_df = warehouse.read(level_history.LEVEL_OBSERVATIONS, tracking=True)
    expected_df = level_history._to_storage_rows(observations)
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )
