"""Tests that incremental merges are idempotent and independent of how rows are batched."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from spinmart.functions.clock import DAY_MS
from spinmart.incremental import (
    backfill,
    daily_plays,
    dimensions,
    ledger,
    level_history,
    queries,
)
from spinmart.incremental.refresh import MAINTAINED_TABLES, prepare, refresh
from spinmart.plans import load, star
from spinmart.quality import constraints
from spinmart.sources.dataset import Dataset
from spinmart.sql_specs import sql_spec
from spinmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_USER,
    FACT_SONGPLAY,
    STAGING_EVENTS,
    STAR_TABLES,
)
from tests.awkward import BATCH_DATES
from tests.support import (
    MONDAY_MS,
    assert_matches_sql,
    assert_same_table,
    make_event,
    create_input_df,
    collect_multiset,
    run_sql,
    song,
)

BATCH_DATE = date(2021, 1, 25)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def select_batches(rows, *numbers: int):
    return [rows.filter(F.col("batch_date") == BATCH_DATES[n]) for n in numbers]


def merge_batches(warehouse, merge, batches) -> None:
    for batch_df in batches:
        with warehouse.transaction() as txn:
            merge(txn, batch_df)


@pytest.mark.parametrize(
    ("merge", "table", "source"),
    [
        (dimensions.merge_users, DIM_USER, "events"),
        (dimensions.merge_songs, DIM_SONG, "songs"),
        (dimensions.merge_artists, DIM_ARTIST, "songs"),
    ],
    ids=["users", "songs", "artists"],
)
def test_dimension_upsert_is_order_independent_and_idempotent(
    warehouse, data, merge, table, source
):
    batches = select_batches(data.read(f"new_{source}"), 2, 0, 1, 0)
    merge_batches(warehouse, merge, [data.read(f"staging_{source}"), *batches])
    expected = run_sql(sql_spec(f"upsert_{table.name}"), data.folder).select(
        table.names
    )
    assert_same_table(warehouse.read(table).toArrow(), expected)


def test_late_event_splits_level_period_using_events_from_earlier_batches(
    spark, warehouse
):
    def create_level_events(**timestamps):
        rows = [
            make_event(ts=ts, level=level)
            for level in timestamps
            for ts in timestamps[level]
        ]
        return create_input_df(spark, "staging_events", rows)

    merge_batches(
        warehouse,
        level_history.start_history,
        [create_level_events(free=[0, 9 * DAY_MS])],
    )
    late_df = create_level_events(paid=[DAY_MS])
    merge_batches(
        warehouse,
        level_history.merge_history,
        [create_level_events(free=[5 * DAY_MS]), late_df, late_df],
    )
    assert sorted(
        collect_multiset(warehouse.read(level_history.LEVEL_HISTORY)).elements()
    ) == [
        (1, 1, "free", 0, DAY_MS, False),
        (1, 2, "paid", DAY_MS, 5 * DAY_MS, False),
        (1, 3, "free", 5 * DAY_MS, None, True),
    ]


def test_ledger_deduplicates_events_and_keeps_near_duplicates(spark, warehouse):
    staged_rows = [
        make_event(length=0.0),
        make_event(ts=None),
        make_event(firstname="Lee"),
    ]
    near_duplicates = [
        make_event(lastname="Lee"),
        make_event(firstname="Lee", gender=""),
    ]
    near_duplicates.append(make_event(length=0.0, ts=MONDAY_MS + 1))
    incoming_rows = [
        *staged_rows,
        make_event(length=-0.0),
        *near_duplicates,
        *near_duplicates,
    ]
    batch_df = create_input_df(
        spark, "new_events", [row | {"batch_date": BATCH_DATE} for row in incoming_rows]
    )
    with warehouse.transaction() as txn:
        ledger.initialize_ledger(
            txn, create_input_df(spark, "staging_events", staged_rows)
        )
        recorded_df = ledger.record_new_events(txn, batch_df).drop("batch_date")
        assert collect_multiset(recorded_df) == collect_multiset(
            create_input_df(spark, "staging_events", near_duplicates)
        )
        assert ledger.record_new_events(txn, batch_df).isEmpty()


def test_recompute_rewrites_only_date_partitions_with_new_plays(spark, warehouse):
    tuesday_event = make_event(ts=MONDAY_MS + DAY_MS)
    with warehouse.transaction() as txn:
        ledger.initialize_ledger(
            txn, create_input_df(spark, "staging_events", [make_event(), tuesday_event])
        )
        daily_plays.initialize_summary(txn)

    def recompute_and_get_new_folders() -> set[str]:
        folders_before = set(warehouse.snapshot().folders(daily_plays.DAILY_PLAYS))
        with warehouse.transaction() as txn:
            late_df = create_input_df(
                spark, "staging_events", [make_event(song="Other"), tuesday_event]
            )
            daily_plays.recompute_affected_days(
                txn, ledger.record_new_events(txn, late_df)
            )
        return (
            set(warehouse.snapshot().folders(daily_plays.DAILY_PLAYS)) - folders_before
        )

    (rewritten_folder,) = recompute_and_get_new_folders()
    assert rewritten_folder.endswith("2021-01-04")
    assert recompute_and_get_new_folders() == set()
    summary = sorted(
        collect_multiset(warehouse.read(daily_plays.DAILY_PLAYS)).elements()
    )
    assert summary == [(date(2021, 1, 4), 2, 1), (date(2021, 1, 5), 1, 1)]


def test_backfill_replaces_only_resolved_plays(warehouse, data):
    with warehouse.transaction() as txn:
        star.INSERT_SONGPLAYS.write(txn, data.events, data.songs)
    rows_before = set(warehouse.read(FACT_SONGPLAY, tracking=True).collect())
    merge_batches(warehouse, backfill.backfill_songs, [data.new_songs])
    rows_after = warehouse.read(FACT_SONGPLAY, tracking=True).collect()

    assert {row.unmatched_title for row in rows_before - set(rows_after)} == {
        "Late One",
        "Late Two",
    }
    assert len({row.songplay_id for row in rows_after}) == len(rows_after)
    merge_batches(warehouse, backfill.backfill_songs, [data.new_songs])
    assert Counter(warehouse.read(FACT_SONGPLAY, tracking=True).collect()) == Counter(
        rows_after
    )


def test_daily_refresh_preserves_referential_integrity_and_is_idempotent(
    spark, warehouse
):
    staged_rows = [make_event(), make_event(song="Late")]
    events_df = create_input_df(spark, "staging_events", staged_rows)
    songs_df = create_input_df(spark, "staging_songs", [song()])
    load.append(warehouse, load.typed_steps(events_df, songs_df))
    incoming_rows = [
        make_event(),
        make_event(userid=2, song="Late", level="paid", ts=MONDAY_MS + DAY_MS),
    ]
    new_events_df = create_input_df(
        spark, "new_events", [row | {"batch_date": BATCH_DATE} for row in incoming_rows]
    )
    late_song = song(title="Late", song_id="S2", artist_id="A2", batch_date=BATCH_DATE)

    def refresh_and_collect():
        refresh(
            warehouse, new_events_df, create_input_df(spark, "new_songs", [late_song])
        )
        return {
            table: collect_multiset(warehouse.read(table))
            for table in MAINTAINED_TABLES
        }

    assert refresh_and_collect() == refresh_and_collect()
    plays = collect_multiset(warehouse.read(FACT_SONGPLAY), "user_id", "song_id")
    assert plays == Counter([(1, "S1"), (1, "S2"), (2, "S2")])
    orphan_counts_df = constraints.count_orphan_rows(
        {table: warehouse.read(table) for table in STAR_TABLES}
    )
    assert collect_multiset(orphan_counts_df, "checked_rows", "orphan_rows") == Counter(
        {(3, 0): 4}
    )


def test_refresh_detects_events_staged_by_another_job(spark, warehouse):
    for user_id in (1, 2):
        with warehouse.transaction() as txn:
            txn.append(
                STAGING_EVENTS,
                create_input_df(spark, "staging_events", [make_event(userid=user_id)]),
            )
            prepare(txn)
    assert warehouse.read(daily_plays.DAILY_PLAYS).first().listeners == 2
    with warehouse.transaction() as txn:
        prepare(txn)
        assert txn.state == txn.base.state


def test_daily_refresh_row_counts_match_individual_merges(spark, data):
    report_df = queries.daily_refresh(spark, data.folder)
    row_counts = dict(report_df.select("table_name", "rows_after").collect())
    specs_by_table = {
        "dim_user": "upsert_dim_user",
        "dim_song": "upsert_dim_song",
        "dim_artist": "upsert_dim_artist",
        "daily_plays": "restate_daily_plays",
        "user_level_history": "user_level_history",
        "fact_songplay": "refreshed_fact_rows",
    }
    for table_name, spec_name in specs_by_table.items():
        assert (
            row_counts[table_name] == run_sql(sql_spec(spec_name), data.folder).num_rows
        ), table_name


def test_refresh_matches_title_overwritten_in_song_dimension(spark, warehouse):
    events_df = create_input_df(spark, "staging_events", [])
    songs_df = create_input_df(spark, "staging_songs", [song()] * 2)
    load.append(warehouse, load.typed_steps(events_df, songs_df))
    renamed_song_df = create_input_df(
        spark, "new_songs", [song(title="Tune (Live)", batch_date=BATCH_DATE)]
    )
    refresh(
        warehouse,
        create_input_df(spark, "new_events", [make_event(batch_date=BATCH_DATE)]),
        renamed_song_df,
    )
    assert collect_multiset(warehouse.read(FACT_SONGPLAY), "song_id") == {("S1",): 2}


def test_backfill_in_daily_batches_matches_single_pass(warehouse, data):
    with warehouse.transaction() as txn:
        star.INSERT_SONGPLAYS.write(txn, data.events, data.songs)
    merge_batches(
        warehouse, backfill.backfill_songs, select_batches(data.new_songs, 2, 0, 1)
    )
    fact_df = warehouse.read(FACT_SONGPLAY, tracking=True).filter(
        "resolved_on IS NOT NULL"
    )
    resolved_df = fact_df.select(*FACT_SONGPLAY.names, "resolved_on")
    assert_matches_sql(resolved_df, "backfilled_fact_rows", data.folder)


def test_second_song_with_same_title_rewrites_only_that_title_bucket(spark, warehouse):
    plays_df = create_input_df(
        spark, "staging_events", [make_event(song=str(n)) for n in range(20)] * 2
    )
    with warehouse.transaction() as txn:
        star.INSERT_SONGPLAYS.write(
            txn, plays_df, create_input_df(spark, "staging_songs", [])
        )

    def backfill_and_get_folders(**overrides) -> set[str]:
        new_song_df = create_input_df(
            spark, "new_songs", [song(batch_date=BATCH_DATE, **overrides)]
        )
        merge_batches(warehouse, backfill.backfill_songs, [new_song_df])
        return set(warehouse.snapshot().folders(FACT_SONGPLAY))

    first_folders = backfill_and_get_folders(title="7", song_id="S2")
    second_folders = backfill_and_get_folders(title="7", song_id="S3")
    assert len(first_folders - second_folders) == 1 < len(first_folders)
    assert backfill_and_get_folders(title="Unplayed") == second_folders
    expected = {("S2",): 2, ("S3",): 2, (None,): 38}
    assert collect_multiset(warehouse.read(FACT_SONGPLAY), "song_id") == expected


@pytest.mark.parametrize(
    ("start", "merge"),
    [
        (dimensions.merge_users, dimensions.merge_users),
        (dimensions.extend_times, dimensions.extend_times),
        (level_history.start_history, level_history.merge_history),
    ],
    ids=["users", "times", "history"],
)
def test_single_row_only_adds_folders_and_empty_batch_adds_none(
    spark, warehouse, data, start, merge
):
    def merge_and_get_folders(merge_fn, rows) -> set[str]:
        merge_batches(warehouse, merge_fn, [rows])
        entries = warehouse.snapshot().state["tables"].values()
        return {folder for entry in entries for folder in entry["folders"]}

    single_row_df = create_input_df(
        spark, "staging_events", [make_event(userid=777, ts=MONDAY_MS + 99 * DAY_MS)]
    )
    folders_before = merge_and_get_folders(start, data.events)
    folders_after = merge_and_get_folders(merge, single_row_df)
    assert (
        folders_before
        < folders_after
        == merge_and_get_folders(merge, single_row_df.filter("userid = 0"))
    )


@pytest.mark.parametrize("stored_users", [3, 30_000], ids=["folded in", "merged"])
def test_revisions_are_compacted(spark, warehouse, stored_users):
    def create_users(ids_df, level: str):
        blank_columns = {name: F.lit("") for name in DIM_USER.names[1:]}
        return ids_df.toDF("user_id").withColumns(
            blank_columns | {"level": F.lit(level)}
        )

    with warehouse.transaction() as txn:
        txn.revise(DIM_USER, create_users(spark.range(stored_users), "stored"))
        for i in range(9):
            txn.revise(DIM_USER, create_users(spark.range(i % 2, i % 2 + 1), str(i)))
    assert len(txn.revisions(DIM_USER)) == (stored_users > 3)
    levels = collect_multiset(warehouse.read(DIM_USER), "level")
    assert levels == {("7",): 1, ("8",): 1, ("stored",): stored_users - 2}


def test_late_event_period_ends_at_next_event_weeks_later(spark, warehouse):
    def create_level_events(level: str, *days: int):
        rows = [make_event(ts=MONDAY_MS + day * DAY_MS, level=level) for day in days]
        return create_input_df(spark, "staging_events", rows)

    merge_batches(
        warehouse, level_history.start_history, [create_level_events("free", 0, 30, 31)]
    )
    merge_batches(
        warehouse, level_history.merge_history, [create_level_events("paid", 10)]
    )
    periods = sorted(warehouse.read(level_history.LEVEL_HISTORY).collect())
    period_starts = [
        (row.level, (row.valid_from_ms - MONDAY_MS) // DAY_MS) for row in periods
    ]
    assert period_starts == [("free", 0), ("paid", 10), ("free", 30)]


def test_refreshed_fact_rows_match_sql_spec(warehouse, data):
    load.append(warehouse, load.typed_steps(data.events, data.songs))
    refresh(warehouse, data.new_events, data.new_songs)
    assert_matches_sql(
        warehouse.read(FACT_SONGPLAY), "refreshed_fact_rows", data.folder
    )
