"""Tests for building dimension and fact tables from staged rows."""

from __future__ import annotations

from collections import Counter

import pytest

from spinmart.errors import LoadRejectedError
from spinmart.functions.clock import MAX_TIMESTAMP_MS
from spinmart.plans import star
from spinmart.tables import FACT_SONGPLAY, QUARANTINED_EVENTS
from tests.support import MONDAY_MS, make_event, create_input_df, collect_multiset, song


@pytest.fixture
def events(spark):
    return lambda *rows: create_input_df(spark, "staging_events", rows)


@pytest.fixture
def songs(spark):
    return lambda *rows: create_input_df(spark, "staging_songs", rows)


def test_play_produces_one_fact_row_per_title_match(events, songs):
    songs_df = songs(
        song(), song(), song(song_id="S2", artist_id="A2", artist_name="Other")
    )
    fact_df = star.songplays(events(make_event()), songs_df)
    assert collect_multiset(fact_df, "song_id", "artist_id") == Counter(
        {("S1", "A1"): 2, ("S2", "A2"): 1}
    )


def test_play_without_exact_title_match_has_null_song_and_artist_ids(events, songs):
    plays_df = events(
        *(make_event(song=title) for title in ("tune", "Tune ", "", None))
    )
    fact_df = star.songplays(plays_df, songs(song()))
    assert collect_multiset(fact_df, "song_id", "artist_id") == Counter(
        {(None, None): 4}
    )


def test_next_song_filter_applies_to_fact_but_not_time_dimension(events, songs):
    pages = ("NextSong", "nextsong", "Home", None)
    events_df = events(
        *(make_event(page=page, ts=n * 1000) for n, page in enumerate(pages))
    )
    assert star.songplays(events_df, songs(song())).count() == 1
    assert star.times(events_df).count() == 4


def test_user_has_latest_level_and_fact_has_level_at_event_time(events, songs):
    events_df = events(
        make_event(level="free"),
        make_event(page="Home", level="paid", ts=MONDAY_MS + 1),
    )
    assert star.users(events_df).first().level == "paid"
    assert star.songplays(events_df, songs()).first().level == "free"


def test_user_deduplication_handles_nulls_and_ties(events):
    events_df = events(
        make_event(userid=1, firstname="timed"),
        make_event(userid=1, firstname="untimed", ts=None),
        make_event(userid=2, firstname="A", level=None),
        make_event(userid=2, firstname=None, level="free"),
        make_event(userid=2, firstname="Z", level="free"),
        make_event(userid=2, firstname="B", level="paid"),
        make_event(userid=3, firstname="earlier", ts=1),
        make_event(userid=3, firstname=None, ts=2),
        make_event(userid=None, firstname="nobody"),
    )
    first_names = dict(star.users(events_df).select("user_id", "first_name").collect())
    assert first_names == {1: "untimed", 2: "Z", 3: None}


def test_songs_keep_duplicates_and_artists_deduplicate_to_one_source_row(songs):
    staged_df = songs(
        song(artist_name="A", artist_location=None, artist_latitude=2.0),
        song(artist_name="B", artist_location="", artist_latitude=1.0),
    )
    assert star.songs(staged_df).count() == 2
    assert list(collect_multiset(star.artists(staged_df)).elements()) == [
        ("A1", "A", None, 2.0, None)
    ]


def test_duplicate_plays_get_unique_ids_and_incomplete_plays_are_quarantined(
    warehouse, events, songs
):
    incomplete = [
        make_event(ts=None),
        make_event(userid=None),
        make_event(useragent=None),
    ]
    events_df = events(
        make_event(), make_event(), *incomplete, make_event(page="Home", userid=None)
    )
    with warehouse.transaction() as txn:
        star.INSERT_TIMES.write(txn, events_df, songs())
        star.INSERT_SONGPLAYS.write(txn, events_df, songs())
    assert list(
        collect_multiset(warehouse.read(FACT_SONGPLAY), "songplay_id").values()
    ) == [1, 1]
    quarantined = collect_multiset(warehouse.read(QUARANTINED_EVENTS), "target_table")
    assert quarantined == Counter({("fact_songplay",): 3, ("dim_time",): 1})


def test_out_of_range_timestamps_are_quarantined(warehouse, events, songs):
    timestamps = (
        MAX_TIMESTAMP_MS,
        -MAX_TIMESTAMP_MS,
        MAX_TIMESTAMP_MS + 1,
        MONDAY_MS * 10**6,
        -(2**63),
    )
    with warehouse.transaction() as txn:
        for insert in (star.INSERT_TIMES, star.INSERT_SONGPLAYS):
            insert.write(
                txn, events(*(make_event(ts=ts) for ts in timestamps)), songs()
            )
            assert txn.read(insert.table).count() == 2
    assert warehouse.read(QUARANTINED_EVENTS).count() == 6


@pytest.mark.parametrize(
    ("insert", "unfit"),
    [
        (star.INSERT_TIMES, make_event(page="Home", ts=None)),
        (star.INSERT_SONGPLAYS, make_event(userid=None)),
    ],
    ids=["time", "fact"],
)
def test_strict_insert_fails_on_one_invalid_event(
    warehouse, events, songs, insert, unfit
):
    with pytest.raises(
        LoadRejectedError, match=insert.table.name
    ), warehouse.transaction() as txn:
        insert.write(txn, events(make_event(), unfit), songs(), strict=True)
    assert warehouse.snapshot().table_names == warehouse.retired_folders() == []

    with warehouse.transaction() as txn:
        insert.write(txn, events(make_event()), songs(), strict=True)
    assert warehouse.read(insert.table).count() == 1
