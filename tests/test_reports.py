"""Tests that compare reports with manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from spinmart.functions.clock import DAY_MS, HOUR_MS
from spinmart.quality.delivery import check_daily_volume
from spinmart.reports import queries, subscriptions
from tests.support import (
    MONDAY_MS,
    make_event,
    create_input_df,
    collect_multiset,
    write_dataset,
)


def test_volume_check_ignores_near_epoch_timestamps_and_flags_missing_last_day(spark):
    events = create_input_df(
        spark,
        "staging_events",
        [make_event(), make_event(ts=5_000), make_event(ts=-5_000)],
    )
    monday = {(date(2021, 1, 4), 1, None, "no_history"): 1}
    assert collect_multiset(check_daily_volume(events)) == monday
    missing_day = {(date(2021, 1, 11), 0, 1.0, "drop"): 1}
    assert (
        collect_multiset(check_daily_volume(events, date(2021, 1, 11)))
        == monday | missing_day
    )


def test_level_duration_ignores_near_epoch_timestamps(spark, tmp_path):
    events = [
        make_event(ts=5_000),
        make_event(),
        make_event(ts=MONDAY_MS + 2 * DAY_MS, level="paid"),
    ]
    report = queries.daily_level_changes(
        spark, write_dataset(tmp_path, staging_events=events)
    )
    assert collect_multiset(report) == {
        (date(2021, 1, 6), "free", "paid", 1, 1, 2.0): 1
    }


def test_account_sharing_requires_overlapping_playback_across_sessions(spark):
    def make_play(
        user_id: int, session_id: int, offset_seconds: int, length: float = 200.0
    ) -> dict:
        ts = MONDAY_MS + HOUR_MS + 1000 * offset_seconds
        return make_event(userid=user_id, sessionid=session_id, ts=ts, length=length)

    non_overlapping = [make_play(1, 1, 0, 60.0), make_play(1, 2, 240, 60.0)]
    cross_hour_overlap = [make_play(2, 1, -1), make_play(2, 2, 1)]
    skipped_tracks = [
        make_play(3, 1, 0),
        make_play(3, 1, 10),
        make_play(3, 1, 10),
        make_play(3, 2, 210),
    ]
    events = create_input_df(
        spark, "staging_events", non_overlapping + cross_hour_overlap + skipped_tracks
    )
    assert collect_multiset(subscriptions.shared_accounts(events)) == {
        (2, 202, 198, 2): 1
    }


def test_royalties_deduplicate_plays_and_exclude_invalid_timestamps(spark):
    plays = [
        make_event(),
        make_event(),
        make_event(artist="Duo"),
        make_event(ts=-5_000),
    ]
    events = create_input_df(
        spark, "staging_events", [play | {"level": "paid"} for play in plays]
    )
    expected = {
        (date(2021, 1, 1), artist, 1, 0.5, 0.5): 1 for artist in ("Band", "Duo")
    }
    assert collect_multiset(subscriptions.royalty_shares(events)) == expected
