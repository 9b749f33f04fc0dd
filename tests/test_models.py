"""Tests that the models outperform simple baselines on held-out events."""

from __future__ import annotations

import logging
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from spinmart.functions.clock import DAY_MS, HOUR_MS
from spinmart.models import queries
from spinmart.models.segments import segment_listeners
from tests.support import make_event, create_input_df

HORIZON_MS = 14 * DAY_MS


def read(
    data_dir: str, name: str, *required_columns: str, plays_only: bool = True
) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{name}.parquet").dropna(
        subset=list(required_columns)
    )
    return df[df.page == "NextSong"] if plays_only else df


def filter_to_horizon(rows: pd.DataFrame, start_ms: int) -> pd.DataFrame:
    return rows[rows.ts.between(start_ms, start_ms + HORIZON_MS, inclusive="left")]


@pytest.fixture
def reported(caplog):
    """Return a callable that reads the most recently logged model and baseline scores."""
    caplog.set_level(logging.INFO, "spinmart.models")
    return lambda: tuple(
        caplog.records[-1].args[0][name] for name in ("score", "baseline_score")
    )


def unplayed_titles_by_popularity(data_dir: str) -> dict[int, list[str]]:
    plays = read(data_dir, "staging_events", "userid", "song")
    listener_counts = plays.groupby("song").userid.nunique().to_dict()
    titles = sorted(listener_counts, key=lambda title: (-listener_counts[title], title))
    played_by_user = plays.groupby("userid").song.agg(set)
    return {
        user: [title for title in titles if title not in played]
        for user, played in played_by_user.items()
    }


def check_recommendations(rows, unplayed_by_user: dict[int, list[str]]) -> None:
    recs_by_user = defaultdict(list)
    for row in sorted(rows):
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) == {
        user for user, titles in unplayed_by_user.items() if titles
    }
    for user, recs in recs_by_user.items():
        assert [row.place for row in recs] == list(
            range(1, min(10, len(unplayed_by_user[user])) + 1)
        )
        assert len({row.song for row in recs} & set(unplayed_by_user[user])) == len(
            recs
        )
        scores = [row.score for row in recs]
        assert np.isfinite(scores).all()
        assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segments_have_lower_inertia_than_peak_hours_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    users = queries.listener_segments(spark, data_dir).toPandas().sort_values("user_id")
    plays = read(data_dir, "staging_events", "userid", "ts")
    expected_shares = pd.crosstab(
        plays.userid, np.trunc(plays.ts / 1000) // 3600 % 24, normalize="index"
    )
    shares = np.stack(users.hour_shares)
    segments = users.segment.to_numpy()
    assert shares == pytest.approx(
        expected_shares.reindex(columns=range(24), fill_value=0).to_numpy()
    )

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            shares[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    centroids = {
        segment: shares[segments == segment].mean(axis=0) for segment in set(segments)
    }
    nearest = [
        min(centroids, key=lambda s: np.linalg.norm(point - centroids[s]))
        for point in shares
    ]
    assert set(segments) <= set(range(6))
    assert np.mean(nearest == segments) >= 0.95
    assert compute_inertia(segments) < compute_inertia(
        shares.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )


@pytest.mark.parametrize("rhythms", [1, 3])
def test_one_segment_per_hourly_profile_when_fewer_profiles_than_clusters(
    spark, rhythms
):
    plays = [make_event(userid=user, ts=user % rhythms * HOUR_MS) for user in range(12)]
    users = segment_listeners(create_input_df(spark, "staging_events", plays)).collect()
    assert len({(row.user_id % rhythms, row.segment) for row in users}) == rhythms
    assert len({row.segment for row in users}) == rhythms
