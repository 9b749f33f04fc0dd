"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from spinmart.plans import staging, star
from spinmart.quality import catalogue, delivery
from spinmart.reports import audience, capacity, charts, listeners, wide
from spinmart.sources.dataset import Dataset
from spinmart.streaming import catalogue as stream_catalogue
from tests.support import NO_BROADCAST_CONF, LOG_KEYS, get_physical_plan, settings


@pytest.fixture
def data(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        yield Dataset(spark, sample_dir)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_fact_join_pushes_down_page_filter_and_prunes_columns(data):
    plan = get_physical_plan(star.INSERT_SONGPLAYS.fit_rows(data.events, data.songs))
    assert "EqualTo(page,NextSong)" in plan
    assert get_scanned_columns(plan) == [
        {"level", "location", "page", "sessionid", "song", "ts", "useragent", "userid"},
        {"artist_id", "song_id", "title"},
    ]


def test_users_and_artists_are_partially_deduplicated_before_shuffle(data):
    for df in (star.users(data.events), star.artists(data.songs)):
        _, before_shuffle = get_physical_plan(df).split("Exchange")
        assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_time_dimension_shuffles_only_start_time(data):
    plan = get_physical_plan(star.times(data.events))
    assert re.findall(r"hashpartitioning\((\w+)#\d+, 8\)", plan) == ["start_time"]
    assert get_scanned_columns(plan) == [{"ts"}]


def test_filtering_parsed_lines_does_not_reparse_json(data):
    parsed = staging.parse_logs(data.read("log_lines"), LOG_KEYS)
    filtered = parsed.filter(staging.is_rejected()).filter("userid > 0")
    assert (
        get_physical_plan(filtered).count("from_json")
        == get_physical_plan(parsed).count("from_json")
        == 2
    )


def test_streaming_join_does_not_reshuffle_cached_catalogue(data, monkeypatch):
    monkeypatch.setattr(stream_catalogue, "materialize", lambda rows, _: rows)
    with stream_catalogue.Catalogue() as cached_catalogue:
        cached_catalogue.songs_of(data.events, data.songs).collect()
        second_batch = cached_catalogue.songs_of(data.new_events, data.songs)
        second_batch.collect()
        plan_above_cache_scan = get_physical_plan(second_batch).split(
            "InMemoryTableScan"
        )[0]
    assert "Join" in plan_above_cache_scan and "Exchange" not in plan_above_cache_scan


def assert_no_single_partition_steps(rows) -> None:
    bottleneck_pattern = (
        r"SinglePartition|Cartesian|NestedLoop|Broadcast|Python|collect_(?:list|set)"
    )
    assert re.findall(bottleneck_pattern, get_physical_plan(rows)) == []


@pytest.mark.parametrize(
    "job",
    [
        star.songplays,
        wide.wide_plays,
        charts.weekly_chart,
        audience.artist_audience,
        audience.time_cube,
        audience.release_decades,
        catalogue.reconcile,
        catalogue.shared_titles,
        catalogue.missing_titles,
    ],
)
def test_catalogue_joins_do_not_force_broadcast_or_single_partition(data, job):
    assert_no_single_partition_steps(job(data.events, data.songs))


@pytest.mark.parametrize(
    "job",
    [
        capacity.hourly_peaks,
        delivery.lost_items,
        listeners.profiles,
        listeners.retention,
        listeners.rolling_active,
    ],
)
def test_event_reports_avoid_single_partition_stages(data, job):
    assert_no_single_partition_steps(job(data.events))
