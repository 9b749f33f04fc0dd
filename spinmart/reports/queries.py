"""Entry points that run each report on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.functions.events import clock_is_set
from spinmart.incremental.level_history import build_level_periods
from spinmart.reports import (
    audience,
    capacity,
    charts,
    listeners,
    sketches,
    subscriptions,
    wide,
)
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse


def songplay_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table denormalized with time, user, song and artist attributes.

    Analysts can query it without joins, and without fan-out from duplicate song ids.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as txn:
        txn.append(wide.SONGPLAY_WIDE, wide.wide_plays(dataset.events, dataset.songs))
    return warehouse.read(wide.SONGPLAY_WIDE)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs.

    Songs are ranked by fact row count, with ties broken by ascending id. Each row includes the
    number of distinct listeners and paid plays.
    """
    dataset = Dataset(spark, data_dir)
    return charts.top_songs(dataset.events, dataset.songs)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 songs per week, with the previous week's rank and weeks on the chart.

    Weeks start on Monday. Songs are ranked by listeners, then by plays, so repeated plays from one
    account cannot dominate the ranking.
    """
    dataset = Dataset(spark, data_dir)
    return charts.weekly_chart(dataset.events, dataset.songs)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per location, with their local lift.

    A `lift` of 2 means that the artist's share of plays in that location is twice their share
    across all locations.
    """
    dataset = Dataset(spark, data_dir)
    return charts.rank_artists_by_location(dataset.events, dataset.songs)


def artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, returning listeners and paid share for every artist in the catalogue.

    Artists with no plays are included with zeros, since they are often the ones of interest.
    """
    dataset = Dataset(spark, data_dir)
    return audience.artist_audience(dataset.events, dataset.songs)


def listening_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with all subtotals.

    Distinct listener counts are not additive, so each subtotal has its own exact count. `rolled_up`
    distinguishes a subtotal from a null level.
    """
    dataset = Dataset(spark, data_dir)
    return audience.time_cube(dataset.events, dataset.songs)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's plays by song release decade.

    This shows how much listening comes from new releases. Decade 0 holds songs of unknown year.
    """
    dataset = Dataset(spark, data_dir)
    return audience.release_decades(dataset.events, dataset.songs)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play totals, distinct titles, active days and most played artist.

    Users with no plays are included. `song_hours` sums track lengths, not actual listening time.
    """
    return listeners.profiles(Dataset(spark, data_dir).events)


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, daily, 7-day and 28-day listeners for each day with plays.

    Counts are exact. Each window spans calendar days and ends on the row's date.
    """
    return listeners.rolling_active(Dataset(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly sign-up cohort with a play in each week since sign-up.

    Cohorts include users with no plays, so low first-week retention indicates poor activation.
    """
    return listeners.retention(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free listener's progress through the free-to-paid conversion funnel.

    The steps are a free play, the upgrade offer, its confirmation and a paid play. Each step uses
    the first matching event after the previous step.
    """
    return listeners.upgrade_funnel(Dataset(spark, data_dir).events)


def daily_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily upgrades and downgrades, with the mean time spent on the previous level.

    A change is dated by the user's first event on the new level. Events with an unset clock are
    excluded, since their timestamps cannot be used to measure durations.
    """
    events = Dataset(spark, data_dir).events.filter(clock_is_set())
    return subscriptions.level_changes(build_level_periods(events))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that play in concurrent sessions, with their total overlap time.

    These accounts distort per-user metrics and are the hot keys in joins on user id.
    """
    return subscriptions.shared_accounts(Dataset(spark, data_dir).events)


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's pro rata and user-centric share of monthly subscription fees.

    Each share column sums to 1 per month. The difference between them is what an artist would gain
    from a change of payout model.
    """
    return subscriptions.royalty_shares(Dataset(spark, data_dir).events)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per hour.

    Every play is assumed to run its full length, so this is an upper bound for capacity planning.
    """
    return capacity.hourly_peaks(Dataset(spark, data_dir).events)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly HyperLogLog sketches and use them to estimate distinct listeners per artist.

    Exact distinct counts are not additive across weeks, but sketches can be merged without
    rescanning the plays. The row with a null week covers all weeks.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as txn:
        txn.append(sketches.ARTIST_WEEKS, sketches.sketch_artist_weeks(dataset.events))
    return sketches.estimate_listeners(warehouse.read(sketches.ARTIST_WEEKS))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of played track length per day.

    Each estimate is a value that occurs in the data. Invalid lengths are excluded.
    """
    return sketches.length_quantiles(Dataset(spark, data_dir).events)


def heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with at least 0.2% of all plays, which skew the join on title."""
    return sketches.find_heavy_hitter_titles(Dataset(spark, data_dir).events)
