"""Queries that expose individual load steps, for debugging unexpected rows in the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.functions.events import is_play
from spinmart.plans import staging, star
from spinmart.sources.dataset import Dataset
from spinmart.sources.json_lines import read_log_keys
from spinmart.tables import STAGING_EVENTS, TEXT


def typed_log_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns parsed from each log line, including rejects and their reasons."""
    dataset = Dataset(spark, data_dir)
    keys = read_log_keys(spark, dataset.json_sources.mapping)
    numeric_cols = [
        column.name for column in STAGING_EVENTS.columns if column.dataType != TEXT
    ]
    return staging.parse_logs(dataset.read("log_lines"), keys).select(
        "line_id", *numeric_cols, "reason"
    )


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that count as plays."""
    return (
        Dataset(spark, data_dir)
        .events.filter(is_play())
        .select("userid", "song", "level")
    )


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate rows for the user dimension, taken from events that have a user."""
    return star.user_versions(Dataset(spark, data_dir).events)


def title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event, regardless of page, joined to songs by title."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events.select(F.col("userid").alias("user_id"), "page", "song")
    matched = star.match_titles(
        events, dataset.songs.select("title", "song_id", "artist_id")
    )
    return matched.select(*events.columns, "song_id", "artist_id")


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's millisecond timestamp and the start time derived from it."""
    return Dataset(spark, data_dir).events.select(
        "ts", clock.event_time().alias("start_time")
    )


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's millisecond timestamp and its calendar fields."""
    return star.with_calendar_fields(event_times(spark, data_dir)).drop("start_time")


def distinct_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event start times, including a null if any event has no timestamp."""
    return star.times(Dataset(spark, data_dir).events).select("start_time")
