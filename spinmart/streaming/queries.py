"""Entry points that run each streaming job over all available files in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinmart.incremental import dimensions
from spinmart.plans import load
from spinmart.reports.wide import plays_with_user_and_time
from spinmart.sources.dataset import Dataset
from spinmart.sources.json_lines import read_log_keys
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming import loads, runner, sessions, trending
from spinmart.streaming.catalogue import Catalogue
from spinmart.tables import (
    DIM_TIME,
    DIM_USER,
    EVENT_COLUMNS,
    FACT_SONGPLAY,
    STAGING_EVENTS,
    Table,
)

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BATCH_BYTES = 256 * 2**30


def _catch_up(
    warehouse: Warehouse, data: Dataset, source: str, job: runner.BatchJob
) -> None:
    stream = data.stream(source, maxBytesPerTrigger=str(BATCH_BYTES))
    runner.catch_up(warehouse, source, stream, job)


def _stream_to_table(
    data: Dataset, source: str, job: runner.BatchJob, table: Table
) -> DataFrame:
    warehouse = Warehouse.in_scratch(data.spark)
    with warehouse.transaction() as txn:
        txn.create(table)
    _catch_up(warehouse, data, source, job)
    return warehouse.read(table, tracking=True)


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into the event staging table and return each row with its source line.

    Lines are parsed and validated exactly as in the batch load.
    """
    data = Dataset(spark, data_dir)
    job = loads.stage_log_lines(read_log_keys(spark, data.json_sources.mapping))
    staged_events = _stream_to_table(data, "log_lines", job, STAGING_EVENTS)
    return staged_events.select("line_id", "file_path", *EVENT_COLUMNS)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a stream of events.

    Late-arriving plays are always appended, and their ids stay unique across batches and restarts.
    """
    data = Dataset(spark, data_dir)
    with Catalogue() as catalogue:
        job = loads.append_songplays(data.songs, catalogue)
        return _stream_to_table(data, "staging_events", job, FACT_SONGPLAY).select(
            FACT_SONGPLAY.names
        )


def stream_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with as-of timestamps, from events that may arrive out of order."""
    return _stream_to_table(
        Dataset(spark, data_dir), "staging_events", dimensions.merge_users, DIM_USER
    )


def stream_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from a stream of events, with one row per distinct second."""
    times = _stream_to_table(
        Dataset(spark, data_dir), "staging_events", dimensions.extend_times, DIM_TIME
    )
    return times.select(DIM_TIME.names)


def stream_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines through the full load and return the facts joined to user and time."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load.append(warehouse, load.catalogue_steps(spark, data.json_sources.songs))
    with Catalogue() as catalogue:
        job = loads.load_log_lines(
            read_log_keys(spark, data.json_sources.mapping), catalogue
        )
        _catch_up(warehouse, data, "log_lines", job)
    return plays_with_user_and_time(warehouse.snapshot())


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played titles per 24-hour window, sliding every six hours.

    Counts are stored for all titles, not just the top ten, so a late-arriving play can still
    change the ranking of its windows.
    """
    data = Dataset(spark, data_dir)
    counts = _stream_to_table(
        data, "staging_events", trending.count_plays, trending.WINDOW_PLAYS
    )
    return trending.top_titles_per_window(counts)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed plays using a 30-minute inactivity gap.

    The logged session ids are ignored. A late-arriving play may bridge the gap between two stored
    sessions and merge them.
    """
    data = Dataset(spark, data_dir)
    return _stream_to_table(
        data, "staging_events", sessions.merge_plays, sessions.LISTENING_SESSIONS
    )
