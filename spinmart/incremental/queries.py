"""Run each incremental job on a dataset folder: load the initial state, then merge new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.events import is_play, all_not_null
from spinmart.incremental import (
    backfill,
    daily_plays,
    dimensions,
    ledger,
    level_history,
    refresh,
)
from spinmart.operators.frames import prepend_literal_columns, union_by_name
from spinmart.plans import load, star
from spinmart.sources.dataset import Dataset
from spinmart.sources.warehouse import Warehouse
from spinmart.tables import DIM_ARTIST, DIM_SONG, DIM_TIME, DIM_USER, FACT_SONGPLAY


def _build_warehouse(data: Dataset, insert: star.StarInsert) -> Warehouse:
    warehouse = Warehouse.in_scratch(data.spark)
    with warehouse.transaction() as changes:
        insert.write(changes, data.events, data.songs)
    return warehouse


def upsert_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user dimension from new events, marking each user inserted, updated or kept.

    Stored rows track their source event's timestamp, so old events are not reread and a
    late-arriving event cannot overwrite a newer one.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(data, star.INSERT_USERS)
    before = warehouse.read(DIM_USER)
    with warehouse.transaction() as changes:
        dimensions.merge_users(changes, data.new_events)
    return dimensions.with_merge_outcome(DIM_USER, before, warehouse.read(DIM_USER))


def upsert_dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected song metadata, marking each song inserted, updated or kept.

    The latest batch replaces the entire row, even if that overwrites a value with null.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as changes:
        dimensions.merge_songs(changes, data.songs)
    before = warehouse.read(DIM_SONG)
    with warehouse.transaction() as changes:
        dimensions.merge_songs(changes, data.new_songs)
    return dimensions.with_merge_outcome(
        DIM_SONG, before, warehouse.read(DIM_SONG, tracking=True)
    )


def upsert_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the artist dimension from new songs, flagging newly inserted artists.

    Each artist takes the values from their latest batch. Artists in no batch are left unchanged.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(data, star.INSERT_ARTISTS)
    before = warehouse.read(DIM_ARTIST)
    with warehouse.transaction() as changes:
        dimensions.merge_artists(changes, data.new_songs)
    merged = dimensions.with_merge_outcome(
        DIM_ARTIST, before, warehouse.read(DIM_ARTIST, tracking=True)
    )
    return merged.withColumn("is_new", F.col("outcome") == "inserted").drop("outcome")


def extend_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the time dimension from new events and return the inserted rows.

    Existing rows are unchanged. Each inserted second records the first batch that contained it.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(data, star.INSERT_TIMES)
    with warehouse.transaction() as changes:
        dimensions.extend_times(changes, data.new_events)
    return warehouse.read(DIM_TIME, tracking=True).filter(all_not_null("first_batch"))


def append_new_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new plays to the fact table, skipping duplicates, and return the inserted rows.

    Events have no ID, so plays are deduplicated on all columns. A new play is appended however
    late it arrives, and is attributed to the first batch that contained it.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(data, star.INSERT_SONGPLAYS)
    with warehouse.transaction() as changes:
        ledger.initialize_ledger(changes, data.events.filter(is_play()))
    with warehouse.transaction() as changes:
        new_plays = ledger.record_new_events(changes, data.new_events.filter(is_play()))
        star.INSERT_SONGPLAYS.write(changes, new_plays, data.songs)
    fact = warehouse.read(FACT_SONGPLAY, tracking=True)
    return fact.filter(all_not_null("batch_date")).select(
        *FACT_SONGPLAY.names, "batch_date"
    )


def backfill_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill song IDs from late-arriving metadata and return the updated fact rows.

    Songs are often played before their metadata arrives. Without the backfill those plays would be
    missing from every report by song or artist.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(data, star.INSERT_SONGPLAYS)
    with warehouse.transaction() as changes:
        backfill.backfill_songs(changes, data.new_songs)
    fact = warehouse.read(FACT_SONGPLAY, tracking=True)
    return fact.filter(all_not_null("resolved_on")).select(
        *FACT_SONGPLAY.names, "resolved_on"
    )


def restate_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily play summary before and after merging late and duplicate events.

    Each play is counted once, on its event date. `outcome` tells downstream consumers which
    days were inserted, restated or kept.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as changes:
        ledger.initialize_ledger(changes, data.events.filter(is_play()))
        daily_plays.initialize_summary(changes)
    before = warehouse.read(daily_plays.DAILY_PLAYS)
    with warehouse.transaction() as changes:
        new_plays = ledger.record_new_events(changes, data.new_events.filter(is_play()))
        daily_plays.recompute_affected_days(changes, new_plays)
    outcome = (
        F.when(F.col("plays_before") == 0, "inserted")
        .when(F.col("plays") > F.col("plays_before"), "restated")
        .otherwise("kept")
    )
    return (
        before.toDF("play_date", "plays_before", "listeners_before")
        .join(warehouse.read(daily_plays.DAILY_PLAYS), "play_date", "right")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods after merging new and late-arriving events.

    A period starts at the first event with its level and ends where the next one starts. The last
    period is open-ended and marked current.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as changes:
        level_history.start_history(changes, data.events)
    with warehouse.transaction() as changes:
        level_history.merge_history(changes, data.new_events)
    return warehouse.read(level_history.LEVEL_HISTORY)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, apply all new batches in one commit, and return before/after row counts.

    This runs the full daily job: songs, backfill, new events, dimensions, plays and summaries.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load.append(warehouse, load.typed_steps(data.events, data.songs))
    with warehouse.transaction() as changes:
        refresh.prepare(changes)
    before = warehouse.snapshot()
    refresh.refresh(warehouse, data.new_events, data.new_songs)
    after = warehouse.snapshot()
    return union_by_name(
        prepend_literal_columns(
            load.row_count(before, table, "rows_before"), table_name=table.name
        ).withColumn("rows_after", load.row_count(after, table).scalar())
        for table in refresh.MAINTAINED_TABLES
    )
