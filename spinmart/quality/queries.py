"""Entry points that run the data quality checks and diagnostics on a dataset directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.operators.frames import union_by_name
from spinmart.plans import star
from spinmart.quality import catalogue, constraints, delivery, plausibility, profile
from spinmart.sources.dataset import Dataset
from spinmart.sources.json_lines import read_paths
from spinmart.sources.warehouse import Warehouse
from spinmart.tables import (
    DIM_ARTIST,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)


def _staged(data: Dataset) -> dict[Table, DataFrame]:
    return {STAGING_EVENTS: data.events, STAGING_SONGS: data.songs}


def _with_surrogate_ids(tables: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Add the surrogate key that fact rows are normally assigned on write."""
    fact = tables[FACT_SONGPLAY].withColumn(
        "songplay_id", F.monotonically_increasing_id()
    )
    return {**tables, FACT_SONGPLAY: fact}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys when the new batches are appended as a second, unmerged load.

    Stored tables do not enforce their keys, and a duplicate dimension key fans out every join on
    it. The report has one row per star schema table. The fact table's surrogate key is assigned on
    write, so both of its loads are written to a scratch warehouse and the stored IDs are checked.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    loads = ((data.events, data.songs), (data.new_events, data.new_songs))
    tables = {
        insert.table: union_by_name(
            insert.fit_rows(events, songs) for events, songs in loads
        )
        for insert in star.INSERTS
    }
    for events, songs in loads:
        with warehouse.transaction() as transaction:
            unsorted_table = replace(FACT_SONGPLAY, sort_key=(), partition=None)
            transaction.append(
                unsorted_table, star.INSERT_SONGPLAYS.fit_rows(events, songs)
            )
    return constraints.repeated_keys(
        tables | {FACT_SONGPLAY: warehouse.read(FACT_SONGPLAY)}
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that required star schema columns would hold if nothing were quarantined.

    Run this before a strict load to learn whether, and on which columns, that load would fail.
    """
    data = Dataset(spark, data_dir)
    tables = {
        insert.table: insert.build(data.events, data.songs) for insert in star.INSERTS
    }
    return constraints.count_required_nulls(_with_surrogate_ids(tables))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows in the new batches whose time, user, song or artist is not loaded yet.

    Inner joins would drop these rows if the fact table were loaded before the dimensions. Null
    foreign keys are not counted as orphans.
    """
    data = Dataset(spark, data_dir)
    # Only the keys matter here, so the dimensions do not need to be deduplicated.
    dimensions = {
        DIM_USER: star.user_versions(data.events),
        DIM_SONG: data.songs,
        DIM_ARTIST: data.songs,
        DIM_TIME: star.INSERT_TIMES.fit_rows(data.events, data.songs),
    }
    all_songs = data.songs.unionByName(data.new_songs.drop("batch_date"))
    new_facts = star.INSERT_SONGPLAYS.fit_rows(data.new_events, all_songs)
    return constraints.count_orphan_rows({**dimensions, FACT_SONGPLAY: new_facts})


def check_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged text values that would not fit in a 256-byte column.

    Parquet has no such limit, but a downstream SQL warehouse may enforce one.
    """
    return constraints.count_oversized_text(_staged(Dataset(spark, data_dir)))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rule, the staged rows with correctly typed but implausible values.

    Examples include a clock reset to 1970, a negative length and an incomplete coordinate pair.
    """
    return plausibility.count_rule_violations(_staged(Dataset(spark, data_dir)))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, cardinality and skew of every staged column.

    All counts are exact. `top_value_rows` shows how skewed a join on that column would be.
    """
    staged = _staged(Dataset(spark, data_dir))
    return union_by_name(
        profile.profile_columns(table, rows) for table, rows in staged.items()
    )


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types in the logs, including those that the load ignores.

    A renamed key silently loads as null. It appears here as an unmapped key, with the first and
    last delivery that contained it.
    """
    data = Dataset(spark, data_dir)
    return profile.detect_key_drift(
        data.read("log_lines"), read_paths(spark, data.json_sources.mapping)
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the staged events.

    Rows are duplicates if all their columns are equal. `copies` counts how often each was staged.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as transaction:
        transaction.append(
            delivery.DISTINCT_EVENTS, delivery.deduplicate_events(data.events)
        )
    return warehouse.read(delivery.DISTINCT_EVENTS)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late the events in each daily batch are and how many were already staged.

    The delays show how long a day's metrics keep changing after that day.
    """
    data = Dataset(spark, data_dir)
    return delivery.summarize_late_arrivals(data.new_events, data.events)


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, last_day: date | None = None
) -> DataFrame:
    """Flag drops and spikes in daily event volume against the same weekday in previous weeks.

    This catches missing or duplicate deliveries, which pass every row-level check. Set `last_day`
    to the last expected date to also detect missing deliveries at the end of the range.
    """
    return delivery.check_daily_volume(Dataset(spark, data_dir).events, last_day)


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of item numbers missing from each session.

    The app numbers a session's events from 0, so each gap represents events that never arrived.
    Events missing from the end of a session cannot be detected.
    """
    return delivery.lost_items(Dataset(spark, data_dir).events)


def reconcile_fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's fact row count with its logged plays.

    Each play is quarantined (`set_aside`), unmatched, matched once or matched many times, and these
    four counts sum to the day's plays. Plays without a timestamp are grouped under a null date.
    """
    data = Dataset(spark, data_dir)
    return catalogue.reconcile(data.events, data.songs)


def title_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate titles that cause join fan-out in the fact table.

    `extra_fact_rows` counts the rows a title adds beyond one per play, so it can be used to
    prioritize catalogue cleanup.
    """
    data = Dataset(spark, data_dir)
    return catalogue.shared_titles(data.events, data.songs)


def misattributed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists that the title join credits with other artists' plays.

    `borrowed_rows` counts an artist's fact rows whose play event names a different artist.
    """
    data = Dataset(spark, data_dir)
    return catalogue.find_misattributed_plays(data.events, data.songs)


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played titles missing from the catalogue, flagging case or whitespace variants.

    Variants can be fixed by looser matching. The other titles need metadata from the supplier.
    """
    data = Dataset(spark, data_dir)
    return catalogue.missing_titles(data.events, data.songs)


def artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists whose dimension attributes depend on which row deduplication keeps.

    Their song rows differ in name, location or coordinates. Null counts as a distinct value.
    """
    return catalogue.find_conflicting_artists(Dataset(spark, data_dir).songs)
