"""Run each lifecycle job on a dataset folder: load a new warehouse, apply the job, and report."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.incremental import refresh
from spinmart.incremental.daily_plays import DAILY_PLAYS
from spinmart.incremental.level_history import LEVEL_HISTORY
from spinmart.lifecycle import removal, repairs
from spinmart.operators.frames import prepend_literal_columns, union_by_name
from spinmart.plans import load
from spinmart.sources import files
from spinmart.sources.dataset import Dataset
from spinmart.sources.json_lines import read_log_keys
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Snapshot, Warehouse
from spinmart.tables import (
    CORE_TABLES,
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    LOAD_ERRORS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    Table,
)


def _build_warehouse(spark: SparkSession, steps: list[load.LoadStep]) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    load.append(warehouse, steps)
    return warehouse


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests and return before/after daily counts for six tables.

    Seconds and days referenced only by those users are removed, as are all earlier versions of
    their rows. For the daily summary, the counts are its plays and listeners.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(spark, load.typed_steps(data.events, data.songs))
    with warehouse.transaction() as changes:
        refresh.prepare(changes)
    group_keys = ["table_name", "day"]
    before = materialize(
        _daily_counts(warehouse.snapshot()).drop("users"), "counts-before"
    )
    removal.erase_users(warehouse, data.read("erasure_requests"))
    after = _daily_counts(warehouse.snapshot()).toDF(
        *group_keys, "count_after", "users_after"
    )
    combined = union_by_name(
        [before.toDF(*group_keys, "count_before"), after], fill_missing=True
    ).fillna(0)
    return combined.groupBy(group_keys).agg(
        *(F.sum(name).alias(name) for name in combined.columns[2:])
    )


def _daily_counts(snapshot: Snapshot) -> DataFrame:
    def count_by_day(
        table: Table, day_col: Column, user_col: str | Column
    ) -> DataFrame:
        grouped = snapshot.read(table).groupBy(day_col.cast("date").alias("day"))
        counts = grouped.agg(
            F.count("*").alias("rows"), F.count_distinct(user_col).alias("users")
        )
        return prepend_literal_columns(counts, table_name=table.name)

    summary = snapshot.read(DAILY_PLAYS).toDF("day", "rows", "users")
    history = count_by_day(LEVEL_HISTORY, clock.event_date("valid_from_ms"), "user_id")
    return union_by_name(
        [
            count_by_day(STAGING_EVENTS, clock.event_date(), "userid"),
            count_by_day(DIM_USER, F.lit(None), "user_id"),
            count_by_day(DIM_TIME, F.col("start_time"), F.lit(None).cast("bigint")),
            count_by_day(FACT_SONGPLAY, F.col("start_time"), "user_id"),
            history.withColumn("table_name", F.lit("level_history")),
            prepend_literal_columns(summary, table_name=DAILY_PLAYS.name),
        ]
    )


def reclaim_dropped_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and reset the warehouse, load only the new batches, then reclaim unreferenced storage.

    `stored_rows` and `bytes_freed` are measured directly from the files, to verify that the
    first load was physically deleted and the second is intact.
    """
    data = Dataset(spark, data_dir)
    warehouse = _build_warehouse(spark, load.typed_steps(data.events, data.songs))
    initial_snapshot = warehouse.snapshot()
    dropped_counts = union_by_name(
        prepend_literal_columns(
            load.row_count(initial_snapshot, table, "dropped_rows"),
            table_name=table.name,
        )
        for table in CORE_TABLES
    )
    dropped_counts = materialize(dropped_counts, "dropped-rows")
    load.reset(warehouse)
    load.append(warehouse, load.typed_steps(data.new_events, data.new_songs))

    def list_folders(table: Table) -> list[str]:
        names = files.list_names(spark, f"{warehouse.root}/data")
        return [
            f"{warehouse.root}/data/{n}"
            for n in names
            if n.startswith(f"{table.name}-")
        ]

    def get_size_bytes(table: Table) -> int:
        return sum(files.size_in_bytes(spark, folder) for folder in list_folders(table))

    bytes_before = {table: get_size_bytes(table) for table in CORE_TABLES}
    warehouse.reclaim()

    def get_storage_stats(table: Table) -> DataFrame:
        reader = spark.read.schema(table.schema).options(recursiveFileLookup=True)
        counts = load.row_count(warehouse.snapshot(), table, "live_rows").select(
            "*",
            reader.parquet(*list_folders(table))
            .agg(F.count("*"))
            .scalar()
            .alias("stored_rows"),
            F.lit(bytes_before[table] - get_size_bytes(table))
            .cast("bigint")
            .alias("bytes_freed"),
        )
        return prepend_literal_columns(counts, table_name=table.name)

    return dropped_counts.join(
        union_by_name(map(get_storage_stats, CORE_TABLES)), "table_name"
    )


def register_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and row counts of the seven catalog tables after load, append and reset.

    The tables are registered once, in a new database in the session catalog. Every later commit
    keeps the catalog entries up to date for SQL readers.
    """
    data = Dataset(spark, data_dir)
    database = f"spinmart_{uuid.uuid4().hex}"
    warehouse = _build_warehouse(spark, load.typed_steps(data.events, data.songs))
    warehouse.register_in_catalog(database)

    def describe_table(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        counts = df.agg(F.count("*").alias("row_count"))
        return prepend_literal_columns(
            counts, table_name=name, column_names=",".join(df.columns)
        )

    def capture_catalog_state(phase: str) -> DataFrame:
        table_stats = union_by_name(describe_table(table.name) for table in CORE_TABLES)
        return materialize(prepend_literal_columns(table_stats, phase=phase), phase)

    after_load = capture_catalog_state("loaded")
    events = data.new_events.drop("batch_date")
    songs = data.new_songs.drop("batch_date")
    staging_steps = load.typed_steps(events, songs)[: len(STAGING_TABLES)]
    load.append(warehouse, staging_steps + load.star_steps(events, songs))
    after_append = capture_catalog_state("appended")
    load.reset(warehouse)
    return union_by_name([after_load, after_append, capture_catalog_state("reset")])


def reload_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submitted repairs and report the outcome for each rejected JSON line.

    The outcome is loaded, still_rejected or no_repair. Loaded lines include the staged row.
    """
    data = Dataset(spark, data_dir)
    join_keys = ["source", "line_id"]
    warehouse = _build_warehouse(
        spark, load.json_steps(spark, data.json_sources)[: len(STAGING_TABLES)]
    )
    rejected = warehouse.read(LOAD_ERRORS).select(join_keys)
    submissions = {"logs": data.read("log_repairs"), "songs": data.read("song_repairs")}
    log_keys = read_log_keys(spark, data.json_sources.mapping)
    with warehouse.transaction() as changes:
        repairs.reload_repairs(
            changes, submissions["logs"], submissions["songs"], log_keys
        )

    submitted_keys = union_by_name(
        prepend_literal_columns(df, source=source) for source, df in submissions.items()
    ).select(join_keys)
    staged = (
        prepend_literal_columns(changes.read_added(t), source=s)
        for s, t in zip(submissions, STAGING_TABLES)
    )
    outcome = (
        F.when(F.isnotnull("repair_id"), "loaded")
        .when(F.col("offered"), "still_rejected")
        .otherwise("no_repair")
    )
    value_columns = [*STAGING_EVENTS.names, *STAGING_SONGS.names]
    return (
        rejected.join(
            prepend_literal_columns(submitted_keys.distinct(), offered=True),
            join_keys,
            "left",
        )
        .join(warehouse.read(repairs.REPAIRED_LINES), join_keys, "left")
        .join(
            warehouse.read(LOAD_ERRORS).select(*join_keys, "reason"), join_keys, "left"
        )
        .join(union_by_name(staged, fill_missing=True), join_keys, "left")
        .select(
            *join_keys, outcome.alias("outcome"), "repair_id", "reason", *value_columns
        )
    )


def withdraw_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every log file that contains a rejected line and report the effect on each user.

    A user is kept, reverted to the values of an older event, or removed if no events remain. The
    other files are not reloaded.
    """
    warehouse = _build_warehouse(
        spark, load.json_steps(spark, Dataset(spark, data_dir).json_sources)
    )
    before = warehouse.snapshot()
    removal.withdraw_files(
        warehouse, before.read(LOAD_ERRORS).filter(F.col("source") == "logs")
    )
    after = warehouse.snapshot()

    metric_inputs = {
        "events_before": before.read(STAGING_EVENTS).select("userid"),
        "events_after": after.read(STAGING_EVENTS).select("userid"),
        "fact_rows_before": before.read(FACT_SONGPLAY).select("user_id"),
        "fact_rows_after": after.read(FACT_SONGPLAY).select("user_id"),
    }
    counts = (
        union_by_name(
            prepend_literal_columns(df.toDF("user_id"), kind=metric)
            for metric, df in metric_inputs.items()
        )
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(F.col("kind") == metric).alias(metric)
                for metric in metric_inputs
            )
        )
    )
    attributes = F.struct(*DIM_USER.names[1:])
    outcome = (
        F.when(F.col("events_after") == 0, "removed")
        .when(F.col("old") == attributes, "kept")
        .otherwise("reverted")
    )
    return (
        before.read(DIM_USER)
        .select("user_id", attributes.alias("old"))
        .join(after.read(DIM_USER), "user_id", "left")
        .join(counts, "user_id")
        .select(*DIM_USER.names, outcome.alias("outcome"), *metric_inputs)
    )
