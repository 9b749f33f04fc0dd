"""Load jobs that read a dataset folder and write to a new warehouse in the shared folder."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.errors import LoadRejectedError
from spinmart.operators.frames import prepend_literal_columns, union_by_name
from spinmart.plans import load, publish, staging, star
from spinmart.sources.dataset import Dataset
from spinmart.sources.json_lines import read_log_keys
from spinmart.sources.warehouse import Transaction, Warehouse
from spinmart.tables import (
    CORE_TABLES,
    DIM_ARTIST,
    LOAD_ERRORS,
    QUARANTINED_EVENTS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    Table,
)


def _load_table(data: Dataset, insert: star.StarInsert) -> DataFrame:
    warehouse = Warehouse.in_scratch(data.spark)
    with warehouse.transaction() as txn:
        insert.write(txn, data.events, data.songs)
    return warehouse.read(insert.table)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension, with each user as of their latest event.

    Events from all pages are included, so a level change appears even before the next play. All
    values come from that one event, including nulls.
    """
    return _load_table(Dataset(spark, data_dir), star.INSERT_USERS)


def dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension, with every staged song row.

    Rows are not deduplicated, so that the key check can report duplicate ids in the source.
    """
    return _load_table(Dataset(spark, data_dir), star.INSERT_SONGS)


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension, with one row per artist id.

    Song rows may have conflicting artist attributes. All values come from a single row, so a name
    is never paired with another row's location.
    """
    return _load_table(Dataset(spark, data_dir), star.INSERT_ARTISTS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension, with calendar fields for each second that has an event.

    Events from all pages are included. Those without a valid timestamp are quarantined.
    """
    return _load_table(Dataset(spark, data_dir), star.INSERT_TIMES)


def fact_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: plays joined to songs by title, each with a surrogate key.

    A play produces one row per matching song row, or one row with a null song if none match. Plays
    missing a timestamp, user or user agent are quarantined.
    """
    return _load_table(Dataset(spark, data_dir), star.INSERT_SONGPLAYS)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five star tables and report their row, distinct key and quarantined event counts.

    The dimensions are committed one by one before the fact table. Counts are computed from the
    stored tables, so they reflect what readers will see.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    load.append(warehouse, load.star_steps(data.events, data.songs))

    def count_rows_and_keys(table: Table) -> DataFrame:
        return warehouse.read(table).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_keys"),
        )

    table_counts = union_by_name(
        prepend_literal_columns(
            count_rows_and_keys(table), step=step, table_name=table.name
        )
        for step, table in enumerate(STAR_TABLES, start=1)
    )
    quarantine_counts = (
        warehouse.read(QUARANTINED_EVENTS)
        .groupBy(F.col("target_table").alias("table_name"))
        .agg(F.count("*").alias("quarantined"))
    )
    report = table_counts.join(quarantine_counts, "table_name", "left").fillna(
        {"quarantined": 0}
    )
    return report.select(*table_counts.columns, "quarantined")


def strict_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star tables with required columns enforced, and report where the load stopped.

    Use this when a partially loaded table is unacceptable. The first step with an invalid event
    fails and commits nothing, earlier tables are kept, and later steps do not run.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with suppress(LoadRejectedError):
        load.append(warehouse, load.star_steps(data.events, data.songs, strict=True))
    snapshot = warehouse.snapshot()
    num_committed = len(load.committed_steps(snapshot))

    def summarize_step(step: int, insert: star.StarInsert) -> DataFrame:
        status = (
            "loaded"
            if step <= num_committed
            else "failed" if step == num_committed + 1 else "not_run"
        )
        invalid_count = insert.unfit_events(data.events).agg(F.count("*")).scalar()
        counts = load.row_count(snapshot, insert.table).select(
            invalid_count.alias("offending_rows"), "*"
        )
        return prepend_literal_columns(
            counts, step=step, table_name=insert.table.name, status=status
        )

    return union_by_name(
        summarize_step(step, insert)
        for step, insert in enumerate(star.INSERTS, start=1)
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse that contains staged rows, and describe the seven empty tables.

    The description has one row per column, with its type and whether it is required. The input data
    is not modified.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as txn:
        txn.append(STAGING_EVENTS, data.events)
        txn.append(STAGING_SONGS, data.songs)
    load.reset(warehouse)
    return load.describe_tables(warehouse.snapshot())


def append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice without a reset, and report every table's row count after each run.

    This shows why a rerun needs a reset: the second run reads duplicated rows from both staging
    tables, so every title match appears four times.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    counts = []
    for run_no in (1, 2):
        load.append(warehouse, load.typed_steps(data.events, data.songs))
        snapshot = warehouse.snapshot()
        counts += [
            prepend_literal_columns(
                load.row_count(snapshot, table), run_no=run_no, table_name=table.name
            )
            for table in CORE_TABLES
        ]
    return union_by_name(counts)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the artist step, resume, and report row counts before and after.

    The interrupted step must leave no visible rows, and the second run must write only the tables
    that the first did not commit.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    steps = load.json_steps(spark, data.json_sources)
    stop_index = CORE_TABLES.index(DIM_ARTIST)
    load.append(warehouse, steps[:stop_index])
    # The step writes its files, but its transaction is never committed.
    steps[stop_index].write(Transaction(warehouse.snapshot()))

    reopened = Warehouse(spark, warehouse.root)
    stop_snapshot = reopened.snapshot()
    load.resume(reopened, steps)
    final_snapshot = reopened.snapshot()

    def summarize_table(table: Table) -> DataFrame:
        return load.row_count(stop_snapshot, table, "rows_at_stop").select(
            "*",
            load.row_count(final_snapshot, table).scalar().alias("rows_at_end"),
            F.lit(load.committed_steps(final_snapshot)[table.name]).alias(
                "written_by_run"
            ),
        )

    return union_by_name(
        prepend_literal_columns(
            summarize_table(table), step=step, table_name=table.name
        )
        for step, table in enumerate(CORE_TABLES, start=1)
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every JSON line rejected during staging, with the reason.

    A rejected line is malformed, has a bad_value in a numeric column, or is a song with a
    missing_required value. Its raw text and first invalid column are kept so it can be repaired.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    keys = read_log_keys(spark, data.json_sources.mapping)
    rejected_lines = staging.get_rejected_lines(
        staging.parse_logs(data.read("log_lines"), keys),
        staging.parse_songs(data.read("song_lines")),
    )
    with warehouse.transaction() as txn:
        txn.append(LOAD_ERRORS, rejected_lines)
    return warehouse.read(LOAD_ERRORS)


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each log file atomically, and report the status of every file.

    An invalid line rejects only its own file, in full, so a corrected file can be redelivered
    without duplicating its valid lines.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    keys = read_log_keys(spark, data.json_sources.mapping)
    with warehouse.transaction() as txn:
        file_statuses = staging.stage_valid_files(txn, data.read("log_lines"), keys)
    staged_events = warehouse.read(STAGING_EVENTS, tracking=True)
    loaded_counts = staged_events.groupBy("file_path").agg(
        F.count("*").alias("rows_loaded")
    )
    return file_statuses.join(loaded_counts, "file_path", "left").fillna(
        {"rows_loaded": 0}
    )


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily batches that pass the audit, withhold the others, and report on each.

    A batch passes if every event has a timestamp and every play has a user and user agent. Withheld
    batches are kept for repair and do not block later ones.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as txn:
        publish.publish_batches(txn, data.new_events, data.songs)
    return publish.publication_report(warehouse.snapshot())
