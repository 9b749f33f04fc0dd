"""End-to-end load tests: rebuild, reset, append, resume, validated publishing and compaction."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from spinmart.errors import LoadRejectedError
from spinmart.plans import compaction, load, publish, queries, star
from spinmart.sources.dataset import Dataset
from spinmart.tables import (
    DIM_TIME,
    FACT_SONGPLAY,
    STAGING_SONGS,
)
from tests.support import make_event, create_input_df, collect_multiset, settings, song


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_invalid_source_path_or_rejected_swap_preserves_existing_tables(
    warehouse, data
):
    with warehouse.transaction() as txn:
        txn.append(STAGING_SONGS, data.songs)
    with pytest.raises(AnalysisException):
        load.rebuild(
            warehouse, replace(data.json_sources, songs=f"{data.folder}/nowhere")
        )
    with pytest.raises(LoadRejectedError):
        load.rebuild(warehouse, data.json_sources, load.Rules(strict=True), swap=True)
    assert warehouse.read(STAGING_SONGS).count() == data.songs.count()


def test_reset_creates_seven_empty_tables_with_declared_schemas(spark, data):
    schema_rows = queries.reset_warehouse(spark, data.folder).collect()
    assert len(schema_rows) == 59
    assert {row.row_count for row in schema_rows} == {0}
    assert Counter(row.table_name for row in schema_rows if row.required) == {
        "staging_songs": 4,
        "dim_user": 1,
        "dim_song": 3,
        "dim_artist": 2,
        "dim_time": 7,
        "fact_songplay": 4,
    }
    assert ("fact_songplay", 2, "start_time", "timestamp_ntz", True, 0) in map(
        tuple, schema_rows
    )


def test_withheld_batch_is_published_once_after_repair(spark, warehouse):
    monday = date(2021, 1, 25)
    tuesday = date(2021, 1, 26)
    songs = create_input_df(spark, "staging_songs", [song()])

    def publish_and_report(monday_user_id):
        rows = [
            make_event(batch_date=monday, userid=monday_user_id),
            make_event(batch_date=monday),
        ]
        batches = create_input_df(
            spark, "new_events", [*rows, make_event(batch_date=tuesday)]
        )
        with warehouse.transaction() as txn:
            publish.publish_batches(txn, batches, songs)
        report = publish.publication_report(warehouse.snapshot())
        return sorted(
            collect_multiset(report, "batch_date", "published", "fact_rows").elements()
        )

    assert publish_and_report(None) == [(monday, False, 0), (tuesday, True, 1)]
    assert warehouse.read(publish.WITHHELD_EVENTS).count() == 2
    assert (
        publish_and_report(7)
        == publish_and_report(7)
        == [(monday, True, 2), (tuesday, True, 1)]
    )
    assert warehouse.read(publish.WITHHELD_EVENTS).isEmpty()


def test_compaction_preserves_rows_and_ids_and_reduces_files_per_key(
    spark, warehouse, data
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(3):
            with warehouse.transaction() as txn:
                for insert in (star.INSERT_TIMES, star.INSERT_SONGPLAYS):
                    txn.append(insert.table, insert.fit_rows(data.events, data.songs))
        before = collect_multiset(warehouse.read(FACT_SONGPLAY, tracking=True))
        report = compaction.compact(warehouse, [DIM_TIME, FACT_SONGPLAY]).collect()

    layouts = {(row.table_name, row.state): row for row in report}
    assert layouts["dim_time", "before"].most_files_per_key == 3
    assert layouts["dim_time", "after"].most_files_per_key == 1
    assert (
        layouts["fact_songplay", "after"].files
        < layouts["fact_songplay", "before"].files / 2
    )
    assert collect_multiset(warehouse.read(FACT_SONGPLAY, tracking=True)) == before

    compacted_folders = warehouse.snapshot().folders(FACT_SONGPLAY)
    compaction.compact(warehouse, [FACT_SONGPLAY])
    assert warehouse.snapshot().folders(FACT_SONGPLAY) == compacted_folders
