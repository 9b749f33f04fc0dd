"""Tests that large writes limit shuffle and storage costs without changing their results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinmart.functions.clock import DAY_MS
from spinmart.incremental import ledger
from spinmart.lifecycle import removal
from spinmart.operators.shorthand import DictionaryEncoder
from spinmart.plans import star
from spinmart.sources.warehouse import Transaction
from spinmart.tables import FACT_SONGPLAY
from tests.support import (
    NO_BROADCAST_CONF,
    MONDAY_MS,
    make_event,
    create_input_df,
    get_physical_plan,
    collect_multiset,
    settings,
    song,
    read_stored_files,
    table,
)

# Synthetic user agents and locations: a few frequent values, and some that occur only once.
PLAYS = [
    make_event(
        userid=n % 50,
        ts=MONDAY_MS - 1000 * n,
        song="Tune" if n % 4 else "Unknown",
        useragent=(
            f"A player with a rather long name, version {n % 3}" if n % 20 else str(n)
        ),
        location=[None, "", "=", "Town"][n % 7 % 4],
    )
    for n in range(2_000)
]


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to the writer for each table."""
    last_df_by_table = {}
    original_write = Transaction._write

    def capture_write(txn, table_name, df):
        last_df_by_table[table_name] = df
        return original_write(txn, table_name, df)

    monkeypatch.setattr(Transaction, "_write", capture_write)
    return last_df_by_table


def test_ledger_initialization_uses_one_shuffle_and_zstd_compression(
    spark, warehouse, written
):
    events = [
        make_event(ts=MONDAY_MS + n % 3 * DAY_MS, userid=n) for n in range(30)
    ] + [make_event(ts=None)]
    with warehouse.transaction() as txn:
        ledger.initialize_ledger(
            txn, create_input_df(spark, "staging_events", events * 2)
        )

    assert get_physical_plan(written["event_ledger"]).count("Exchange") == 1
    assert warehouse.read(ledger.EVENT_LEDGER).count() == len(events)
    assert len(warehouse.snapshot().partitions(ledger.EVENT_LEDGER)) == 4
    footers = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_dictionary_encoding_round_trips_known_and_unknown_values(spark):
    # The invalid UTF-8 is synthetic test data.
    raw_values = [
        b"common",
        b"=",
        b"0",
        b"1",
        b"=common",
        b"",
        None,
        b"\xff\xe2",
        b"long" * 100,
    ]
    df = table(spark, "raw binary", [(value,) for value in raw_values])
    df = df.withColumn("text", F.col("raw").cast("string"))
    encoder = DictionaryEncoder(df.filter(F.col("text").isin("common", "=")), ["text"])
    decoded_df = encoder.restore(encoder.shorten(df))
    actual_df = decoded_df.select("raw", F.col("text").cast("binary"))
    assert collect_multiset(actual_df) == {(value, value): 1 for value in raw_values}


def test_fact_build_dictionary_encodes_frequent_strings_before_shuffle(
    spark, warehouse, monkeypatch
):
    events_df = create_input_df(spark, "staging_events", PLAYS)
    songs_df = create_input_df(spark, "staging_songs", [song()])
    columns = FACT_SONGPLAY.names[1:]
    expected = collect_multiset(star.songplays(events_df, songs_df), *columns)
    join_inputs = []
    original_match_titles = star.match_titles

    def capture_join_input(plays_df, *args):
        join_inputs.append(plays_df)
        return original_match_titles(plays_df, *args)

    monkeypatch.setattr(star, "match_titles", capture_join_input)
    with settings(spark, NO_BROADCAST_CONF), warehouse.transaction() as txn:
        star.INSERT_SONGPLAYS.write(txn, events_df, songs_df)

    assert join_inputs[0].agg(F.max(F.length("user_agent"))).first()[0] <= 5
    assert collect_multiset(warehouse.read(FACT_SONGPLAY), *columns) == expected
    assert_files_sorted(warehouse)


def assert_files_sorted(warehouse) -> None:
    for file in read_stored_files(warehouse.read(FACT_SONGPLAY)):
        keys = list(zip(*(file[name].to_pylist() for name in FACT_SONGPLAY.sort_key)))
        assert keys == sorted(keys)


def test_removing_a_few_users_does_not_shuffle_remaining_rows(
    spark, warehouse, written
):
    events_df = create_input_df(spark, "staging_events", PLAYS)
    songs_df = create_input_df(spark, "staging_songs", [song()])
    with warehouse.transaction() as txn:
        star.INSERT_SONGPLAYS.write(txn, events_df, songs_df)
    expected = collect_multiset(warehouse.read(FACT_SONGPLAY).filter("user_id >= 3"))
    with warehouse.transaction() as txn:
        removal.remove_rows(txn, FACT_SONGPLAY, spark.range(3).toDF("user_id"))

    assert " Exchange " not in get_physical_plan(written["fact_songplay"])
    assert collect_multiset(warehouse.read(FACT_SONGPLAY)) == expected
    assert_files_sorted(warehouse)
