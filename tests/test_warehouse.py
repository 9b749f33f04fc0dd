"""Tests that warehouse writes are atomic and follow each table's declared schema and layout."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spinmart.errors import CommitConflictError, LoadRejectedError
from spinmart.quality.queries import check_primary_keys
from spinmart.sources import scratch
from spinmart.sources.warehouse import Transaction, Warehouse
from spinmart.tables import BIGINT, Table, optional, required
from tests.support import collect_multiset, settings, read_stored_files

NUMBERS_TABLE = Table(
    "numbers", (required("n", BIGINT),), tracking=(optional("note", BIGINT),)
)
OTHER_TABLE = replace(NUMBERS_TABLE, name="others")
PARTITIONED_TABLE = replace(NUMBERS_TABLE, partition="if(n % 2 = 0, 'even', 'odd')")
IDENTITY_TABLE = replace(
    PARTITIONED_TABLE,
    columns=(required("id", BIGINT), *NUMBERS_TABLE.columns),
    identity="id",
    sort_key=("n",),
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def numbers(spark):
    return lambda *bounds: spark.range(*bounds).toDF("n")


def values(rows) -> list[int]:
    return sorted(row.n for row in rows.collect())


def test_transactions_provide_snapshot_isolation(warehouse, numbers):
    with warehouse.transaction() as txn:
        txn.append(NUMBERS_TABLE, numbers(2))
    snapshot_df = warehouse.read(NUMBERS_TABLE)
    with warehouse.transaction() as txn:
        txn.overwrite(
            NUMBERS_TABLE, txn.read(NUMBERS_TABLE).withColumn("n", F.col("n") + 10)
        )
        assert values(txn.read(NUMBERS_TABLE)) == [10, 11]
        assert values(warehouse.read(NUMBERS_TABLE)) == [0, 1]
    assert values(Warehouse(warehouse.spark, warehouse.root).read(NUMBERS_TABLE)) == [
        10,
        11,
    ]
    assert values(snapshot_df) == [0, 1]


def test_failed_transaction_commits_neither_rows_nor_progress(warehouse, numbers):
    with pytest.raises(ConnectionError), warehouse.transaction() as txn:
        txn.append(NUMBERS_TABLE, numbers(2))
        txn.note_progress("job", 1)
        raise ConnectionError
    assert warehouse.snapshot().progress("job") is None
    assert len(warehouse.retired_folders()) == 1
    with pytest.raises(LookupError, match="no table numbers"):
        warehouse.read(NUMBERS_TABLE)


def test_warehouse_opens_with_only_latest_commit_file(spark, warehouse, numbers):
    for n in range(3):
        with warehouse.transaction() as txn:
            txn.append(NUMBERS_TABLE, numbers(n, n + 1))
    for old_commit_file in sorted(Path(warehouse.root, "commits").glob("*.json"))[:-1]:
        old_commit_file.unlink()
    assert values(Warehouse(spark, warehouse.root).read(NUMBERS_TABLE)) == [0, 1, 2]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse, numbers):
    def append_concurrently(outer_table: Table, inner_table: Table) -> None:
        with warehouse.transaction() as outer_txn:
            outer_txn.append(outer_table, numbers(1))
            with Warehouse(spark, warehouse.root).transaction() as inner_txn:
                inner_txn.append(inner_table, numbers(5, 6))

    append_concurrently(NUMBERS_TABLE, OTHER_TABLE)
    with pytest.raises(CommitConflictError, match="numbers"):
        append_concurrently(NUMBERS_TABLE, NUMBERS_TABLE)
    assert (
        values(warehouse.read(NUMBERS_TABLE)),
        values(warehouse.read(OTHER_TABLE)),
    ) == ([0, 5], [5])


def test_create_keeps_existing_table_and_drop_ignores_missing_table(warehouse, numbers):
    with warehouse.transaction() as txn:
        txn.append(NUMBERS_TABLE, numbers(1))
        txn.create(NUMBERS_TABLE, OTHER_TABLE)
        txn.drop("absent")
    assert (
        values(warehouse.read(NUMBERS_TABLE)),
        values(warehouse.read(OTHER_TABLE)),
    ) == ([0], [])


def test_append_enforces_declared_schema(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(NUMBERS_TABLE, spark.sql("SELECT 'x' AS extra, 2 AS note, 1 AS n"))
        with pytest.raises(ValueError, match="lack the columns"):
            txn.append(NUMBERS_TABLE, spark.range(1))
    assert warehouse.read(NUMBERS_TABLE).dtypes == [("n", "bigint")]
    assert collect_multiset(warehouse.read(NUMBERS_TABLE, tracking=True)) == Counter(
        {(1, 2): 1}
    )


def test_partition_overwrite_replaces_only_target_partition(warehouse, numbers):
    with warehouse.transaction() as txn:
        txn.append(PARTITIONED_TABLE, numbers(4))
        txn.overwrite(PARTITIONED_TABLE, numbers(9, 10), partitions=["odd"])
    assert values(warehouse.read(PARTITIONED_TABLE)) == [0, 2, 9]
    assert values(
        warehouse.snapshot().read(PARTITIONED_TABLE, partitions=["even"])
    ) == [0, 2]
    (unreferenced_dir,) = warehouse.retired_folders()
    assert unreferenced_dir.endswith("=odd")


def test_files_are_sorted_by_key_and_hot_key_spans_multiple_files(
    spark, warehouse, numbers
):
    skewed_key = F.when(F.col("n") % 3 == 0, 500).otherwise(
        F.pmod(F.hash("n"), F.lit(1000))
    )
    skewed_df = numbers(30_000).select(skewed_key.alias("n"), F.col("n").alias("note"))
    with settings(spark, NO_COALESCE_CONF), warehouse.transaction() as txn:
        txn.append(IDENTITY_TABLE, skewed_df)
    for partition in ("even", "odd"):
        files = read_stored_files(
            warehouse.snapshot().read(IDENTITY_TABLE, partitions=[partition])
        )
        keys = [key for file in files for key in file["n"].to_pylist()]
        assert keys == sorted(keys)
        assert max(file.num_rows for file in files) < 30_000 / 5


def test_ids_stay_unique_across_appends_and_are_never_reused(spark, warehouse, numbers):
    assigned_ids = set()
    for write_mode in ("append", "append", "overwrite"):
        with settings(spark, NO_COALESCE_CONF), Warehouse(
            spark, warehouse.root
        ).transaction() as txn:
            getattr(txn, write_mode)(IDENTITY_TABLE, numbers(100))
        assigned_ids |= {row.id for row in warehouse.read(IDENTITY_TABLE).collect()}
    assert len(assigned_ids) == 300
    assert min(assigned_ids) == 0


def test_primary_key_check_detects_duplicate_ids(spark, awkward_dir, monkeypatch):
    original_append = Transaction.append

    def append_and_reset_next_id(txn: Transaction, table: Table, rows) -> None:
        original_append(txn, table, rows)
        del txn.state["tables"][table.name]["next_id"]

    monkeypatch.setattr(Transaction, "append", append_and_reset_next_id)
    key_stats = (
        check_primary_keys(spark, awkward_dir)
        .filter("key_column = 'songplay_id'")
        .first()
    )
    assert key_stats.repeated_keys > 0 and key_stats.most_copies == 2


@pytest.mark.parametrize(
    "table", [NUMBERS_TABLE, IDENTITY_TABLE], ids=["plain", "sorted"]
)
def test_append_rejects_null_in_required_column(warehouse, numbers, table):
    with pytest.raises(
        LoadRejectedError, match=r"numbers\.n$"
    ), warehouse.transaction() as txn:
        txn.append(table, numbers(9).selectExpr("nullif(n, 5) AS n"))
    assert not warehouse.snapshot().exists(table)


def test_materialize_writes_to_configured_checkpoint_dir(spark, numbers):
    materialized_df = scratch.materialize(numbers(3), "test")
    assert values(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
