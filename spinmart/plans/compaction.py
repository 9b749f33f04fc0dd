"""Compact tables to restore their sort order after many appends.

Each append is sorted independently, so over time every key is spread across many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinmart.operators.frames import prepend_literal_columns, union_by_name
from spinmart.sources.warehouse import Snapshot, Warehouse
from spinmart.tables import STAR_TABLES, Table


def compact(warehouse: Warehouse, tables: Sequence[Table] = STAR_TABLES) -> DataFrame:
    """Rewrite each table in global sort order, and report its file layout before and after.

    Rows, ids and tracking columns are preserved. A table produced by a single write is already
    sorted and is skipped. File size follows Spark's adaptive shuffle partition size
    (`spark.sql.adaptive.advisoryPartitionSizeInBytes`).
    """
    before = warehouse.snapshot()
    for table in tables:
        if before.write_count(table) > 1:
            with warehouse.transaction() as txn:
                txn.overwrite(table, txn.read(table, tracking=True))
    snapshots = {"before": before, "after": warehouse.snapshot()}
    return union_by_name(
        prepend_literal_columns(
            summarize_layout(snapshot, table), table_name=table.name, state=state
        )
        for table in tables
        for state, snapshot in snapshots.items()
    )


def summarize_layout(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return one row with the table's row count, file count and maximum files scanned per key."""
    sort_key = table.sort_key[0]
    file_stats = (
        snapshot.read(table)
        .select(sort_key, F.input_file_name().alias("file"))
        .groupBy("file")
        .agg(
            F.min(sort_key).alias("lowest"),
            F.max(sort_key).alias("highest"),
            F.count("*").alias("rows"),
        )
    )
    # Count overlapping key ranges with two rows per file: +1 at its min key, -1 after its max key.
    boundaries = file_stats.selectExpr(
        "stack(2, lowest, 1, rows, highest, -1, 0L) AS (key, step, rows)"
    )
    cumulative_window = Window.orderBy("key", F.desc("step"))
    return boundaries.withColumn(
        "open_files", F.sum("step").over(cumulative_window)
    ).agg(
        F.lit(sort_key).alias("sort_key"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_if(F.col("step") == 1).alias("files"),
        F.coalesce(F.max("open_files"), F.lit(0)).alias("most_files_per_key"),
    )
