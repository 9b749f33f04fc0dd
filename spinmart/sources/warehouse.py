"""Transactional Parquet tables under one root directory, backed by a commit log.

Every write goes to a new folder. Readers only see the folders listed in the latest file in
`commits/`, so partial writes are never visible, and several tables can be committed atomically
along with a job's progress. Files are immutable, so a DataFrame keeps reading the snapshot it
was created from until `reclaim` deletes the files that are no longer referenced.
"""

from __future__ import annotations

import copy
import json
import re
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spinmart.errors import CommitConflictError, LoadRejectedError, TableNotFoundError
from spinmart.operators.frames import union_by_name
from spinmart.operators.shorthand import DictionaryEncoder
from spinmart.operators.skew import Sample, balanced_sort, sort_by_sampled_ranges
from spinmart.sources import catalog, files, scratch
from spinmart.tables import Table

_PART = "part"
_CATALOG = "catalog"
_MAX_REVISIONS = 8
_NOT_NULL_ERROR = "a null in the required column"
# Only Spark's V2 Parquet data source can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def partition_of(folder: str) -> str:
    return folder.partition(f"/{_PART}=")[2]


def _conform_to_schema(
    rows: DataFrame, fields: Collection[StructField], *extra_cols: str
) -> DataFrame:
    """Select and cast the given fields, filling any missing from `rows` with nulls."""
    existing_cols = set(rows.columns)
    casts = (
        f"CAST({f.name if f.name in existing_cols else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in fields
    )
    return rows.selectExpr(*casts, *extra_cols)


def _enforce_not_null(table: Table, rows: DataFrame) -> DataFrame:
    """Fail the write on a null in a required column, without a separate validation pass."""
    required_cols = (name for name in table.required_names if name != table.identity)
    return rows.withColumns(
        {
            name: F.expr(
                f"coalesce({name}, raise_error('{_NOT_NULL_ERROR} {table.name}.{name}'))"
            )
            for name in required_cols
        }
    )


def _repartition_and_sort(
    table: Table, rows: DataFrame, key_sample: Sample | None, placed: bool
) -> DataFrame:
    """Shuffle rows into the table's layout: few files per partition, in sort-key order."""
    partition_cols = [_PART] if table.partition else []
    if partition_cols:
        rows = rows.withColumn(_PART, F.expr(table.partition))
    sort_cols = [*partition_cols, *table.sort_key]
    if placed and sort_cols:
        return rows.sortWithinPartitions(sort_cols)
    if not table.sort_key:
        return rows.hint("rebalance", _PART) if partition_cols else rows
    if key_sample:
        return sort_by_sampled_ranges(
            rows, table.sort_key, key_sample, within=partition_cols
        )
    return balanced_sort(rows, sort_cols) if table.hot_keys else rows.orderBy(sort_cols)


def affected_partitions(table: Table, rows: DataFrame) -> set[str]:
    """Return the distinct partition values, such as dates, that `rows` would be written to."""
    partitions_df = rows.select(F.expr(table.partition).cast("string")).distinct()
    return {value for (value,) in partitions_df.collect()}


class Snapshot:
    """A point-in-time view of a warehouse's tables and job progress.

    `state` is the content of a commit file: "tables" holds each table's schema, folders, revisions
    and next identity value, and "progress" holds each job's progress marker.
    """

    def __init__(
        self, spark: SparkSession, root: str, state: dict[str, dict[str, Any]]
    ):
        self.spark = spark
        self.root = root
        self.state = state

    @property
    def table_names(self) -> list[str]:
        return list(self.state["tables"])

    def exists(self, table: Table) -> bool:
        return table.name in self.state["tables"]

    def definition(self, name: str) -> Table:
        """Return a table definition with the schema that the table was created with."""
        return Table(name, tuple(StructType.fromJson(self._entry(name)["schema"])))

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        all_folders = self._entry(table.name)["folders"]
        return [
            f
            for f in all_folders
            if partitions is None or partition_of(f) in partitions
        ]

    def files_in(self, folder: str) -> list[str]:
        """List the files in a table's folder. Each path can be read in place of a folder."""
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in names]

    def partitions(self, table: Table) -> set[str]:
        return {partition_of(folder) for folder in self.folders(table)}

    def write_count(self, table: Table) -> int:
        """Return the number of separate writes that make up the table's current data."""
        return len(
            {folder.partition(f"/{_PART}=")[0] for folder in self.folders(table)}
        )

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress marker that `job` recorded with its last commit."""
        return self.state["progress"].get(job, default)

    def read(
        self,
        table: Table,
        *,
        tracking: bool = False,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions, optionally including the tracking columns."""
        folders = self.folders(table, partitions)
        revisions = self.revisions(table)
        fields = (*table.columns, *(table.tracking if tracking else ()))
        base_df = self._scan(
            [folder for folder in folders if folder not in revisions], fields
        )
        if not revisions:
            return base_df

        merge_key = self._entry(table.name)["revised_by"]
        revisions_df = union_by_name(
            self._scan([folder], fields).withColumn("revision", F.lit(index))
            for index, folder in enumerate(revisions)
        )
        latest_df = revisions_df.groupBy(merge_key).agg(
            F.max("revision").alias("revision")
        )
        dfs = (
            base_df.join(latest_df, merge_key, "left_anti"),
            revisions_df.join(latest_df, [merge_key, "revision"]),
        )
        return union_by_name(df.select(base_df.columns) for df in dfs)

    def count(self, table: Table) -> DataFrame:
        """Return a single-row DataFrame with the number of rows that `read` returns.

        Unless the table has revisions, the count comes from the Parquet footers.
        """
        pushdown_session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        for name, value in _AGGREGATE_PUSHDOWN_CONF.items():
            pushdown_session.conf.set(name, value)
        count_df = (
            Snapshot(pushdown_session, self.root, self.state)
            .read(table)
            .agg(F.count("*"))
        )
        # A union uses the session of its first DataFrame, so the caller's settings still apply.
        return self.spark.range(0).limit(0).toDF("count").union(count_df)

    def revisions(self, table: Table) -> list[str]:
        """Return the merge-on-read folders whose rows supersede earlier ones, oldest first."""
        return list(self._entry(table.name).get("revisions", ()))

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read all rows in the given folders, including the tracking columns."""
        return self._scan(folders, table.columns + table.tracking)

    def folders_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the table's folders containing `rows`, which must come from `read_located`."""
        source_folders = {
            folder for (folder,) in rows.select("folder").distinct().collect()
        }
        return [folder for folder in self.folders(table) if folder in source_folders]

    def read_located(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read like `read_folders`, adding each row's source folder as a `folder` column."""
        path = F.col("_metadata.file_path") if folders else F.lit("")
        folder = F.regexp_extract(path, ".*/(data/.*)/", 1)
        return self.read_folders(table, folders).withColumn("folder", folder)

    def _scan(
        self, folders: Collection[str], fields: Sequence[StructField]
    ) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return _conform_to_schema(self.spark.range(0).select(), fields).limit(0)
        reader = self.spark.read.schema(StructType(list(fields)))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self.state["tables"]:
            raise TableNotFoundError(f"no table {name} in {self.root}")
        return self.state["tables"][name]


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads include the transaction's own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, copy.deepcopy(base.state))
        self.base = base
        self.written: list[str] = []
        self.intermediates: list[str] = []

    def read_added(self, table: Table) -> DataFrame:
        """Read the rows that this transaction has written to a table."""
        base_folders = (
            set(self.base.folders(table)) if self.base.exists(table) else set()
        )
        return self.read_folders(
            table, [f for f in self.folders(table) if f not in base_folders]
        )

    def hold(self, intermediates: Collection[str]) -> bool:
        """Retain intermediate results until the transaction ends; return False if any is gone."""
        self.intermediates += intermediates
        return all(files.exists(self.spark, folder) for folder in intermediates)

    def create(self, *tables: Table) -> None:
        """Create an empty table for each definition, unless it already exists."""
        for table in tables:
            empty_entry = {"schema": table.schema.jsonValue(), "folders": []}
            self.state["tables"].setdefault(table.name, empty_entry)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self.state["tables"].pop(name, None)

    def note_progress(self, job: str, value: Any) -> None:
        self.state["progress"][job] = value

    def forget_progress(self) -> None:
        progress = self.state["progress"]
        self.state["progress"] = {
            job: progress[job] for job in progress if job == _CATALOG
        }

    def append(
        self,
        table: Table,
        rows: DataFrame,
        key_sample: Sample | None = None,
        *,
        placed: bool = False,
        shorthand: DictionaryEncoder | None = None,
    ) -> None:
        """Append rows in the table's sort order, creating the table if it does not exist.

        Args:
            key_sample: A sample of the sort keys, which avoids an extra sampling pass over `rows`.
            placed: Whether related rows are already co-located, so the shuffle can be skipped.
            shorthand: The dictionary encoder applied to `rows`. Values are decoded after the sort.

        Raises:
            LoadRejectedError: If a required column contains a null.
        """
        missing = set(table.names) - {table.identity, *rows.columns}
        if missing:
            raise ValueError(
                f"rows for {table.name} lack the columns {sorted(missing)}"
            )
        self.create(table)
        entry = self._entry(table.name)

        rows = _enforce_not_null(
            table, _conform_to_schema(rows, table.columns + table.tracking)
        )
        rows = _repartition_and_sort(table, rows, key_sample, placed)
        if shorthand:
            rows = shorthand.restore(rows)
        if table.identity:
            # Assign ids in the write task, after the last shuffle, so a retried task reuses its
            # own id range and cannot collide with another task's.
            generated_id = F.monotonically_increasing_id() + entry.get("next_id", 0)
            rows = rows.withColumn(
                table.identity, F.coalesce(table.identity, generated_id)
            )

        new_folders = self._write(table.name, rows)
        entry["folders"] += new_folders
        if table.identity and new_folders:
            # Each task has a range of 2^33 ids, and its partition id appears in its file names.
            names = (
                n
                for f in new_folders
                for n in files.list_names(self.spark, f"{self.root}/{f}")
            )
            num_tasks = 1 + max(int(name.split("-")[1]) for name in names)
            entry["next_id"] = entry.get("next_id", 0) + (num_tasks << 33)

    def overwrite(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Replace the whole table, or only the named partitions, with `rows`."""
        self.create(table)
        self.replace_folders(table, self.folders(table, partitions), rows)

    def replace_folders(
        self,
        table: Table,
        folders: Collection[str],
        rows: DataFrame,
        *,
        placed: bool = False,
    ) -> None:
        """Replace the data in the given folders with `rows`. See `append` for `placed`."""
        self._unlist(table, folders)
        self.append(table, rows, placed=placed)

    def revise(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows` on the `revised_by` key, writing them as a merge-on-read revision.

        Revisions add a join to reads, so they are compacted once there are more than
        `_MAX_REVISIONS`: into the base table if they make up at least a quarter of the stored
        rows, and into a single revision otherwise.
        """
        self.create(table)
        if not self.folders(table):
            self.append(table, rows)
            return
        self._add_revision(table, rows)
        revisions = self.revisions(table)
        if len(revisions) <= _MAX_REVISIONS:
            return

        current_df = self.read(table, tracking=True)
        revisions_df = self.read_folders(table, revisions)
        if (
            4 * revisions_df.count()
            >= self.read_folders(table, self.folders(table)).count()
        ):
            self.overwrite(table, current_df)
        else:
            self._unlist(table, revisions)
            self._add_revision(
                table, current_df.join(revisions_df, table.revised_by, "left_semi")
            )

    def _add_revision(self, table: Table, rows: DataFrame) -> None:
        entry = self._entry(table.name)
        num_existing = len(self.folders(table))
        self.append(table, rows)
        if new_folders := entry["folders"][num_existing:]:
            entry.update(
                revisions=self.revisions(table) + new_folders,
                revised_by=table.revised_by,
            )

    def _unlist(self, table: Table, folders: Collection[str]) -> None:
        entry = self._entry(table.name)
        to_remove = set(folders)
        for key in entry.keys() & {"folders", "revisions"}:
            entry[key] = [folder for folder in entry[key] if folder not in to_remove]

    def append_split(
        self, rows: DataFrame, target: Column, tables: Collection[Table]
    ) -> None:
        """Append each row to the unsorted table named by `target`, computing `rows` only once."""
        fields = {f.name: f for table in tables for f in table.columns + table.tracking}
        self.create(*tables)
        routed_df = _conform_to_schema(
            rows.withColumn(_PART, target), fields.values(), _PART
        )
        for folder in self._write(next(iter(tables)).name, routed_df):
            self._entry(partition_of(folder))["folders"].append(folder)

    def _write(self, name: str, rows: DataFrame) -> list[str]:
        """Write to a new folder and return it or its partition folders, or [] for empty input."""
        location = files.new_location(f"{self.root}/data", name)
        folder = location.removeprefix(f"{self.root}/")
        self.written.append(location)
        partition_cols = [_PART] if _PART in rows.columns else None
        try:
            rows.write.parquet(
                location, partitionBy=partition_cols, compression=scratch.COMPRESSION
            )
        except (Py4JJavaError, PySparkException) as error:
            if null_violation := re.search(
                rf"RAISED_EXCEPTION] ({_NOT_NULL_ERROR} [\w.]+)", str(error)
            ):
                raise LoadRejectedError(null_violation[1]) from error
            raise

        names = files.list_names(self.spark, location)
        if _PART in rows.columns and names:
            return [f"{folder}/{partition}" for partition in names]
        if any(
            files.parquet_row_count(self.spark, f"{location}/{file}") for file in names
        ):
            return [folder]
        files.remove_owned_folder(self.spark, location)
        return []


class Warehouse:
    """The tables stored under `root`, which may be on any file system that Spark can write to."""

    _committing = threading.RLock()
    _under_way: list[Transaction] = []

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        commits = files.list_names(spark, f"{self.root}/commits")
        # Start one version before the latest commit so that the first snapshot loads it.
        self._version = int(commits[-1].removesuffix(".json")) - 1 if commits else 0
        self._state: dict[str, dict[str, Any]] = {"tables": {}, "progress": {}}
        self._finished_intermediates: list[str] = []

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch.new_folder(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed state."""
        with self._committing:
            while files.exists(
                self.spark, commit_path := self._commit_file(self._version + 1)
            ):
                self._state = json.loads(files.read_text(self.spark, commit_path))
                self._version += 1
            return Snapshot(self.spark, self.root, self._state)

    def read(self, table: Table, *, tracking: bool = False) -> DataFrame:
        return self.snapshot().read(table, tracking=tracking)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an exception."""
        with self._committing:
            txn = Transaction(self.snapshot())
            self._under_way.append(txn)
        try:
            with scratch.noting_intermediates(txn.intermediates):
                yield txn
            if txn.state != txn.base.state:
                self._commit(txn)
        finally:
            with self._committing:
                self._under_way.remove(txn)
                self._finished_intermediates += txn.intermediates

    def _commit(self, txn: Transaction) -> None:
        with self._committing:
            latest = self.snapshot()
            state = _rebase(txn, latest)
            commit_path = self._commit_file(self._version + 1)
            if not files.write_text_atomically(
                self.spark, commit_path, json.dumps(state)
            ):
                raise CommitConflictError(
                    f"{commit_path} was committed by another writer"
                )
            self._state, self._version = state, self._version + 1
            if database := latest.progress(_CATALOG):
                previous_tables = latest.state["tables"]
                catalog.sync_views(
                    self.spark, database, self.root, state["tables"], previous_tables
                )

    def register_in_catalog(self, database: str) -> None:
        """Register the tables as views in a catalog database, kept in sync on every commit."""
        with self._committing, self.transaction() as txn:
            catalog.sync_views(self.spark, database, self.root, txn.state["tables"])
            txn.note_progress(_CATALOG, database)

    def register_views(self) -> None:
        """Register the current tables as temp views, queryable as either dim_user or dimUser."""
        snapshot = self.snapshot()
        for name in snapshot.table_names:
            df = snapshot.read(snapshot.definition(name))
            for view_name in (name, name.replace("_", "")):
                df.createOrReplaceTempView(view_name)

    def retired_folders(self) -> list[str]:
        """List the data folders that no table references: replaced, dropped or never committed.

        In-progress writes are listed too, so only act on the result while no job is running.
        """
        snapshot = self.snapshot()
        referenced = {
            folder
            for entry in snapshot.state["tables"].values()
            for folder in entry["folders"]
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        unreferenced = []
        for name in files.list_names(self.spark, f"{self.root}/data"):
            folders = [f"data/{name}"]
            if folders[0] in referenced_parents:
                partitions = files.list_names(self.spark, f"{self.root}/data/{name}")
                folders = [f"data/{name}/{partition}" for partition in partitions]
            unreferenced += [
                f"{self.root}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return unreferenced

    def reclaim(self) -> int:
        """Vacuum unreferenced data written by this process and return the bytes freed.

        This deletes replaced, dropped and uncommitted data, and the intermediate results of
        finished transactions. Folders in use by an open transaction are kept, as are folders from
        other runs, which `retired_folders` continues to list. DataFrames created from earlier
        snapshots can no longer be read.
        """
        with self._committing:
            write_paths = tuple(
                folder for txn in self._under_way for folder in txn.written
            )
            read_paths = [
                f"{txn.root}/{folder}"
                for txn in self._under_way
                for entry in txn.base.state["tables"].values()
                for folder in entry["folders"]
            ]
            unused = [
                folder
                for folder in self.retired_folders()
                if not folder.startswith(write_paths)
                and not any(f.startswith(folder) for f in read_paths)
            ]
            finished = self._finished_intermediates[:]
            in_use = {folder for txn in self._under_way for folder in txn.intermediates}
            unused += [folder for folder in finished if folder not in in_use]
        bytes_freed = sum(
            files.remove_owned_folder(self.spark, folder) for folder in unused
        )
        del self._finished_intermediates[: len(finished)]
        return bytes_freed

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"


def _rebase(txn: Transaction, latest: Snapshot) -> dict[str, dict[str, Any]]:
    """Rebase a transaction on the latest state, allowing concurrent writes to different tables."""
    merged = {}
    for section, after in txn.state.items():
        before: Mapping[str, Any] = txn.base.state[section]
        current = latest.state[section]
        changed = {
            name for name in {*before, *after} if before.get(name) != after.get(name)
        }
        if conflicts := sorted(
            name for name in changed if current.get(name) != before.get(name)
        ):
            raise CommitConflictError(
                f"another writer changed {', '.join(conflicts)} in {latest.root}"
            )
        merged[section] = {
            name: value for name, value in current.items() if name not in changed
        }
        merged[section] |= {
            name: value for name, value in after.items() if name in changed
        }
    return merged
