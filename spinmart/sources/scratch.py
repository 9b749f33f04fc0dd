"""Intermediate results persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spinmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPRESSION = "zstd"

_tracked_folders: ContextVar[tuple[list[str], ...]] = ContextVar(
    "intermediate_folders", default=()
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-process session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="spinmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Allocate a unique location in this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return files.new_location(f"{shared_folder(spark)}/spinmart-{app_id}", label)


@contextmanager
def noting_intermediates(folders: list[str]) -> Iterator[None]:
    """Append each folder that `materialize` writes in this block to `folders`. Blocks may nest."""
    token = _tracked_folders.set((*_tracked_folders.get(), folders))
    try:
        yield
    finally:
        _tracked_folders.reset(token)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` wrote in this block."""
    folders: list[str] = []
    try:
        with noting_intermediates(folders):
            yield
    finally:
        for folder in folders:
            files.remove_owned_folder(spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back.

    This truncates the lineage like a checkpoint. It also gives downstream plans column pruning and
    accurate size statistics, which Spark uses to decide whether to broadcast the result.
    """
    folder = new_folder(rows.sparkSession, label)
    for folders in _tracked_folders.get():
        folders.append(folder)
    rows.write.parquet(folder, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
