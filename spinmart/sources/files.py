"""Small-file I/O through the Hadoop FileSystem API, supporting any location Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Locations allocated by this process. These are the only ones it may delete.
_made: set[str] = set()


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves to the same location in any session."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def expand_glob(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Map each path that matches a glob pattern to whether it is a folder."""
    file_system, path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return {status.getPath().toString(): status.isDirectory() for status in statuses}


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _get_fs_and_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def parquet_row_count(spark: SparkSession, file: str) -> int:
    """Read the row count from a Parquet file's footer."""
    input_file = _jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(_get_fs_and_path(spark, file)[1], spark._jsc.hadoopConfiguration())
    reader = _jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def new_location(parent: str, label: str) -> str:
    """Allocate a unique location under `parent` that `remove_owned_folder` may later delete."""
    location = f"{parent}/{label}-{uuid.uuid4().hex}"
    _made.add(location)
    return location


def remove_owned_folder(spark: SparkSession, location: str) -> int:
    """Delete a folder allocated by this process, or a partition of it, and return the bytes freed.

    Other locations are skipped: a path alone cannot prove who wrote it or that the write finished.
    """
    parent, _, name = location.rpartition("/")
    if location not in _made and not (parent in _made and "=" in name):
        return 0
    size = size_in_bytes(spark, location)
    file_system, path = _get_fs_and_path(spark, location)
    file_system.delete(path, True)
    if not exists(spark, location):
        _made.discard(location)
    return size - size_in_bytes(spark, location)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> bool:
    """Create a file atomically by renaming a temporary file. Return False if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return not file_system.exists(path) and file_system.rename(temp_path, path)
