"""Readers for a load's raw input: JSON lines and the mapping from log keys to columns."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinmart.sources import files
from spinmart.tables import BIGINT, EVENT_COLUMNS, TEXT, TIMESTAMP, required

LINES = StructType(
    [
        required("line_id", BIGINT),
        required("file_path", TEXT),
        required("delivered_at", TIMESTAMP),
        required("raw_line", TEXT),
    ]
)
REPAIRS = StructType(
    [
        required("repair_id", BIGINT),
        required("line_id", BIGINT),
        required("submitted_at", TIMESTAMP),
        required("raw_line", TEXT),
    ]
)
PATHS = StructType([required("column_no", BIGINT), required("json_path", TEXT)])

# By default, a file stream skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# Without recursiveFileLookup, Spark silently reads no rows from nested folders.
_RECURSIVE_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# Checksums, temporary files and marker files that tools and jobs write alongside their output.
_NON_DATA_FILE_PATTERN = re.compile(
    r".*\.(crc|tmp|_COPYING_)|\.(DS_Store|(spark|hive)-staging.*)"
    r"|_(SUCCESS|temporary|(spark_|common_)?metadata|(started|committed)_.*)"
)
_BRACKET_PATH = re.compile(r"\$\['(.*)'\]", re.DOTALL)
_DOT_PATH = re.compile(r"\$\.(\w+)")


@dataclass(frozen=True)
class JsonSources:
    """The three input locations of a load. Credentials are configured in the Spark deployment."""

    logs: str
    mapping: str
    songs: str


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines recursively from all files in a folder, or from a `.parquet` table of lines.

    Spark skips hidden paths (names starting with an underscore or a dot). Hidden folders are loaded
    explicitly. Hidden files cannot be, so each yields one null `raw_line`, which the load rejects.
    """
    if _is_table(location):
        return spark.read.schema(LINES).parquet(location)
    hidden = _list_hidden_entries(spark, location)
    hidden_folders = [
        files.escape_glob(path) for path, is_folder in hidden.items() if is_folder
    ]
    reader = (
        spark.read.schema("value string")
        .options(**_RECURSIVE_TEXT_OPTIONS)
        .format("text")
    )
    lines = _with_file_metadata(reader.load([location, *hidden_folders]))
    if hidden_files := [path for path, is_folder in hidden.items() if not is_folder]:
        placeholders = spark.range(1).select(
            F.explode(F.lit(hidden_files)).alias("file_path")
        )
        lines = lines.unionByName(placeholders, allowMissingColumns=True)
    return number_lines(lines)


def _list_hidden_entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map each hidden data path under `folder` to whether it is a folder."""
    hidden = {}
    parent_glob = folder.rstrip("/")
    depth = 1
    while files.has_glob_match(spark, f"{parent_glob}/*"):
        for path, is_folder in files.expand_glob(spark, f"{parent_glob}/[_.]*").items():
            segments = path.split("/")[-depth:]
            is_partition = segments[-1].startswith("_") and "=" in segments[-1]
            if not is_partition and not any(
                map(_NON_DATA_FILE_PATTERN.fullmatch, segments)
            ):
                hidden[path] = is_folder
        parent_glob, depth = f"{parent_glob}/*", depth + 1
    return hidden


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files landing in a folder. Line ids are assigned later, per micro-batch."""
    options = _RECURSIVE_TEXT_OPTIONS | NO_FILE_AGE_LIMIT_OPTIONS | options
    reader = spark.readStream.schema("value string").options(**options)
    return _with_file_metadata(reader.format("text").load(folder))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a `line_id` column, if missing, that increases monotonically within each file split.

    Each split's ids start at a 62-bit hash of its file path, delivery time and offset, so lines
    from different deliveries get different ids regardless of which load ingests them.
    """
    if "line_id" in lines.columns:
        return lines
    base_id = F.shiftrightunsigned(
        F.xxhash64("file_path", "delivered_at", "split_start"), 2
    )
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return lines.select((base_id + position).alias("line_id"), *LINES.names[1:])


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.timestamp_add("MICROSECOND", mtime_micros, epoch).alias("delivered_at"),
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def read_paths(spark: SparkSession, location: str) -> DataFrame:
    """Read the log mapping as (column_no, json_path) rows, with paths in `$['key']` notation.

    `location` is a `.parquet` table of such rows, or a JSON file `{"jsonpaths": [...]}` that
    lists one path per event column, as `$['key']` or `$.key`.
    """
    if _is_table(location):
        return spark.read.schema(PATHS).parquet(location)
    paths = json.loads(files.read_text(spark, location))["jsonpaths"]
    matches = [
        _BRACKET_PATH.fullmatch(path) or _DOT_PATH.fullmatch(path) for path in paths
    ]
    if len(paths) != len(EVENT_COLUMNS) or not all(
        m and "']['" not in m[1] for m in matches
    ):
        raise ValueError(
            f"{location} must list {len(EVENT_COLUMNS)} paths to top-level keys"
        )
    normalized_paths = F.array(*(F.lit(f"$['{match[1]}']") for match in matches))
    return (
        spark.range(1)
        .select(F.posexplode(normalized_paths).alias("position", "json_path"))
        .select((F.col("position") + 1).cast("bigint").alias("column_no"), "json_path")
    )


def read_log_keys(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each event column to its JSON key, omitting columns without a valid path."""
    paths = read_paths(spark, location).filter(
        F.col("column_no").between(1, len(EVENT_COLUMNS))
    )
    return {
        EVENT_COLUMNS[column_no - 1]: match[1]
        for column_no, json_path in paths.collect()
        if (match := _BRACKET_PATH.fullmatch(json_path))
    }
