"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinmart.sources.dataset import SCHEMAS
from spinmart.sources.json_lines import PATHS, JsonSources
from spinmart.sql_specs import sql_spec
from spinmart.tables import EVENT_COLUMNS

INPUT_SCHEMAS = {**SCHEMAS, "log_paths": PATHS}

_CAMEL_CASE = (
    "firstName",
    "itemInSession",
    "lastName",
    "sessionId",
    "userAgent",
    "userId",
)
LOG_KEYS = {name: name for name in EVENT_COLUMNS} | {
    key.lower(): key for key in _CAMEL_CASE
}

# 2021-01-04 00:00 UTC, a Monday.
MONDAY_MS = 1_609_718_400_000

# Disable automatic broadcast joins so small test tables use the same plans as large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_event(**values) -> dict:
    """Build a valid song play event, with `values` overriding the defaults."""
    defaults = {
        "artist": "Band",
        "length": 200.0,
        "level": "free",
        "page": "NextSong",
        "sessionid": 1,
        "song": "Tune",
        "ts": MONDAY_MS,
        "useragent": "player",
        "userid": 1,
    }
    return defaults | values


def song(**values) -> dict:
    return {
        "artist_id": "A1",
        "artist_name": "Band",
        "song_id": "S1",
        "title": "Tune",
    } | values


def lines(
    raw_lines: Iterable[str], file_path: str = "logs/2021/01/a.json", first_id: int = 1
) -> list:
    metadata = {"file_path": file_path, "delivered_at": datetime(2021, 1, 5)}
    return [
        metadata | {"line_id": n, "raw_line": line}
        for n, line in enumerate(raw_lines, first_id)
    ]


def log_line(row: Mapping) -> str:
    """Serialize an event in the application's JSON log format."""
    return json.dumps({LOG_KEYS[name]: value for name, value in row.items()})


def path_rows(json_keys: Mapping[str, str] = LOG_KEYS) -> list[dict]:
    return [
        {"column_no": EVENT_COLUMNS.index(name) + 1, "json_path": f"$['{key}']"}
        for name, key in json_keys.items()
    ]


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables and the default key mapping to Parquet. Other tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables = {"log_paths": path_rows(), **tables}
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_json_sources(
    base_dir: Path,
    logs: Mapping[str, Iterable[str]],
    songs: Mapping[str, Iterable[str]],
) -> JsonSources:
    """Write log and song JSON lines to the given relative paths, plus the default mapping file."""
    for subdir, files in {"logs": logs, "songs": songs}.items():
        for relative_path, raw_lines in files.items():
            path = base_dir / subdir / relative_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(raw_lines), encoding="utf-8")
    mapping_path = base_dir / "mapping.json"
    mapping_path.write_text(
        json.dumps({"jsonpaths": [row["json_path"] for row in path_rows()]})
    )
    return JsonSources(
        str(base_dir / "logs"), str(mapping_path), str(base_dir / "songs")
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in INPUT_SCHEMAS:
            db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return db.sql(statement).to_arrow_table()


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def read_stored_files(rows: DataFrame) -> list[pa.Table]:
    """Read each Parquet file backing a DataFrame, sorted by file path."""
    paths = sorted(unquote(urlparse(uri).path) for uri in rows.inputFiles())
    return [pq.ParquetFile(path).read() for path in paths]


def _to_sorted_rows(rows: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in rows.columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(result: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert a result matches a SQL spec. Surrogate keys need only be unique and non-negative."""
    actual = result.toArrow()
    if "songplay_id" in actual.column_names:
        ids = actual["songplay_id"].to_pylist()
        assert len(set(ids)) == len(ids) and all(value >= 0 for value in ids)
        actual = actual.drop_columns("songplay_id")
    assert_same_table(actual, run_sql(sql_spec(spec_name), data_dir))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
