"""Session catalog views that let other jobs read the warehouse without this library.

Each table is exposed as a view over exactly its committed folders. Replacing a view is atomic, so
readers never see dropped, replaced or uncommitted rows. Dropping a view deletes no data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spinmart.sources import files

log = logging.getLogger(__name__)

_OWNER_PROPERTY = "spinmart.warehouse"

TableEntries = Mapping[str, Mapping[str, Any]]


def sync_views(
    spark: SparkSession,
    database: str,
    root: str,
    tables: TableEntries,
    previous_tables: TableEntries | None = None,
) -> None:
    """Sync the views with `tables`, updating only those that differ from `previous_tables`.

    Existing tables or views not owned by this warehouse are skipped with a warning.
    """
    if previous_tables is None or not spark.catalog.databaseExists(
        _quote_identifier(database)
    ):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        previous_tables = {}
    root = files.qualify_path(spark, root)
    for name in sorted({*tables, *previous_tables}):
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        if tables.get(name) == previous_tables.get(name):
            continue
        if _is_owned_elsewhere(spark, view, root):
            log.warning("%s does not belong to %s and is left as it is", view, root)
        elif name in tables:
            owner = root.replace("\\", "\\\\").replace("'", "\\'")
            ddl = f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}')"
            spark.sql(f"{ddl} AS {_build_view_sql(root, tables[name])}")
        else:
            spark.sql(f"DROP VIEW IF EXISTS {view}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _is_owned_elsewhere(spark: SparkSession, view: str, root: str) -> bool:
    if not spark.catalog.tableExists(view):
        return False
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(_OWNER_PROPERTY)
        != root
    )


def _build_view_sql(root: str, entry: Mapping[str, Any]) -> str:
    schema = StructType.fromJson(entry["schema"])
    revisions = entry.get("revisions", [])
    base_folders = [folder for folder in entry["folders"] if folder not in revisions]
    if not base_folders:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"

    def build_scan(folders: list[str]) -> str:
        return "parquet." + _quote_identifier(
            f"{files.escape_glob(root)}/{{{','.join(folders)}}}"
        )

    def select_current_rows(folders: list[str], later_revisions: list[str]) -> str:
        query = f"SELECT {', '.join(schema.names)} FROM {build_scan(folders)} AS own"
        if not later_revisions:
            return query
        return f"{query} ANTI JOIN {build_scan(later_revisions)} AS later USING ({entry['revised_by']})"

    layers = [base_folders, *([folder] for folder in revisions)]
    return " UNION ALL ".join(
        select_current_rows(layer, revisions[i:]) for i, layer in enumerate(layers)
    )
