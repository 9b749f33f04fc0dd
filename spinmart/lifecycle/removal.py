"""Delete events from a loaded warehouse by user or by source log file.

Afterwards every table matches one built without those events. Only folders that contain matching
rows are rewritten, all other rows keep their IDs, and all changes are applied in a single commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions import clock
from spinmart.incremental import daily_plays, refresh
from spinmart.lifecycle.upkeep import AUXILIARY_TABLES
from spinmart.operators.skew import is_broadcastable, lookup
from spinmart.plans import star
from spinmart.sources.scratch import materialize
from spinmart.sources.warehouse import Transaction, Warehouse
from spinmart.tables import (
    DIM_TIME,
    DIM_USER,
    FACT_SONGPLAY,
    LOAD_ERRORS,
    QUARANTINED_EVENTS,
    STAGING_EVENTS,
    STAR_TABLES,
    Table,
)


def remove_rows(
    changes: Transaction,
    table: Table,
    keys: DataFrame,
    folders: list[str] | None = None,
) -> None:
    """Delete rows that match any of the distinct `keys`, including superseded versions.

    Args:
        folders: All folders that contain matching rows, if already known. Skips the search.
    """
    if not changes.exists(table):
        return
    if folders is None:
        folders = _find_matching_folders(changes, table, keys)
    if not folders:
        return
    rows = changes.read_folders(table, folders)
    if changes.revisions(table):
        folders = changes.folders(table)
        rows = changes.read(table, tracking=True)
    # A broadcast anti join filters without a shuffle, so rows stay clustered as they were written.
    is_clustered = is_broadcastable(keys) and not changes.revisions(table)
    remaining_rows = lookup(rows, keys, keys.columns, "left_anti")
    changes.replace_folders(table, folders, remaining_rows, placed=is_clustered)


def _find_matching_folders(
    changes: Transaction, table: Table, keys: DataFrame
) -> list[str]:
    """Return the folders that contain rows matching `keys`.

    One match is enough, so a folder's other files are scanned only if its first file has none.
    """

    def search(paths: list[str]) -> list[str]:
        return (
            changes.folders_of(table, _read_matching_rows(changes, table, paths, keys))
            if paths
            else []
        )

    files_by_folder = {
        folder: changes.files_in(folder) for folder in changes.folders(table)
    }
    matched = search([paths[0] for paths in files_by_folder.values()])
    unmatched = sorted(files_by_folder.keys() - matched)
    return matched + search(
        [path for folder in unmatched for path in files_by_folder[folder][1:]]
    )


def _read_matching_rows(
    changes: Transaction, table: Table, paths: list[str], keys: DataFrame
) -> DataFrame:
    return lookup(changes.read_located(table, paths), keys, keys.columns, "left_semi")


def erase_users(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete every non-null `userid` in `requests` from all tables and purge the old versions.

    Erasure is idempotent, and erasing an unknown user is a no-op. Rejected lines are retained
    because they have no reliable user ID.

    Returns:
        The retired folders written by earlier runs, which may still contain the users' rows. This
        run deletes only what it wrote itself, so erasure is complete once these are deleted too.
    """
    with warehouse.transaction() as changes, refresh.keeping_summaries(changes):
        users = materialize(
            requests.select("userid").dropna().distinct(), "erased-users"
        )
        erased_events = _find_staged_events(changes, users)
        known_folders = {
            STAGING_EVENTS: changes.folders_of(STAGING_EVENTS, erased_events)
        }
        for table in (*STAR_TABLES, *AUXILIARY_TABLES):
            for column in {"userid", "user_id"}.intersection(table.names):
                remove_rows(
                    changes, table, users.toDF(column), known_folders.get(table)
                )
        _remove_orphaned_time_rows(changes, erased_events)
        if changes.exists(daily_plays.DAILY_PLAYS):
            daily_plays.recompute_affected_days(changes, erased_events)
    warehouse.reclaim()
    return warehouse.retired_folders()


def withdraw_files(warehouse: Warehouse, corrupt_files: DataFrame) -> None:
    """Roll back the load of every log file in the `file_path` column of `corrupt_files`.

    Users revert to their latest remaining event. This covers files from full loads and streams.
    A daily merge deduplicates identical events, so it cannot distinguish their source files.
    """
    with warehouse.transaction() as changes:
        paths = materialize(
            corrupt_files.select("file_path").distinct(), "withdrawn-files"
        )
        withdrawn_events = _find_staged_events(changes, paths)
        remove_rows(
            changes,
            STAGING_EVENTS,
            paths,
            changes.folders_of(STAGING_EVENTS, withdrawn_events),
        )
        for table in (FACT_SONGPLAY, QUARANTINED_EVENTS):
            remove_rows(changes, table, paths)
        remove_rows(changes, LOAD_ERRORS, paths.withColumn("source", F.lit("logs")))
        _remove_orphaned_time_rows(changes, withdrawn_events)

        affected_users = materialize(
            withdrawn_events.select("userid").distinct(), "affected-users"
        )
        remove_rows(changes, DIM_USER, affected_users.toDF("user_id"))
        remaining_events = lookup(
            changes.read(STAGING_EVENTS), affected_users, ["userid"], "left_semi"
        )
        changes.revise(DIM_USER, star.users(remaining_events))
        if refresh.is_prepared(changes):
            refresh.prepare(changes)


def _find_staged_events(changes: Transaction, keys: DataFrame) -> DataFrame:
    matched = _read_matching_rows(
        changes, STAGING_EVENTS, changes.folders(STAGING_EVENTS), keys
    )
    return materialize(
        matched.select("userid", "ts", "page", "folder"), "removed-events"
    )


def _remove_orphaned_time_rows(changes: Transaction, removed_events: DataFrame) -> None:
    start_time = clock.event_time().alias("start_time")
    candidates = removed_events.select(start_time).distinct()
    referenced = changes.read(STAGING_EVENTS).select(start_time).distinct()
    orphaned = materialize(
        candidates.join(referenced, "start_time", "left_anti"), "vacated-seconds"
    )
    remove_rows(changes, DIM_TIME, orphaned)
