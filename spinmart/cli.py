"""Build, maintain and query a song play warehouse. Pass @FILE to read options from FILE."""

from __future__ import annotations

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spinmart.discovery import queries as discovery_queries
from spinmart.errors import WarehouseError
from spinmart.incremental import queries as incremental_queries
from spinmart.incremental.refresh import ingest, refresh
from spinmart.lifecycle import diff, removal, repairs, upkeep
from spinmart.lifecycle import queries as lifecycle_queries
from spinmart.matching import queries as matching_queries
from spinmart.models import queries as model_queries
from spinmart.plans import compaction, inspection, load, publish
from spinmart.plans import queries as load_queries
from spinmart.quality import constraints
from spinmart.quality import queries as quality_queries
from spinmart.reports import queries as report_queries
from spinmart.session import build_session
from spinmart.sources.dataset import SCHEMAS
from spinmart.sources.json_lines import (
    REPAIRS,
    JsonSources,
    read_log_keys,
    stream_lines,
)
from spinmart.sources.scratch import materialize, temporary_intermediates
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming import loads, runner
from spinmart.streaming import queries as streaming_queries
from spinmart.streaming.catalogue import Catalogue
from spinmart.tables import STAGING_SONGS, STAR_TABLES

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_QUERY_MODULES = (
    load_queries,
    inspection,
    incremental_queries,
    lifecycle_queries,
    streaming_queries,
    quality_queries,
    report_queries,
    matching_queries,
    discovery_queries,
    model_queries,
)
_REPORT_ROWS = 1000


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a dataset folder, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_sources_and_rules(args: Arguments) -> tuple[JsonSources, load.Rules]:
    sources = JsonSources(args.logs, args.mapping, args.songs)
    return sources, load.Rules(args.strict, args.max_text_bytes)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=60)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Reset the warehouse and load it from the JSON sources."""
    load.rebuild(
        Warehouse(spark, args.warehouse),
        *_build_sources_and_rules(args),
        swap=args.swap,
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append the JSON sources to the existing tables without merging."""
    load.append(
        Warehouse(spark, args.warehouse),
        load.json_steps(spark, *_build_sources_and_rules(args)),
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Resume an interrupted rebuild or append."""
    load.resume(
        Warehouse(spark, args.warehouse),
        load.json_steps(spark, *_build_sources_and_rules(args)),
    )


def _reset(spark: SparkSession, args: Arguments) -> None:
    """Drop all tables and create empty staging and star tables."""
    load.reset(Warehouse(spark, args.warehouse))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Merge one day's JSON files into a loaded warehouse."""
    sources = JsonSources(args.logs, args.mapping, args.songs)
    ingest(Warehouse(spark, args.warehouse), sources, args.batch_date)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge typed daily batches of events and songs into a loaded warehouse."""
    events = spark.read.schema(SCHEMAS["new_events"]).parquet(args.new_events)
    songs = spark.read.schema(SCHEMAS["new_songs"]).parquet(args.new_songs)
    refresh(Warehouse(spark, args.warehouse), events, songs)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Audit the daily batches and publish only those that pass to the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    events = spark.read.schema(SCHEMAS["new_events"]).parquet(args.new_events)
    with warehouse.transaction() as changes:
        publish.publish_batches(changes, events, changes.read(STAGING_SONGS))
    publish.publication_report(warehouse.snapshot()).orderBy("batch_date").show(
        _REPORT_ROWS
    )


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Stream new log files into the staging and star tables, resuming from the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = stream_lines(spark, args.logs)
    with Catalogue() as catalogue:
        job = loads.load_log_lines(read_log_keys(spark, args.mapping), catalogue)
        runner.start(warehouse, "logs", lines, job, args.every).awaitTermination()


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Stage corrected versions of rejected lines and clear their errors."""
    logs, songs = map(
        spark.read.schema(REPAIRS).parquet, (args.log_repairs, args.song_repairs)
    )
    with Warehouse(spark, args.warehouse).transaction() as changes:
        repairs.reload_repairs(changes, logs, songs, read_log_keys(spark, args.mapping))


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Remove the data loaded from the given log files."""
    removal.withdraw_files(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.files)
    )


def _erase(spark: SparkSession, args: Arguments) -> int:
    """Remove users from all tables. If old folders may still hold their rows, list them and fail."""
    stale_folders = removal.erase_users(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.requests)
    )
    if stale_folders:
        log.error("to finish the erasure, delete these folders of earlier runs")
        print("\n".join(stale_folders))
    return 1 if stale_folders else 0


def _diff(spark: SparkSession, args: Arguments) -> None:
    """Write the differences between the rebuilt and published star tables to a review warehouse."""
    old, new, review = (
        Warehouse(spark, path) for path in (args.warehouse, args.rebuilt, args.review)
    )
    with review.transaction() as changes:
        diff.write_differences(changes, old.snapshot(), new.snapshot())
    review.read(diff.CHANGED_KEYS).groupBy("table_name", "change").count().show(
        _REPORT_ROWS
    )


def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the tables in a catalog database, which later commits keep up to date."""
    Warehouse(spark, args.warehouse).register_in_catalog(args.database)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the tables after many appends, rewriting the star tables in sort-key order."""
    warehouse = Warehouse(spark, args.warehouse)
    upkeep.compact_auxiliary_tables(warehouse)
    compaction.compact(warehouse).show(_REPORT_ROWS)


def _check(spark: SparkSession, args: Arguments) -> int:
    """Report duplicate keys, orphan rows and nulls in the star tables. Nulls fail the command."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    tables = {table: snapshot.read(table) for table in STAR_TABLES}
    null_counts = materialize(constraints.count_required_nulls(tables), "nulls")
    for report in (
        constraints.repeated_keys(tables),
        constraints.count_orphan_rows(tables),
        null_counts,
    ):
        report.show(_REPORT_ROWS)
    return 0 if null_counts.filter("NOT passed").isEmpty() else 1


def _describe(spark: SparkSession, args: Arguments) -> None:
    """List the stored tables with their columns and row counts."""
    load.describe_tables(Warehouse(spark, args.warehouse).snapshot()).show(
        _REPORT_ROWS, truncate=False
    )


def _retired(spark: SparkSession, args: Arguments) -> None:
    """List the data folders that are no longer referenced by any table."""
    for folder in Warehouse(spark, args.warehouse).retired_folders():
        print(folder)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query over the stored tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a dataset folder, or on the staging tables of a warehouse."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args)


def _list(args: Arguments) -> None:
    """List the named queries, or print the documentation for one of them."""
    if args.name:
        print(inspect.getdoc(get_named_queries()[args.name]))
        return
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in get_named_queries().items()
    }
    print("\n".join(f"{name:30}{summary}" for name, summary in summaries.items()))


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--warehouse": dict(required=True, help="folder of the stored tables"),
        "--logs": dict(required=True, help="folder tree of JSON activity logs"),
        "--mapping": dict(
            required=True, help="file naming the JSON key of each event column"
        ),
        "--songs": dict(required=True, help="folder tree of JSON song metadata"),
        "--strict": dict(
            action="store_true", help="fail on a bad row instead of setting it aside"
        ),
        "--max-text-bytes": dict(type=int, help="reject lines that hold a longer text"),
        "--swap": dict(
            action="store_true", help="keep the old tables until all new ones are done"
        ),
        "--batch-date": dict(
            required=True, type=date.fromisoformat, help="day of the delivery"
        ),
        "--new-events": dict(
            required=True, help="Parquet table of events with a batch_date"
        ),
        "--new-songs": dict(
            required=True, help="Parquet table of songs with a batch_date"
        ),
        "--log-repairs": dict(
            required=True, help="Parquet table of corrected log lines"
        ),
        "--song-repairs": dict(
            required=True, help="Parquet table of corrected song lines"
        ),
        "--files": dict(
            required=True, help="Parquet table of the file_path values to withdraw"
        ),
        "--requests": dict(
            required=True, help="Parquet table of the userid values to erase"
        ),
        "--rebuilt": dict(required=True, help="warehouse that holds the rebuild"),
        "--review": dict(required=True, help="warehouse that takes the differences"),
        "--database": dict(required=True, help="database of the session's catalog"),
        "--every": dict(help='keep running, with a batch every e.g. "5 minutes"'),
        "--data": dict(required=True, help="dataset folder or warehouse"),
        "--output": dict(help="write the result to this new Parquet folder"),
        "--show": dict(
            type=int, default=20, help="rows to print if there is no --output"
        ),
        "statement": dict(help="a SELECT statement"),
        "name": dict(
            choices=sorted(get_named_queries()),
            metavar="name",
            help="see the list command",
        ),
    }
    path_flags = ("--warehouse", "--logs", "--mapping", "--songs")
    load_flags = (*path_flags, "--strict", "--max-text-bytes")
    commands = {
        "rebuild": (_rebuild, (*load_flags, "--swap")),
        "append": (_append, load_flags),
        "resume": (_resume, load_flags),
        "reset": (_reset, ("--warehouse",)),
        "ingest": (_ingest, (*path_flags, "--batch-date")),
        "refresh": (_refresh, ("--warehouse", "--new-events", "--new-songs")),
        "publish": (_publish, ("--warehouse", "--new-events")),
        "follow": (_follow, ("--warehouse", "--logs", "--mapping", "--every")),
        "repair": (
            _repair,
            ("--warehouse", "--mapping", "--log-repairs", "--song-repairs"),
        ),
        "withdraw": (_withdraw, ("--warehouse", "--files")),
        "erase": (_erase, ("--warehouse", "--requests")),
        "diff": (_diff, ("--warehouse", "--rebuilt", "--review")),
        "register": (_register, ("--warehouse", "--database")),
        "compact": (_compact, ("--warehouse",)),
        "check": (_check, ("--warehouse",)),
        "describe": (_describe, ("--warehouse",)),
        "retired": (_retired, ("--warehouse",)),
        "sql": (_sql, ("statement", "--warehouse", "--output", "--show")),
        "query": (_query, ("name", "--data", "--output", "--show")),
    }
    parser = _Parser(prog="spinmart", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument(
        "--reclaim",
        action="store_true",
        help="at the end, delete what this run wrote and replaced",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    list_parser = subparsers.add_parser("list", help=_list.__doc__)
    list_parser.add_argument(
        "name", nargs="?", choices=sorted(get_named_queries()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list(args)
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spinmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_intermediates(spark):
            status = args.run(spark, args) or 0
        if args.reclaim and "warehouse" in args:
            log.info("freed %d bytes", Warehouse(spark, args.warehouse).reclaim())
        return status
    except (WarehouseError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
