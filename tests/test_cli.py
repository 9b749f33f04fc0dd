"""End-to-end CLI tests, from JSON ingestion to query results."""

from __future__ import annotations

import json
import os
from datetime import date

import pandas as pd
import pytest

from spinmart.cli import main, get_named_queries
from spinmart.sources import files
from spinmart.tables import DIM_USER, FACT_SONGPLAY, LOAD_ERRORS
from tests.awkward import BATCH_DATES
from tests.support import (
    make_event,
    log_line,
    collect_multiset,
    song,
    write_json_sources,
)


@pytest.fixture
def sources(tmp_path):
    # The truncated JSON line is a synthetic malformed record.
    logs = [
        log_line(make_event()),
        log_line(make_event(userid=2, song="Unknown")),
        '{"cut',
    ]
    songs = [json.dumps(song())]
    return write_json_sources(tmp_path, {"2021/01/a.json": logs}, {"a/b.json": songs})


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root])


@pytest.fixture
def options_file(tmp_path, sources):
    path = tmp_path / "load.options"
    options = (f"--{name} '{location}'" for name, location in vars(sources).items())
    path.write_text("\n".join(["# Where the files land.", *options]))
    return f"@{path}"


def test_rebuild_check_query_and_reset_warehouse(
    run, warehouse, options_file, tmp_path, capsys
):
    assert run("rebuild", options_file) == run("resume", options_file) == 0
    assert run("check") == run("compact") == run("describe") == 0
    assert "orphan_rows" in capsys.readouterr().out

    join_sql = "SELECT user_id, title FROM fact_songplay JOIN dimSong USING (song_id)"
    run("sql", join_sql, "--output", str(tmp_path / "joined"))
    assert pd.read_parquet(tmp_path / "joined").values.tolist() == [[1, "Tune"]]
    main(["query", "unmatched_titles", "--data", warehouse.root])
    assert "Unknown" in capsys.readouterr().out

    assert run("reset") == run("retired") == 0
    assert warehouse.read(FACT_SONGPLAY).isEmpty()
    assert "/data/fact_songplay-" in capsys.readouterr().out


def test_strict_load_fails_on_malformed_record_and_logs_file_path(
    run, options_file, caplog
):
    assert run("append", options_file, "--strict") == 1
    assert "2021/01/a.json" in caplog.text


def test_invalid_location_or_table_name_fails_with_error_message(run, caplog):
    assert run("check") == run("sql", "SELECT * FROM absent") == 1
    assert "no table dim_user" in caplog.text
    assert "`absent`" in caplog.text


def test_publishes_only_daily_batches_that_pass_audit(
    run, warehouse, awkward_dir, capsys
):
    assert (
        run("reset")
        == run("publish", "--new-events", f"{awkward_dir}/new_events.parquet")
        == 0
    )
    assert capsys.readouterr().out.count("false") == 2
    published_df = warehouse.read(FACT_SONGPLAY, tracking=True)
    assert {row.batch_date for row in published_df.collect()} == {BATCH_DATES[1]}


def test_ingest_is_idempotent_for_plays_and_load_errors(run, warehouse, options_file):
    run("reset")
    for _ in range(2):
        assert run("ingest", options_file, "--batch-date", "2021-01-05") == 0
    plays = collect_multiset(
        warehouse.read(FACT_SONGPLAY, tracking=True), "song_id", "batch_date"
    )
    assert plays == {("S1", date(2021, 1, 5)): 1, (None, date(2021, 1, 5)): 1}
    assert warehouse.read(LOAD_ERRORS).count() == 1


def test_follow_loads_each_file_once_regardless_of_modification_time(
    run, warehouse, sources, tmp_path
):
    follow_args = ("follow", "--logs", sources.logs, "--mapping", sources.mapping)
    run(*follow_args)
    write_json_sources(
        tmp_path, {"2021/02/b.json": [log_line(make_event(userid=3))]}, {}
    )
    os.utime(tmp_path / "logs/2021/02/b.json", (1, 1))
    run(*follow_args)
    for table in (DIM_USER, FACT_SONGPLAY):
        assert sorted(row.user_id for row in warehouse.read(table).collect()) == [
            1,
            2,
            3,
        ]
    assert warehouse.read(LOAD_ERRORS).count() == 1


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_erase_fails_while_retired_folders_from_previous_run_remain(
    run, warehouse, options_file, tmp_path, capsys, monkeypatch
):
    run("rebuild", options_file)
    monkeypatch.setattr(files, "_made", set())
    pd.DataFrame({"userid": [2]}).to_parquet(
        requests_path := tmp_path / "requests.parquet"
    )
    assert run("erase", "--requests", str(requests_path)) == 1
    assert collect_multiset(warehouse.read(DIM_USER), "user_id") == {(1,): 1}
    assert capsys.readouterr().out.split() == warehouse.retired_folders()
