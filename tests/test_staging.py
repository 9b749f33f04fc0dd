"""Tests for JSON line parsing: each line is either fully typed or rejected with a reason.

The malformed lines below are synthetic test data.
"""

from __future__ import annotations

import gzip
import json
import random
from collections import Counter

import pytest

from spinmart.errors import LoadRejectedError
from spinmart.plans import inspection, load, staging
from spinmart.sources.json_lines import read_log_keys
from spinmart.sql_specs import sql_spec
from spinmart.tables import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS
from tests.support import (
    LOG_KEYS,
    assert_same_table,
    make_event,
    create_input_df,
    lines,
    log_line,
    path_rows,
    collect_multiset,
    run_sql,
    settings,
    song,
    write_dataset,
    write_json_sources,
)


def parse_logs(spark, raw_lines, keys=LOG_KEYS, **options):
    """Return the parsed row for each input line, or None if the line was skipped."""
    parsed_df = staging.parse_logs(
        create_input_df(spark, "log_lines", lines(raw_lines)), keys, **options
    )
    rows_by_id = {row.line_id: row for row in parsed_df.collect()}
    return [rows_by_id.get(line_id) for line_id in range(1, len(raw_lines) + 1)]


def parse_column_values(spark, key, literals):
    """Map each JSON literal to its parsed column value or its rejection reason."""
    rows = parse_logs(spark, [f'{{"{key}": {value}}}' for value in literals])
    return {value: row.reason or row[key.lower()] for value, row in zip(literals, rows)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_columns_accept_whole_numbers_in_any_json_notation(spark, ansi):
    expected = {
        "39": 39,
        '"39"': 39,
        '"  39 "': 39,
        "-0.0": 0,
        "12.0": 12,
        "1.2E1": 12,
        '"1200e-2"': 12,
        "1540344794796.0": 1540344794796,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "null": None,
        '""': None,
        '"  "': None,
    }
    invalid = [
        "12.5",
        "1608839047201.00001",
        "9223372036854775808",
        "1e19",
        '"1e999999999"',
        "1e-3",
    ]
    invalid += [
        '"abc"',
        '"+1"',
        '"007"',
        '"1 2"',
        '"0x10"',
        '"1\\n"',
        "true",
        "[1]",
        "{}",
    ]
    expected |= dict.fromkeys(invalid, "bad_value")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_column_values(spark, "userId", list(expected)) == expected


def test_int_column_enforces_32_bit_range(spark):
    expected = {
        "2147483647": 2**31 - 1,
        "-2147483648.0": -(2**31),
        "2147483648": "bad_value",
    }
    assert parse_column_values(spark, "status", list(expected)) == expected


def test_double_column_accepts_only_finite_json_numbers(spark):
    expected = {
        "201.5": 201.5,
        '" 2e2 "': 200.0,
        "7": 7.0,
        "0.30000000000000004": 0.1 + 0.2,
    }
    expected |= dict.fromkeys(
        ['"NaN"', '"Infinity"', '"1.5d"', '".5"', "1e999"], "bad_value"
    )
    assert parse_column_values(spark, "length", list(expected)) == expected


def test_text_columns_decode_strings_and_keep_other_values_as_json(spark):
    expected = {
        '""': "",
        '" a  b "': " a  b ",
        '"\\u00e9\\ud83c\\udfb5\\"\\\\"': 'é🎵"\\',
        '"at: 12345678901234567890"': "at: 12345678901234567890",
        json.dumps("x\\" * 50_000): "x\\" * 50_000,
        "1999": "1999",
        "true": "true",
        '{"a":[1]}': '{"a":[1]}',
        "null": None,
    }
    assert parse_column_values(spark, "song", list(expected)) == expected


def test_line_must_be_exactly_one_json_object(spark):
    malformed = [
        '{"ts": 1',
        "text",
        "7",
        "null",
        '"{}"',
        "[]",
        '[{"ts": 1}]',
        "{'ts': 1}",
    ]
    malformed += [
        '{"ts": 1}{"ts": 2}',
        '{"ts": 1},{"ts": 2}',
        '{"ts": 1}]',
        '{"ts": 1} x',
    ]
    malformed += [
        '{"ts": NaN}',
        '{"ts": 01}',
        '{"ts": 1,}',
        '{"extra": [1,}',
        '{"song": "\\x"}',
    ]
    malformed += [
        '{"song": "\\u00e", "ts": 1}',
        '{"song": "a\t, "ts": 1}',
        '{}],"items":[{},{}',
    ]
    rows = parse_logs(spark, [*malformed, " {} \r", "", " \t\r"])
    for line, row in zip(malformed, rows):
        assert (row.reason, row.column_name, row.raw_line) == ("malformed", None, line)
    assert rows[-3].reason is None
    assert rows[-2:] == [None, None]


def test_parser_matches_stdlib_json_on_fuzzed_lines(spark):
    rng = random.Random(3)
    valid_line = log_line(make_event(song='a "b" \\ é', registration=1.5e12))

    def fuzz_line() -> str:
        start = rng.randrange(len(valid_line))
        return (
            valid_line[:start]
            + rng.choice('{}[]",:\\ .e-0')
            + valid_line[start + rng.randrange(3) :]
        )

    def parse_with_stdlib(line: str) -> tuple:
        try:
            record = json.loads(line)
        except ValueError:
            record = None
        return (False, record.get("song")) if isinstance(record, dict) else (True, None)

    raw_lines = [fuzz_line() for _ in range(2000)]
    results = [
        (row.reason == "malformed", row.song) for row in parse_logs(spark, raw_lines)
    ]
    assert [
        line
        for line, actual in zip(raw_lines, results)
        if actual != parse_with_stdlib(line)
    ] == []


def test_text_column_preserves_number_formatting(spark):
    numbers = [
        "1.50",
        "12345678901234567890.123",
        "1e400",
        "-0",
        "1E2",
        '{"a":[1.50,"2.50"]}',
    ]
    expected = {number: number for number in numbers} | {
        '"1.50"': "1.50",
        r'"[\"1.0"': '["1.0',
    }
    assert parse_column_values(spark, "song", list(expected)) == expected


def test_key_lookup_is_top_level_case_sensitive_and_uses_last_duplicate(spark):
    raw_lines = [
        '{"userid": 1, "USERID": 2}',
        '{"x": {"userId": 3}}',
        '{"userId": "a", "userId": 4}',
    ]
    raw_lines.append('{"userId": 5, "userId": null}')
    rows = parse_logs(spark, raw_lines)
    assert [(row.reason, row.userid) for row in rows] == [
        (None, n) for n in (None, None, 4, None)
    ]


def test_key_mapping_selects_source_key_for_each_column(spark, tmp_path):
    keys = {"artist": "by.line", "song": "by.line", "ts": "when"}
    dataset_dir = write_dataset(tmp_path, log_paths=path_rows(keys))
    assert read_log_keys(spark, f"{dataset_dir}/log_paths.parquet") == keys
    (row,) = parse_logs(
        spark, ['{"by.line": "B", "when": 5, "ts": "x", "page": "Home"}'], keys
    )
    assert (row.artist, row.song, row.ts, row.page, row.reason) == (
        "B",
        "B",
        5,
        None,
        None,
    )


def test_mapping_file_requires_one_top_level_path_per_column(spark, tmp_path):
    mapping_file = tmp_path / "mapping.json"
    paths = [f"$.{key}" for key in LOG_KEYS.values()]
    mapping_file.write_text(json.dumps({"jsonpaths": paths}))
    assert read_log_keys(spark, str(mapping_file)) == LOG_KEYS
    for invalid_paths in (
        paths[1:],
        ["$.a.b", *paths[1:]],
        ["$['a']['b']", *paths[1:]],
    ):
        mapping_file.write_text(json.dumps({"jsonpaths": invalid_paths}))
        with pytest.raises(ValueError, match="18 paths"):
            read_log_keys(spark, str(mapping_file))


def test_reports_first_failing_column_with_bad_values_before_missing_values(spark):
    records = [song(title=None, year="x", duration="y"), song(title=None, song_id=None)]
    records.append(song(title="", year=0))
    parsed_df = staging.parse_songs(
        create_input_df(spark, "song_lines", lines(map(json.dumps, records)))
    )
    assert sorted(collect_multiset(parsed_df, "line_id", "reason", "column_name")) == [
        (1, "bad_value", "duration"),
        (2, "missing_required", "song_id"),
        (3, None, None),
    ]


def test_optional_text_limit_is_measured_in_bytes(spark):
    raw_lines = [
        log_line(make_event(song="é" * 128)),
        log_line(make_event(song="é" * 129)),
    ]
    rows = parse_logs(spark, raw_lines, max_text_bytes=256)
    assert [(row.reason, row.column_name) for row in rows] == [
        (None, None),
        ("too_long", "song"),
    ]


def test_loads_files_recursively(spark, tmp_path, warehouse):
    first, second, third = (log_line(make_event(userid=n)) for n in (1, 2, 3))
    sources = write_json_sources(
        tmp_path,
        logs={
            "2020/12/a.json": [first + "\r", "", first],
            "2021/01/b.json": ["cut {", second],
        },
        songs={f"{n}/{n}/{n}/song.json": [json.dumps(song(song_id=n))] for n in "ABC"},
    )
    (tmp_path / "logs/2021/c.json.gz").write_bytes(gzip.compress(third.encode()))
    load.append(warehouse, load.json_steps(spark, sources)[:2])

    assert collect_multiset(warehouse.read(STAGING_EVENTS), "userid") == Counter(
        {(1,): 2, (2,): 1, (3,): 1}
    )
    assert sorted(collect_multiset(warehouse.read(STAGING_SONGS), "song_id")) == [
        ("A",),
        ("B",),
        ("C",),
    ]
    (error,) = warehouse.read(LOAD_ERRORS).collect()
    assert (error.source, error.reason, error.raw_line) == (
        "logs",
        "malformed",
        "cut {",
    )
    assert error.file_path.endswith("2021/01/b.json")


def test_json_files_are_not_silently_skipped(spark, tmp_path, warehouse):
    names = ["a.json", "_b.json", "_retry/c.json", "x/.y/_z/d.json"]
    names += ["_SUCCESS", "_temporary/_e.json"]
    logs = {name: [log_line(make_event(song=name))] for name in names}
    sources = write_json_sources(tmp_path, logs, songs={"a.json": []})
    load.append(warehouse, load.json_steps(spark, sources)[:1])

    assert collect_multiset(warehouse.read(STAGING_EVENTS), "song") == {
        (names[n],): 1 for n in (0, 2, 3)
    }
    (error,) = warehouse.read(LOAD_ERRORS).collect()
    assert error.reason == "unread_file" and error.file_path.endswith("/_b.json")
    with pytest.raises(LoadRejectedError, match="unread_file"):
        load.rebuild(warehouse, sources, load.Rules(strict=True))


def test_line_ids_are_unique_across_loads(spark, tmp_path, warehouse):
    for day in ("monday", "tuesday"):
        sources = write_json_sources(
            tmp_path / day, {"a.json": ["{", "{"]}, {"a.json": []}
        )
        load.append(warehouse, load.json_steps(spark, sources)[:1])
    assert len(collect_multiset(warehouse.read(LOAD_ERRORS), "line_id")) == 4


@pytest.mark.parametrize(
    ("bad_log", "bad_song", "complaint"),
    [
        ("{", "", "staging_events: malformed"),
        ('{"userId": "abc"}', "", "bad_value in column userid"),
        ("", json.dumps(song(title=None)), "missing_required in column title"),
    ],
)
def test_strict_load_rejects_entire_source_with_one_invalid_line(
    spark, tmp_path, warehouse, bad_log, bad_song, complaint
):
    sources = write_json_sources(
        tmp_path,
        logs={"a.json": [log_line(make_event()), bad_log]},
        songs={"a.json": [json.dumps(song()), bad_song]},
    )
    with pytest.raises(LoadRejectedError, match=complaint):
        load.rebuild(warehouse, sources, load.Rules(strict=True))
    assert warehouse.read(STAGING_EVENTS).count() == (0 if bad_log else 1)
    assert warehouse.read(STAGING_SONGS).isEmpty()
    assert warehouse.retired_folders() == []


def test_inspected_numbers_match_staged_values(spark, awkward_dir):
    inspected_df = inspection.typed_log_numbers(spark, awkward_dir)
    valid_df = inspected_df.filter("reason IS NULL").drop("reason")
    staged = run_sql(sql_spec("accepted_log_lines"), awkward_dir)
    assert_same_table(valid_df.toArrow(), staged.select(valid_df.columns))
