"""A small edge-case dataset with many nulls, ties, duplicates and boundary values.

All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from spinmart.functions.clock import DAY_MS, HOUR_MS
from tests.support import MONDAY_MS, lines, log_line

HOT_USER = 1
BATCH_DATES = [date(2021, 1, 25) + timedelta(days=n) for n in range(3)]

# The last two titles sort differently by code point than by UTF-16 code unit.
_CATALOGUE_TITLES = [
    "Hit",
    "Shared",
    "Café",
    "Two  Words",
    "",
    'It\'s \\ "q"',
    "ﬁn",
    "🎵",
]
_CATALOGUE_TITLES += [f"Track {n}" for n in range(8)]
_LATE_ARRIVING_TITLES = ["Late One", "Late Two"]
_MISSPELT_TITLES = [
    "hit",
    " Hit ",
    "Hti",
    "SHARED",
    "Café",
    "two words",
    "Trak 1",
    "é" * 200,
]
_ARTISTS = ["Band", "BAND", " band ", "Duo", "Über", "über", "Solo", "", " "]
_LENGTHS = [
    200.0,
    200.5,
    199.5,
    1.0,
    0.2,
    4000.0,
    86400.0,
    86400.5,
    0.0,
    -3.0,
    math.nan,
    math.inf,
]
_PAGES = [
    "Home",
    "Upgrade",
    "Upgrade",
    "ConfirmUpgrade",
    "ConfirmUpgrade",
    "nextsong",
    "",
    None,
]

_MALFORMED_LINES = [
    "",
    " \t",
    "not json",
    "null",
    "[]",
    '[{"ts": 1}]',
    '{"ts": 1',
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1},{"ts": 2}',
    "{}",
    '{"ts": "soon", "status": 1.5, "year": "then"}',
    '{"status": 2147483648, "num_songs": 2147483648}',
    '{"userId": true, "duration": []}',
    '{"userId": "x", "userId": " 7 ", "UserId": 8, "extra": {"ts": [1]}, "song": 1999}',
    '{"registration": 1.6E12, "sessionId": "12.0", "length": "", "\\u0074s": 5, "flag": false}',
]


def _random_timestamp(rng: random.Random) -> int | None:
    if rng.random() < 0.05:
        return rng.choice([None, -1500, -999, -1, 0, 999, 1000])
    day = rng.choice([-35, -8, -7, -4, -3, -1, 0, 0, 0, 1, 6, 7, 20])
    half_hour = rng.choice([0, 1, 2, 4, 11, 12, 47])
    return (
        MONDAY_MS
        + day * DAY_MS
        + half_hour * HOUR_MS // 2
        + rng.choice([-1, 0, 0, 1, 100_000])
    )


def _random_event(
    rng: random.Random, titles: list[str], user_ids: list[int | None]
) -> dict:
    choice = rng.choice
    return {
        "artist": choice([*_ARTISTS, None]),
        "auth": choice(["Logged In", None]),
        "firstname": choice(["Ann", "ann", "", None]),
        "gender": choice(["F", "M", None]),
        "iteminsession": choice([*range(30), -1, 4095, 4096, 9000, 2**31 - 1, None]),
        "lastname": choice(["Lee", None]),
        "length": choice([*_LENGTHS, None]),
        "level": choice(["free", "free", "paid", "paid", "Paid", None]),
        "location": choice(["North", "North", "north", "South", "", " ", None]),
        "method": "PUT",
        "page": choice(_PAGES) if rng.random() < 0.3 else "NextSong",
        "registration": choice(
            [MONDAY_MS + weeks * 7 * DAY_MS - 1 for weeks in range(40)] + [None]
        ),
        "sessionid": choice([1, 1, 1, 2, 3, 2**40, None]),
        "song": "Hit" if rng.random() < 0.3 else choice([*titles, None]),
        "status": choice([200, 404, None]),
        "ts": _random_timestamp(rng),
        "useragent": choice(["player"] * 12 + ["", "ü" * 129, None]),
        "userid": HOT_USER if rng.random() < 0.33 else choice(user_ids),
    }


def _random_song(rng: random.Random, titles: list[str], num_ids: int) -> dict:
    choice = rng.choice
    return {
        "artist_id": choice([f"A{n}" for n in range(num_ids // 2)] + ["a1", "A1 "]),
        "artist_latitude": choice([None, None, 1.5, 999.0]),
        "artist_location": choice([None, "", "Town"]),
        "artist_longitude": choice([None, -2.5]),
        "artist_name": (
            choice(_ARTISTS) if rng.random() < 0.5 else f"Act {rng.randrange(40)}"
        ),
        "duration": choice([*_LENGTHS, 199.0, 201.0, None]),
        "num_songs": choice([1, None]),
        "song_id": f"S{rng.randrange(num_ids)}",
        "title": choice(titles),
        "year": choice([None, 0, -5, 5, 1999, 2000]),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
    )


def _assign_batch_dates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        row | {"batch_date": rng.choice(BATCH_DATES)}
        for row in _with_duplicates(rng, rows)
    ]


def _has_required_fields(row: dict) -> bool:
    return None not in (row["ts"], row["userid"], row["useragent"])


def _is_json_compliant(row: dict) -> bool:
    return all(
        math.isfinite(value) for value in row.values() if isinstance(value, float)
    )


def _random_repairs(
    rng: random.Random, valid_lines: list[str], first_malformed_id: int
) -> list[dict]:
    """Generate valid, malformed and blank repairs targeting malformed, valid and unknown lines."""
    line_ids = range(
        first_malformed_id - 2, first_malformed_id + len(_MALFORMED_LINES) + 2
    )
    return [
        {
            "repair_id": repair_id,
            "line_id": rng.choice(line_ids),
            "submitted_at": datetime(2021, 2, rng.randint(1, 2)),
            "raw_line": rng.choice([*valid_lines[:8], *_MALFORMED_LINES, " "]),
        }
        for repair_id in range(2 * len(line_ids))
    ]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    played_titles = _CATALOGUE_TITLES + _LATE_ARRIVING_TITLES + _MISSPELT_TITLES
    user_ids = [*range(2, 9), 0, -1, 2**40, None]
    events = _with_duplicates(
        rng, [_random_event(rng, played_titles, user_ids) for _ in range(900)]
    )
    songs = _with_duplicates(
        rng,
        [_random_song(rng, _CATALOGUE_TITLES + ["Unplayed"], 30) for _ in range(45)],
    )

    incremental_events = [
        _random_event(rng, played_titles, [*user_ids, 50, 51]) for _ in range(200)
    ]
    new_events = _assign_batch_dates(rng, incremental_events + rng.sample(events, 30))
    new_songs = [
        _random_song(rng, _LATE_ARRIVING_TITLES + ["Hit"], 40) for _ in range(15)
    ]

    log_lines = [log_line(row) for row in events[:300] if _is_json_compliant(row)]
    song_lines = [
        json.dumps(row, ensure_ascii=False) for row in songs if _is_json_compliant(row)
    ]
    return {
        "staging_events": events,
        "staging_songs": songs,
        "new_events": [
            e
            for e in new_events
            if e["batch_date"] != BATCH_DATES[1] or _has_required_fields(e)
        ],
        "new_songs": _assign_batch_dates(rng, new_songs + rng.sample(songs, 8)),
        "log_lines": lines([*log_lines[:100], ""], "logs/2021/01/clean.json")
        + lines(
            log_lines[100:] + _MALFORMED_LINES, "logs/2020/12/mixed.json", first_id=1000
        )
        + lines([" "], "logs/2020/12/blank.json", first_id=2000),
        "song_lines": lines(song_lines + _MALFORMED_LINES, "songs/a/b/all.json"),
        "log_repairs": _random_repairs(rng, log_lines, 1000 + len(log_lines[100:])),
        "song_repairs": _random_repairs(rng, song_lines, 1 + len(song_lines)),
        "erasure_requests": [
            {"userid": user_id, "requested_on": BATCH_DATES[0]}
            for user_id in (2, 2, -1, None, 404)
        ],
    }
