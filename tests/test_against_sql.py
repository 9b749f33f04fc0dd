"""Compare deterministic queries with their reference SQL, executed in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from unittest.mock import patch

import pytest

from spinmart.cli import get_named_queries
from spinmart.operators import skew
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, settings

QUERIES = get_named_queries()

# Each query is compared with the SQL spec of the same name unless overridden here.
SQL_NAME_OVERRIDES = {
    "fact_songplay": "fact_rows",
    "append_new_songplays": "appended_fact_rows",
    "backfill_song_ids": "backfilled_fact_rows",
    "stream_stage_events": "accepted_log_lines",
    "stream_songplays": "fact_rows",
    "stream_dim_user": "latest_users",
    "stream_dim_time": "dim_time",
    "stream_star_schema": "rebuilt_fact_rows",
    "stream_trending_songs": "trending_songs",
    "stream_listening_sessions": "listening_sessions",
}
# Approximate queries, ML models and jobs run for their side effects are tested separately.
SIDE_EFFECT_QUERIES = {
    "daily_refresh",
    "reclaim_dropped_storage",
    "register_catalog_tables",
    "reset_warehouse",
}
QUERIES_WITHOUT_SQL = SIDE_EFFECT_QUERIES | {
    "approx_artist_listeners",
    "approx_play_length_quantiles",
    "listener_segments",
    "typed_log_numbers",
}
QUERIES_WITH_SQL = sorted(set(QUERIES) - QUERIES_WITHOUT_SQL)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset path. The edge-case dataset uses salted joins and an unusual time zone."""
    dataset_dir = request.getfixturevalue(f"{request.param}_dir")
    with ExitStack() as stack:
        if request.param == "awkward":
            timezone_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
            stack.enter_context(settings(spark, NO_BROADCAST_CONF | timezone_conf))
            # The dataset is so small that hot keys are only detected if every row is sampled.
            stack.enter_context(patch.object(skew, "SAMPLED_SHARE", 1.0))
        yield dataset_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since no single query saturates the cores."""

    def compare(name: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, SQL_NAME_OVERRIDES.get(name, name), data_dir)

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - SIDE_EFFECT_QUERIES))
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
