"""Test conversion of epoch milliseconds to timezone-naive timestamps and calendar fields."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spinmart.functions import clock
from tests.support import settings, table

EPOCH = datetime(1970, 1, 1)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Chatham"])
def test_event_time_truncates_toward_zero_in_any_session_time_zone(spark, zone):
    expected = {
        1541121934796: datetime(2018, 11, 2, 1, 25, 34),
        # This time falls in New York's daylight saving time gap.
        1615689000000: datetime(2021, 3, 14, 2, 30),
        -1500: datetime(1969, 12, 31, 23, 59, 59),
        -999: EPOCH,
        999: EPOCH,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = table(
            spark, "ts bigint", [(ts,) for ts in (*expected, None)]
        ).select("ts", clock.event_time().alias("time"), clock.event_date())
        actual = {ts: (time, date) for ts, time, date in timestamps_df.collect()}
    assert dict(timestamps_df.dtypes)["time"] == "timestamp_ntz"
    assert actual.pop(None) == (None, None)
    assert actual == {ts: (time, time.date()) for ts, time in expected.items()}


def test_calendar_fields_match_standard_library_across_year_boundaries(spark):
    epoch_ms_df = spark.range(
        -800 * clock.DAY_MS, 4000 * clock.DAY_MS, 19 * clock.HOUR_MS
    )
    fields = clock.calendar_fields(clock.event_time("id"))
    fields["monday"] = clock.week_start(clock.event_date("id"))
    for row in epoch_ms_df.withColumns(fields).collect():
        time = EPOCH + timedelta(milliseconds=row.id)
        assert datetime(row.year, row.month, row.day, row.hour) == time
        assert (row.week, row.weekday) == (
            time.isocalendar().week,
            time.isoweekday() % 7,
        )
        assert row.monday == time.date() - timedelta(days=time.weekday())


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [2**63 - 1, -(2**63), 2**53 + 1, -8, -7, -1, 0, 6, 7]
    df = table(spark, "n bigint", [(n,) for n in values])
    quotients = dict(df.select("n", clock.floor_div(F.col("n"), 7)).collect())
    assert quotients == {n: n // 7 for n in values}
