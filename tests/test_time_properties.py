"""Time conversions against Python's calendar arithmetic on random values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.functions.time import date_numeric, day_from_numeric, epoch_ms_to_day, local_day, utc_day

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# Milliseconds from 0001-01-01 through 9999-12-31, the range Spark dates cover.
MS = st.integers(min_value=-62_135_596_800_000, max_value=253_402_300_799_999)


@settings(max_examples=5, deadline=None)
@given(st.lists(MS, min_size=50, max_size=50))
def test_epoch_days_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t long")
    got = [
        (r["day"], r["num"])
        for r in df.select(
            epoch_ms_to_day("t").alias("day"), date_numeric(epoch_ms_to_day("t")).alias("num")
        ).collect()
    ]
    want = []
    for v in values:
        day = (EPOCH + dt.timedelta(milliseconds=v)).date()
        want.append((day, day.year * 10000 + day.month * 100 + day.day))
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800_000_000), min_size=50, max_size=50))
def test_instant_days_match_python(spark, micros):
    from zoneinfo import ZoneInfo

    ny = ZoneInfo("America/New_York")
    df = spark.createDataFrame([(m,) for m in micros], "us long").select(F.timestamp_micros("us").alias("ts"))
    got = [(r["u"], r["n"]) for r in df.select(utc_day("ts").alias("u"), local_day("ts", "America/New_York").alias("n")).collect()]
    want = []
    for m in micros:
        instant = EPOCH + dt.timedelta(microseconds=m)
        want.append((instant.date(), instant.astimezone(ny).date()))
    assert got == want


def test_numeric_days_round_trip(spark):
    rows = [(20240229,), (20230229,), (20261231,), (101,), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "n long").select(day_from_numeric("n")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2026, 12, 31), None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 3, 1), max_value=dt.date(2999, 12, 31)), min_size=30, max_size=30))
def test_lookback_start_matches_calendar_months(spark, days):
    import calendar

    from barsmith.functions.time import lookback_start

    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(lookback_start(F.col("d"), 24)).collect()]
    want = []
    for d in days:
        year = d.year - 2
        want.append(dt.date(year, d.month, min(d.day, calendar.monthrange(year, d.month)[1])))
    assert got == want
