"""History ordering, splits and running means against a brute-force computation on random rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import history, series, splits

# Made-up history rows from tiny domains: repeats, quote rows (unix_timestamp 0)
# on days that also have a bar, and null counts all occur often.
ROW = st.tuples(
    st.sampled_from([1.0, 2.0]),  # open
    st.just(3.0),  # high
    st.just(0.5),  # low
    st.sampled_from([1.0, 1.5, 2.0]),  # close
    st.sampled_from([None, 0, 5]),  # num_of_trans
    st.sampled_from([0.0, 10.0]),  # trading_volume
    st.sampled_from([0, 1000, 2000]),  # unix_timestamp
    st.sampled_from(["AAA", "BBB"]),  # ticker
    st.sampled_from([20240101, 20240102, 20240103]),  # date_numeric
)


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def order_key(r):
    o, h, l, c, n, v, u, _, d = r
    return (d, u == 0, u, c, o, h, l, _nulls_first(n), v)


def brute_force(rows):
    split_rows, cma_rows = [], []
    for ticker in {r[7] for r in rows}:
        ordered = sorted((r for r in rows if r[7] == ticker), key=order_key)
        n = len(ordered)
        test = (3 * n + 9) // 10
        total = 0.0
        for seq, r in enumerate(ordered, start=1):
            split_rows.append((ticker, seq, r[8], r[6], r[0], r[3], "test" if seq > n - test else "train"))
            total += r[3]
            cma_rows.append((ticker, r[8], r[6], r[3], total / seq))
    return sorted(split_rows), sorted(cma_rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30), st.lists(st.integers(0, 29), max_size=8))
def test_split_and_running_mean_match_brute_force(spark, rows, copies):
    rows = rows + [rows[i % len(rows)] for i in copies]
    df = spark.createDataFrame(rows, schemas.HISTORY).repartition(3)
    want_split, want_cma = brute_force(rows)
    got_split = splits.chronological_split(df).select(
        "ticker", "seq", "date_numeric", "unix_timestamp", "open", "close", "split"
    )
    assert sorted(map(tuple, got_split.collect())) == want_split
    cma = series.cumulative_moving_average(df, order=history.time_order()).select(
        "ticker", "date_numeric", "unix_timestamp", "close", "cma"
    )
    assert sorted(map(tuple, cma.collect())) == want_cma
    latest = {r["ticker"]: (r["date_numeric"], r["unix_timestamp"] == 0) for r in history.latest_bar(df).collect()}
    for ticker, (day, is_quote) in latest.items():
        days = [r for r in rows if r[7] == ticker]
        last_day = max(r[8] for r in days)
        assert day == last_day
        assert is_quote == any(r[6] == 0 for r in days if r[8] == last_day)
    deduped = history.dedupe_history_days(df).groupBy("ticker", "date_numeric").count()
    assert deduped.where(F.col("count") > 1).count() == 0
