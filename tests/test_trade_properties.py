"""daily_bars and the trade quarantine against a brute-force computation on random trades."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith import schemas
from barsmith.operators import trades

BASE = dt.datetime(2024, 3, 1, 22, 0, tzinfo=dt.timezone.utc)

# Made-up trades drawn from tiny domains so that exact copies, shared
# (ts, trade_id) pairs and day boundaries occur often.
TRADE = st.tuples(
    st.integers(1, 4),  # trade_id
    st.sampled_from(["AAA", "aaa", "BBB"]),  # ticker
    st.integers(0, 6).map(lambda h: BASE + dt.timedelta(hours=h)),  # ts, crossing midnight UTC
    st.sampled_from([None, -1.0, 0.0, 1.5, 2.25, 10.0]),  # price
    st.sampled_from([None, 1.0, 2.5]),  # size
    st.sampled_from([None, "X", "Q"]),  # venue
    st.sampled_from([None, [], ["I"]]),  # conditions
    st.just(BASE),  # received_at
)


def _frozen(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def brute_force_bars(rows):
    distinct = {_frozen(r) for r in rows if r[3] is not None and r[3] > 0}
    days = defaultdict(list)
    for r in distinct:
        days[(r[1], r[2].astimezone(dt.timezone.utc).date())].append(r)
    out = {}
    for key, group in days.items():
        ordered = sorted(group, key=lambda r: (r[2], r[0], r[3]))
        sizes = [r[4] for r in group if r[4] is not None]
        out[key] = (
            ordered[0][3],
            max(r[3] for r in group),
            min(r[3] for r in group),
            ordered[-1][3],
            len(group),
            sum(sizes) if sizes else None,
        )
    return out


def brute_force_quarantine(rows):
    counts = Counter(_frozen(r) for r in rows)
    out = Counter()
    for r, n in counts.items():
        day = r[2].astimezone(dt.timezone.utc).date()
        if r[3] is None:
            out[(r[1], day, "no_price")] += n
        elif r[3] <= 0:
            out[(r[1], day, "bad_price")] += n
        if n > 1:
            out[(r[1], day, "repeat")] += n - 1
    return dict(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(TRADE, min_size=1, max_size=40), st.lists(st.integers(0, 39), max_size=10))
def test_daily_bars_and_quarantine_match_brute_force(spark, rows, copies):
    rows = rows + [rows[i % len(rows)] for i in copies]
    df = spark.createDataFrame(rows, schemas.TRADES).repartition(3)
    got = {
        (r["ticker"], r["day"]): (r["open"], r["high"], r["low"], r["close"], r["trades"], r["volume"])
        for r in trades.daily_bars(df).collect()
    }
    assert got == brute_force_bars(rows)
    quarantined = {(r["ticker"], r["day"], r["reason"]): r["rows"] for r in trades.trade_quarantine(df).collect()}
    assert quarantined == brute_force_quarantine(rows)
