"""Refreshing a stored history, and comparing the two bar feeds, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barsmith import schemas
from barsmith.operators import trades
from barsmith.plans import oracles, vendor
from barsmith.sources import responses as rest
from barsmith.sources.tables import ParquetStore, read_table
from compare import diff, duckdb_connection, spark_rows

DAY_MS = 86_400_000
T0 = 1719792000000  # 2024-07-01 UTC


def answer(ticker, attempt, bars, status=200, path="a"):
    results = [{"o": c, "h": c, "l": c, "c": c, "v": 5, "t": T0 + k * DAY_MS} for k, c in bars]
    return path, attempt, ticker, status, json.dumps({"results": results})


def stored_row(ticker, k, close, t=None):
    return close, close, close, close, 1, 1.0, T0 + k * DAY_MS if t is None else t, ticker, 20240701 + k


def test_stored_history_is_refreshed_in_place(spark, sf001, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    store.overwrite(read_table(spark, sf001, "nightly_history"), "history")
    answers = read_table(spark, sf001, "vendor_answers")
    before = {(r.ticker, r.date_numeric) for r in store.read("history", schemas.HISTORY).collect()}
    first = vendor.update_history(spark, answers, store)
    assert diff(first, duckdb_connection(sf001), oracles.REFRESH_HISTORY) is None
    rows = sorted(spark_rows(first, schemas.HISTORY_COLUMNS), key=repr)
    assert before <= {(r[7], r[8]) for r in rows} and len({(r[7], r[8]) for r in rows}) == len(rows)
    again = vendor.update_history(spark, answers, store)
    assert sorted(spark_rows(again, schemas.HISTORY_COLUMNS), key=repr) == rows
    aside = store.read("answer_quarantine", "path string, attempt int, ticker string, http_status int, reason string")
    bad = answers.join(rest.classify_responses(answers, rest.ANSWER_KEYS).where("reason IS NULL"), ["path", "attempt"], "left_anti")
    assert aside.count() == bad.count() > 0


def test_bars_replace_quotes_and_gaps_but_add_no_ticker(spark, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    kept = [stored_row("A", 0, 1.0), stored_row("A", 1, 2.0, t=0), stored_row("A", 3, 4.0, t=0), stored_row("A", 3, 4.5), stored_row("B", 0, 7.0)]
    store.overwrite(spark.createDataFrame(kept + kept[:1] * 50, schemas.HISTORY), "history")
    answers = [answer("A", 1, [(1, 20.0), (2, 30.0)]), answer("A", 2, [(2, 31.0), (2, 32.0)]), answer("A", 3, [(0, 99.0)], status=500), answer("NEW", 1, [(0, 5.0)])]
    got = vendor.update_history(spark, spark.createDataFrame(answers, schemas.VENDOR_ANSWERS), store).collect()
    assert sorted((r.ticker, r.date_numeric, r.close) for r in got) == [
        ("A", 20240701, 1.0), ("A", 20240702, 20.0), ("A", 20240703, 32.0), ("A", 20240704, 4.5), ("B", 20240701, 7.0)
    ]
    assert store.read("history", schemas.HISTORY).count() == 5


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_feeds_meet_by_session(spark, zone):
    """A late New York print belongs to its local day; either side may lack a session."""
    def trade(n, ticker, day, hour, price, size=1.0):
        return n, ticker, dt.datetime(2024, 7, day, hour, 20, tzinfo=dt.timezone.utc), price, size, None, ["x"], dt.datetime(2024, 7, 9, tzinfo=dt.timezone.utc)

    prints = [
        trade(1, "N", 1, 14, 10.0), trade(2, "N", 2, 2, 11.0, 2.0), trade(2, "N", 2, 2, 11.0, 2.0), trade(3, "N", 2, 15, 12.0, None),
        trade(4, "N", 2, 16, -1.0), trade(5, "U", 2, 2, 5.0), trade(6, "U", 1, 23, 4.0),
    ]
    symbols = [("N", None, "stock", "XNYS", "America/New_York", "USD", dt.date(2000, 1, 3), None, True)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        traded = trades.session_bars(spark.createDataFrame(prints, schemas.TRADES), spark.createDataFrame(symbols, schemas.SYMBOLS))
        answers = spark.createDataFrame([answer("N", 1, [(0, 10.5), (4, 13.0)])], schemas.VENDOR_ANSWERS)
        bars = rest.latest_answer_bars(rest.classify_responses(answers, rest.ANSWER_KEYS))
        got = vendor.compared_bars(traded, bars).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r.ticker, r.day.day, r.trade_open, r.trade_close, r.trade_volume, r.vendor_close, r.close_diff, r.volume_diff) for r in got) == [
        ("N", 1, 10.0, 11.0, 3.0, 10.5, 0.5, -2.0), ("N", 2, 12.0, 12.0, None, None, None, None), ("N", 5, None, None, None, 13.0, None, None),
        ("U", 1, 4.0, 4.0, 1.0, None, None, None), ("U", 2, 5.0, 5.0, 1.0, None, None, None),
    ]


def test_a_stock_without_answers_changes_no_other(spark, scratch_dir):
    """Made-up bars and quotes: one stock has both, one a quote alone, one nothing."""
    stocks = spark.createDataFrame([("A",), ("Q",), ("NONE",)], "ticker string")
    day = dt.date(2024, 7, 1)
    bars = [("A", start, k, float(k + start.month), 9.0, 1.0, 5.0 + k, 1, 1.0, T0 + k * DAY_MS, day + dt.timedelta(k))
            for start in (dt.date(2024, 1, 1), dt.date(2024, 2, 1)) for k in range(8)]
    quoted = [(6.0, 6.0, 6.0, 6.0, 0, 0.0, 0, "A", 20240709), (7.0, 7.0, 7.0, 7.0, 0, 0.0, 0, "Q", 20240709), (None, 7.0, 7.0, 7.0, 0, 0.0, 0, "NONE", 20240709)]

    def run(quotes, name):
        fetched = spark.createDataFrame(bars, "ticker string, range_start date, pos int, o double, h double, l double, c double, n long, v double, t long, day date")
        store = ParquetStore(spark, f"{scratch_dir}/{name}")
        out = vendor.forecast_run(spark, stocks, fetched, spark.createDataFrame(quotes, schemas.HISTORY), store, "2024-07-09", epochs=2)
        assert store.read("history", schemas.HISTORY).where("ticker = 'A'").agg({"open": "min"}).first()[0] == 2.0
        return {r.ticker: r for r in out.collect()}

    got = run(quoted, "all")
    assert {t: (r.history_rows, r.latest_open, r.prediction is None) for t, r in got.items()} == {
        "A": (9, 6.0, False), "Q": (1, 7.0, True), "NONE": (0, None, True)
    }
    assert run(quoted[:1], "one")["A"] == got["A"]


def test_evening_run_covers_every_stock(spark, sf0001):
    got = vendor.stock_forecast_run(spark, sf0001).collect()
    stocks = {r.ticker for r in read_table(spark, sf0001, "symbols").where("asset_class = 'stock'").collect()}
    assert {r.ticker for r in got} == stocks and len(got) == len(stocks)
    assert all((r.prediction is not None) == (r.history_rows > 1) for r in got)
