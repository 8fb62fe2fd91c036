"""Walk-forward forecasts and day trading on them: laws, brute force and fixed parts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from barsmith import schemas
from barsmith.operators import lstm
from barsmith.operators.walk_forward import walk_forward
from barsmith.plans import forecast
from compare import duckdb_connection

DAYS = [20230103 + 100 * m + d for m in range(11) for d in range(0, 25, 5)]


def history(spark, change=None):
    """Made-up prices of three tickers; change maps (ticker, position) to another close."""
    rows = []
    for j, ticker in enumerate(("A", "B", "NEW")):
        for k, day in enumerate(DAYS if ticker != "NEW" else DAYS[-4:]):
            close = (change or {}).get((ticker, k), 20.0 + j + math.sin(k / 4 + j))
            rows.append((20.0 + j + math.cos(k / 3), 25.0, 15.0, close, 1, 1.0, 1000 + k, ticker, day))
    return spark.createDataFrame(rows[::-1], schemas.HISTORY)


def forecasts(df):
    return {(r.ticker, r.seq): r for r in df.collect()}


def test_later_closes_change_no_earlier_forecast(spark):
    first = forecasts(walk_forward(history(spark), epochs=3))
    # Position 30 is the third quarter's first row, 45 the fourth's.
    other = forecasts(walk_forward(history(spark, {("A", k): 90.0 + k for k in range(30, len(DAYS))}), epochs=3, tickers_per_group=1))
    assert set(first) == set(other) and {t for t, _ in first} == {"A", "B"}
    for (ticker, seq), row in first.items():
        same = math.isclose(row.predicted, other[ticker, seq].predicted, abs_tol=1e-9)
        assert same == (ticker == "B" or seq <= 45), (ticker, seq)


def test_a_quarters_forecasts_equal_one_model_fitted_alone(spark):
    got = forecasts(walk_forward(history(spark), epochs=4, seed=3))
    rows = sorted((r for r in history(spark).collect() if r.ticker == "B"), key=lambda r: r.date_numeric)
    past, ahead = rows[:30], rows[30:45]

    def features(of):
        columns = []
        for name in ("date_numeric", "open"):
            fitted = np.array([float(r[name]) for r in past])
            columns.append((np.array([float(r[name]) for r in of]) - fitted.mean()) / fitted.std())
        return np.stack(columns, axis=1)[None]

    close = np.array([r.close for r in past])
    y = ((close - close.min()) / np.ptp(close))[None]
    n = np.array([30])
    p, _, _ = lstm.fit(lstm.initial_params("B", 3)[None], features(past), y, n, features(past), y, n, epochs=4)
    want = lstm.run_sequences(p, features(ahead), np.array([15]))[0] * np.ptp(close) + close.min()
    assert [got["B", k].predicted for k in range(31, 46)] == pytest.approx(list(want), abs=1e-9)
    assert {got["B", k].trained_rows for k in range(31, 46)} == {30}


def test_every_row_after_the_first_quarter_is_forecast(spark, sf0001):
    got = forecast.walk_forward_forecast(spark, sf0001, epochs=1).toPandas()
    want = duckdb_connection(sf0001).sql("""
        WITH rows AS (
          SELECT ticker, close, date_numeric // 10000 * 4 + (date_numeric // 100 % 100 - 1) // 3 AS quarter,
            row_number() OVER (PARTITION BY ticker ORDER BY date_numeric, unix_timestamp = 0, unix_timestamp, close) AS seq
          FROM daily_history)
        SELECT ticker, seq, close, (SELECT count(*) FROM rows b WHERE b.ticker = a.ticker AND b.quarter < a.quarter) AS n FROM rows a
        WHERE quarter > (SELECT min(quarter) FROM rows b WHERE b.ticker = a.ticker)""").fetchall()
    assert {tuple(r) for r in got[["ticker", "seq", "actual", "trained_rows"]].itertuples(index=False)} == {tuple(r) for r in want}
    assert np.isfinite(got["predicted"]).all() and len(got) == len(want) > 0


def test_constant_and_missing_prices(spark):
    """A constant series is forecast as itself; a row without an open gets no forecast."""
    rows = [(None if k == 52 else 5.0, 5.0, 5.0, None if k == 3 else 5.0, 1, 1.0, k, "A", day) for k, day in enumerate(DAYS)]
    got = forecasts(walk_forward(spark.createDataFrame(rows, schemas.HISTORY), epochs=1))
    assert {r.predicted for (_, seq), r in got.items() if seq != 53} == {5.0}
    assert got["A", 53].predicted is None and got["A", 20].trained_rows == 14
    assert walk_forward(spark.createDataFrame([], schemas.HISTORY), epochs=1).collect() == []


def test_day_trades_spread_the_value_over_the_days_purchases(spark):
    rng = np.random.default_rng(1)
    rows = [(t, 20240100 + d, float(o), float(a), float(p)) for d in range(1, 20) for t in "ABCD" for o, a, p in [rng.uniform(1, 9, 3)]]
    rows += [("E", 20240105, 0.0, 1.0, 2.0), ("F", 20240130, 3.0, 4.0, 1.0)]
    names = ["ticker", "date_numeric", "open", "actual", "predicted"]
    got = forecast.day_trades(spark.createDataFrame(rows, names)).toPandas().set_index(["ticker", "date_numeric"])
    value = 1.0
    for day, of in pd.DataFrame(rows, columns=names).groupby("date_numeric"):
        bought = of[(of["open"] > 0) & (of["predicted"] > of["open"])]
        value *= 1 + ((bought["actual"] - bought["open"]) / bought["open"]).mean() if len(bought) else 1
        for r in of.itertuples():
            row = got.loc[(r.ticker, day)]
            assert row["bought"] == (r.Index in bought.index) and math.isclose(row["equity"], value, rel_tol=1e-9)
            assert math.isclose(row["gain"], (r.actual - r.open) / r.open if row["bought"] else 0.0)
