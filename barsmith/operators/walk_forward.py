"""Forecasts as they would have been made live: each quarter by a model of the past alone.

For every calendar quarter after a ticker's first, a new model is fitted on all rows of
earlier quarters and forecasts the quarter's rows, fed as one sequence from zero state.
Feature scaling and the target's range come from the fitted rows too, so nothing of the
quarter but its rows' own dates and opens reaches a forecast.

The growing training sets are prefixes of one series. They are cut inside the task that
holds the ticker, so no row is copied or shuffled once per quarter, and all models of a task
train in lockstep (see ``barsmith.operators.lstm``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsmith.operators import lstm
from barsmith.operators.history import with_seq
from barsmith.runtime import ship_package

SCHEMA = "ticker string, seq bigint, date_numeric bigint, open double, trained_rows bigint, actual double, predicted double"


def quarter(date_numeric: np.ndarray) -> np.ndarray:
    """Calendar quarters counted from year 0, from YYYYMMDD numbers."""
    return date_numeric // 10_000 * 4 + (date_numeric // 100 % 100 - 1) // 3


def _scaled(x: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """x in population deviations from the mean of the fitted values; 0 if these are constant."""
    if fitted.min() == fitted.max():
        return np.zeros_like(x)
    return (x - fitted.mean()) / fitted.std()


class _Model:
    """One quarter's training set and forecast rows, scaled by the training set."""

    def __init__(self, ticker: str, features: np.ndarray, close: np.ndarray, past: np.ndarray, rows: np.ndarray):
        self.ticker, self.rows, self.n = ticker, rows, len(past)
        scaled = np.column_stack([_scaled(f, f[past]) for f in features])
        self.x, self.ahead = scaled[past], scaled[rows]
        self.low, self.range = close[past].min(), np.ptp(close[past])
        self.y = (close[past] - self.low) / (self.range or 1.0)


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(parts), max(map(len, parts)), *parts[0].shape[1:]))
    for row, part in zip(out, parts):
        row[: len(part)] = part
    return out


def forecast_quarters(rows: pd.DataFrame, epochs: int, seed: int) -> pd.DataFrame:
    """The forecast rows of whole tickers. Rows without open or close train nothing; without open they get no forecast."""
    rows = rows.sort_values(["ticker", "seq"], kind="stable").reset_index(drop=True)
    quarters = quarter(rows["date_numeric"].to_numpy())
    opens, close = rows["open"].to_numpy(float), rows["close"].to_numpy(float)
    features = np.stack([rows["date_numeric"].to_numpy(float), opens])
    trained = np.full(len(rows), -1)
    models = []
    for ticker, at in rows.groupby("ticker", sort=True).indices.items():
        complete = at[np.isfinite(opens[at]) & np.isfinite(close[at])]
        starts = np.flatnonzero(np.diff(quarters[at])) + 1
        for start, end in zip(starts, [*starts[1:], len(at)]):
            # Views of one array, so a ticker with many quarters takes no more memory.
            past = complete[: np.searchsorted(complete, at[start])]
            ahead = at[start:end]
            trained[ahead] = len(past)
            ahead = ahead[np.isfinite(opens[ahead])]
            if len(past) and len(ahead):
                models.append((ticker, past, ahead))
    predicted = np.full(len(rows), np.nan)
    for at in lstm.batches(np.array([len(past) for _, past, _ in models], dtype=np.int64)):
        batch = [_Model(ticker, features, close, past, ahead) for ticker, past, ahead in (models[k] for k in at)]
        start = np.stack([lstm.initial_params(m.ticker, seed) for m in batch])
        fitted = lstm.train(start, _padded([m.x for m in batch]), _padded([m.y for m in batch]), np.array([m.n for m in batch]), epochs)
        lengths = np.array([len(m.rows) for m in batch])
        for m, out in zip(batch, lstm.run_sequences(fitted, _padded([m.ahead for m in batch]), lengths)):
            predicted[m.rows] = out[: len(m.rows)] * m.range + m.low
    out = rows.rename(columns={"close": "actual"}).assign(trained_rows=trained, predicted=predicted)
    return out[trained >= 0][[c.split()[0] for c in SCHEMA.split(", ")]]


def walk_forward(history: DataFrame, epochs: int = 100, seed: int = 0, tickers_per_group: int = lstm.MODELS_AT_ONCE) -> DataFrame:
    """One row per history row after its ticker's first quarter, with its forecast close.

    Columns: ticker, seq (position in the ticker's time order), date_numeric, open,
    trained_rows, actual (the close) and predicted. Repeated rows are kept.
    """
    ship_package(history.sparkSession)
    rows = with_seq(history).select("ticker", "seq", "date_numeric", "open", "close")

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if not b.empty]
        if frames:
            yield forecast_quarters(pd.concat(frames, ignore_index=True), epochs, seed)

    return lstm.by_ticker(rows, tickers_per_group).mapInPandas(forecast, SCHEMA)
