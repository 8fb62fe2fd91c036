"""Forecast slots: the placeholder rows a forecast fills in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.time import as_date, date_numeric
from barsmith.operators.history import latest_bar
from barsmith.schemas import PREDICTION_COLUMNS


def forecast_scaffold(tickers: DataFrame, as_of: str | dt.date, horizon: int = 1) -> DataFrame:
    """One row per ticker and calendar day from ``as_of`` over ``horizon`` days.

    Weekends are included; the prediction is a real null. Nothing depends on
    the clock or the session time zone.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    start = F.lit(as_date(as_of))
    days = F.sequence(start, F.date_add(start, horizon - 1))
    slots = tickers.select("ticker", F.explode(days).alias("_day"))
    return slots.select(
        F.date_format("_day", "yyyy-MM-dd").alias("date"),
        date_numeric("_day").alias("date_numeric"),
        F.lit(None).cast("double").alias("prediction"),
        "ticker",
    )


def attach_latest_open(slots: DataFrame, history: DataFrame) -> DataFrame:
    """Every slot with its ticker's latest stored open (null without history).

    Every horizon row of a ticker gets the same open.
    """
    latest = latest_bar(history).select("ticker", "open")
    return slots.join(latest, "ticker", "left")


def fill_predictions(slots: DataFrame, scores: DataFrame) -> DataFrame:
    """Put per-(ticker, date_numeric) predictions into the slots, keeping every slot row."""
    return slots.drop("prediction").join(
        scores.select("ticker", "date_numeric", "prediction"), ["ticker", "date_numeric"], "left"
    ).select(*PREDICTION_COLUMNS)
