"""Jobs over the stored history, quote and prediction tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import forecast, history, quotes, series, splits
from barsmith.functions.time import date_numeric, day_from_numeric
from barsmith.sources.tables import load_history, load_predictions, read_table, source_rank, stored_number

DEFAULT_AS_OF = dt.date(2026, 6, 30)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def load_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history with declared types, the quote marker and the calendar day."""
    return load_history(_history(spark, data_dir))


def load_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prediction slots with placeholders turned into real nulls and numbers."""
    return load_predictions(read_table(spark, data_dir, "prediction_slots"))


def filter_bars(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "XNYS",
    start: int = 20250101,
    end: int = 20251231,
) -> DataFrame:
    """History rows of one exchange's tickers within an inclusive date range."""
    symbols = read_table(spark, data_dir, "symbols").where(F.col("exchange") == exchange)
    return history.filter_bars(_history(spark, data_dir), symbols, start, end)


def order_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row numbered in its ticker's time order, laid out by ticker and seq."""
    return history.order_bars(_history(spark, data_dir))


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last stored history row."""
    return history.latest_bar(_history(spark, data_dir))


def dedupe_history_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """History reduced to one row per ticker and day, the appended quote preferred."""
    return history.dedupe_history_days(_history(spark, data_dir))


def history_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days held by more than one history row."""
    return history.history_day_conflicts(_history(spark, data_dir))


def cumulative_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with the mean close of its ticker up to and including it."""
    h = _history(spark, data_dir)
    return series.cumulative_moving_average(
        h.select("ticker", "date_numeric", "unix_timestamp", "close", "open", "high", "low",
                 "num_of_trans", "trading_volume"),
        order=history.time_order(),
    ).select("ticker", "date_numeric", "unix_timestamp", "close", "cma")


def latest_quote(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each ticker's last-fetched quote for the ``as_of`` session."""
    return quotes.latest_quote(read_table(spark, data_dir, "quotes"), as_of)


def conform_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quote per ticker and day, in the history layout with zero markers."""
    return quotes.conform_quotes(read_table(spark, data_dir, "quotes"))


def attach_latest_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast slot with its ticker's latest open."""
    slots = read_table(spark, data_dir, "prediction_slots").select("date", "date_numeric", "ticker")
    return forecast.attach_latest_open(slots, _history(spark, data_dir)).select(
        "date", "date_numeric", "ticker", "open"
    )


# --- splits and scaling ----------------------------------------------------------


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row tagged 'train' or 'test' by time, the last 30 percent test."""
    return splits.chronological_split(_history(spark, data_dir)).select(
        "ticker", "seq", "date_numeric", "unix_timestamp", "open", "close", "split"
    )


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every ticker's train and test split."""
    return splits.split_shapes(_history(spark, data_dir))


def target_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest close per ticker and split."""
    return splits.target_range(splits.chronological_split(_history(spark, data_dir)))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of both features per ticker and split."""
    return splits.feature_moments(splits.chronological_split(_history(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both features standardized within each ticker's split."""
    return splits.standardize(splits.chronological_split(_history(spark, data_dir)))


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close scaled to [0, 1] within each ticker's split."""
    return splits.minmax_normalize(splits.chronological_split(_history(spark, data_dir)))


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE per ticker and split of the open used as a stand-in close forecast."""
    return splits.regression_error(splits.chronological_split(_history(spark, data_dir)))


def prepare_training_data(spark: SparkSession, data_dir: str, scaling: str = "per_split") -> DataFrame:
    """The model-ready table: split, standardized features, scaled target."""
    return splits.prepare_training_data(_history(spark, data_dir), scaling).select(
        "ticker", "seq", "split", "z_date", "z_open", "y", "close", "test_min", "test_max"
    )


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled model inputs of every stored forecast slot, from train statistics."""
    slots = read_table(spark, data_dir, "prediction_slots")
    return splits.forecast_inputs(slots, _history(spark, data_dir)).select(
        "ticker", "date_numeric", "open", "z_date", "z_open"
    )


# --- checks of the stored tables ----------------------------------------------------------


def missing_sessions(stored: DataFrame, symbols: DataFrame, sessions: DataFrame) -> DataFrame:
    """Days on which a ticker's exchange was open, between its first and last stored day, without a row.

    An exchange's calendar is gathered into one row, so that tickers meet it without
    one join row per day; repeated rows in any table change nothing.
    """
    days = stored.select("ticker", day_from_numeric("date_numeric").alias("day")).where("day IS NOT NULL").distinct()
    spans = days.groupBy("ticker").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendars = sessions.groupBy("exchange").agg(F.collect_set("day").alias("open_days"))
    expected = spans.join(symbols.select("ticker", "exchange").distinct(), "ticker").join(calendars, "exchange")
    between = F.filter("open_days", lambda d: (d > F.col("first")) & (d < F.col("last")))
    missing = expected.select("ticker", "exchange", F.explode(between).alias("day")).join(days, ["ticker", "day"], "left_anti")
    return missing.select("ticker", "day", "exchange", date_numeric("day").alias("date_numeric"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions missing from the nightly history, to be fetched before training."""
    return missing_sessions(*(read_table(spark, data_dir, t) for t in ("nightly_history", "symbols", "sessions")))


def score_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts beside the closes that have since arrived; a quote row's close goes before a bar's."""
    closes = (
        _history(spark, data_dir)
        .groupBy("ticker", "date_numeric")
        .agg(F.max_by("close", F.struct(source_rank(), "unix_timestamp")).alias("actual"))
    )
    slots = read_table(spark, data_dir, "prediction_slots")
    scored = slots.join(closes, ["ticker", "date_numeric"]).withColumn("predicted", stored_number(F.col("prediction")))
    return scored.select("ticker", "date_numeric", "predicted", "actual", (F.col("predicted") - F.col("actual")).alias("error"))
