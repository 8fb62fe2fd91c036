"""Jobs over raw feeds: trades, vendor responses and the bar topic.

Each job takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import series, trades
from barsmith.sources import responses as rest
from barsmith.sources import topic
from barsmith.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)


# --- trades ------------------------------------------------------------------


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC bars, trade count and volume per ticker and UTC day, from trades."""
    return trades.daily_bars(read_table(spark, data_dir, "trades"))


def trade_bars_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's daily close from trades with its cumulative moving average."""
    bars = trades.daily_bars(read_table(spark, data_dir, "trades"))
    return series.cumulative_moving_average(bars.select("ticker", "day", "close"))


def quarantine_bad_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that cannot enter daily bars, and exact repeats, counted per ticker, day and reason."""
    return trades.trade_quarantine(read_table(spark, data_dir, "trades"))


def daily_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily bar as late trades revised it, so that a past state can be rebuilt."""
    return trades.daily_bar_versions(read_table(spark, data_dir, "trades"))


# --- vendor responses --------------------------------------------------------


def parse_bar_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar of every usable vendor response, with response id and position."""
    return rest.response_bars(read_table(spark, data_dir, "bar_responses"))


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor responses that cannot be used, with the first reason that applies."""
    return rest.response_quarantine(read_table(spark, data_dir, "bar_responses"))


def normalize_response_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated vendor bars in the history layout, one per ticker and day."""
    return rest.normalized_bars(read_table(spark, data_dir, "bar_responses"))


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ranges with no usable response, with attempts and the last status."""
    return rest.missing_ranges(read_table(spark, data_dir, "bar_responses"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for every range that has no usable response yet, with its attempts and last status."""
    return rest.refetch_plan(read_table(spark, data_dir, "bar_responses"))


def request_plan(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One two-year daily-bar request per symbol, ending at ``as_of``."""
    return rest.request_plan(read_table(spark, data_dir, "symbols"), as_of)


def moving_average_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative average of the last-arriving daily close per ticker, from vendor responses."""
    bars = rest.latest_response_bars(read_table(spark, data_dir, "bar_responses"))
    return series.cumulative_moving_average(bars.select("ticker", "day", F.col("c").alias("close")))


# --- the bar topic -----------------------------------------------------------


def read_bar_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded bar topic, read whole from the earliest offset."""
    return read_table(spark, data_dir, "bar_messages")


def decode_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar of every usable topic message, with its message coordinates."""
    return topic.decode_messages(read_bar_topic(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that cannot be decoded, with the first reason that applies."""
    return topic.message_quarantine(read_bar_topic(spark, data_dir))


def first_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the bars of its earliest usable message on the topic."""
    return topic.first_messages(read_bar_topic(spark, data_dir))


def last_bar_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and UTC day, the bar that arrived last on the topic."""
    return topic.last_bar_per_day(topic.decode_messages(read_bar_topic(spark, data_dir)))


def crypto_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close per ticker from the whole topic, last arrival per day, with its cumulative average."""
    last = topic.last_bar_per_day(topic.decode_messages(read_bar_topic(spark, data_dir)))
    return series.cumulative_moving_average(
        last.select("ticker", "day", "date_numeric", F.col("c").alias("close"))
    )


def price_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: each ticker's daily close and cumulative average against a 0-based step."""
    return series.price_vs_average(crypto_moving_average(spark, data_dir))
