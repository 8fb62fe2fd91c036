"""The second vendor's intraday quotes.

A quote row is the day's bar so far, fetched during the session; a session
may be fetched several times and the latest fetch carries the latest prices.
The quote day is the calendar date of ``date`` in the exchange's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from barsmith.functions.payloads import nan_to_null, parse_one
from barsmith.functions.time import as_date, date_numeric, local_day
from barsmith.operators.latest import pick_last

QUOTE_ZONE = "America/New_York"
PRICE_COLUMNS = ["open", "high", "low", "close"]
NUMBER_FIELDS = ["Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
#: One session of an answer; Date is the session's midnight with the exchange's offset.
ANSWERED_QUOTE = StructType([StructField("Date", StringType()), *(StructField(f, DoubleType()) for f in NUMBER_FIELDS)])


def answered_quotes(answers: DataFrame) -> DataFrame:
    """One row per session in the usable answers of ``vendors.fetch_quote_answers``.

    Columns: ticker, fetched_at, pos (0-based), session (the date as sent), and the quote's
    numbers. The bare token NaN stands for a missing number.
    """
    sessions = F.when(F.col("usable"), parse_one(F.col("body"), ArrayType(ANSWERED_QUOTE), "[]"))
    rows = answers.select("ticker", "fetched_at", F.posexplode_outer(sessions).alias("pos", "_quote")).where("_quote IS NOT NULL")
    numbers = (nan_to_null(F.col("_quote")[f]).alias(f.lower().replace(" ", "_")) for f in NUMBER_FIELDS)
    return rows.select("ticker", "fetched_at", "pos", F.col("_quote")["Date"].alias("session"), *numbers)


def quotes_of_answers(answers: DataFrame) -> DataFrame:
    """The sessions of fetched answers in the quotes layout."""
    return answered_quotes(answers).select(
        F.try_to_timestamp("session").alias("date"),
        *PRICE_COLUMNS,
        F.col("volume").cast("long"),
        "dividends",
        "stock_splits",
        "ticker",
        "fetched_at",
    )


def session_quotes(answers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per ticker the quote of the ``as_of`` session in the history layout; its last one if several.

    The session is the date as the vendor wrote it. A ticker whose answer is empty or of an
    older session has no row.
    """
    day = as_date(as_of)
    current = answered_quotes(answers).where(F.substring("session", 1, 10) == day.isoformat())
    return to_history(pick_last(current, ["ticker"], [F.col("pos")]).withColumn("quote_day", F.lit(day)))


def latest_quotes(quotes: DataFrame, zone: str = QUOTE_ZONE) -> DataFrame:
    """One quote per ticker and quote day, from its latest fetch; NaN read as null."""
    dated = quotes.withColumn("quote_day", local_day("date", zone))
    latest = pick_last(dated, ["ticker", "quote_day"], [F.col("fetched_at")])
    return latest.withColumns(
        {c: nan_to_null(F.col(c)) for c in [*PRICE_COLUMNS, "dividends", "stock_splits"]}
    )


def latest_quote(quotes: DataFrame, as_of: str | dt.date, zone: str = QUOTE_ZONE) -> DataFrame:
    """Each ticker's last-fetched quote for the ``as_of`` session."""
    day = as_date(as_of)
    on_day = quotes.where(local_day("date", zone) == F.lit(day))
    return latest_quotes(on_day, zone).select(
        "ticker", "date", *PRICE_COLUMNS, "volume", "dividends", "stock_splits", "fetched_at"
    )


def conform_quotes(quotes: DataFrame, zone: str = QUOTE_ZONE) -> DataFrame:
    """Latest quote per ticker and day in the history layout.

    Trade count, volume and timestamp are set to 0, the marker of an appended
    quote row in the history table; volume, dividends and splits are dropped.
    """
    return to_history(latest_quotes(quotes, zone))


def to_history(latest: DataFrame) -> DataFrame:
    return latest.select(
        *PRICE_COLUMNS,
        F.lit(0).cast("long").alias("num_of_trans"),
        F.lit(0.0).alias("trading_volume"),
        F.lit(0).cast("long").alias("unix_timestamp"),
        "ticker",
        date_numeric("quote_day").alias("date_numeric"),
    )
