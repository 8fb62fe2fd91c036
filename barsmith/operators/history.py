"""Operators over the stored history table.

History rows are ``(open, high, low, close, num_of_trans, trading_volume,
unix_timestamp, ticker, date_numeric)``. An appended quote row is marked by
``unix_timestamp`` 0; on its day it sorts after the vendor bar, so a day held
by both feeds keeps the quote as its last word.

Time order within a ticker is explicit: ``date_numeric``, quote rows last,
then ``unix_timestamp``, ``close`` and the remaining columns, nulls first.
Stored row order never matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.latest import pick_last
from barsmith.schemas import HISTORY_COLUMNS
from barsmith.sources.tables import source_rank


def time_order() -> list[Column]:
    """The full time order of a ticker's history rows (ties are fully equal rows)."""
    return [
        F.col("date_numeric").asc_nulls_first(),
        source_rank().asc_nulls_first(),
        F.col("unix_timestamp").asc_nulls_first(),
        F.col("close").asc_nulls_first(),
        F.col("open").asc_nulls_first(),
        F.col("high").asc_nulls_first(),
        F.col("low").asc_nulls_first(),
        F.col("num_of_trans").asc_nulls_first(),
        F.col("trading_volume").asc_nulls_first(),
    ]


def bar_order() -> list[Column]:
    """order_bars' order: date, quote last, unix_timestamp, then open..volume."""
    return [
        F.col("date_numeric").asc_nulls_first(),
        source_rank().asc_nulls_first(),
        F.col("unix_timestamp").asc_nulls_first(),
        F.col("open").asc_nulls_first(),
        F.col("high").asc_nulls_first(),
        F.col("low").asc_nulls_first(),
        F.col("close").asc_nulls_first(),
        F.col("num_of_trans").asc_nulls_first(),
        F.col("trading_volume").asc_nulls_first(),
    ]


def with_seq(history: DataFrame, order: Sequence[Column] | None = None, key: str = "ticker") -> DataFrame:
    """Add ``seq``, the 1-based position of each row in its ticker's time order."""
    w = Window.partitionBy(key).orderBy(*(order or time_order()))
    return history.withColumn("seq", F.row_number().over(w).cast("long"))


def order_bars(history: DataFrame) -> DataFrame:
    """Number every row in its ticker's order and lay rows out by ticker, then seq.

    Rows of one ticker land in one partition, sorted by ``seq``, which is the
    layout sequential per-ticker steps read.
    """
    numbered = with_seq(history, bar_order())
    return numbered.repartition("ticker").sortWithinPartitions("ticker", "seq").select(
        *HISTORY_COLUMNS, "seq"
    )


def latest_bar(history: DataFrame) -> DataFrame:
    """Each ticker's last row: the largest date_numeric, a quote row winning that day."""
    return pick_last(
        history,
        ["ticker"],
        [F.col("date_numeric"), source_rank(), F.col("unix_timestamp"), F.col("close"), F.col("open")],
    ).select(*HISTORY_COLUMNS)


def dedupe_history_days(history: DataFrame) -> DataFrame:
    """One row per ticker and date_numeric: the quote row if any, else the latest bar."""
    return pick_last(
        history,
        ["ticker", "date_numeric"],
        [source_rank(), F.col("unix_timestamp"), F.col("close"), F.col("open")],
    ).select(*HISTORY_COLUMNS)


def history_day_conflicts(history: DataFrame) -> DataFrame:
    """Ticker-days held by two or more rows, with their quote count and distinct closes."""
    return (
        history.groupBy("ticker", "date_numeric")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(source_rank()).cast("long").alias("quote_rows"),
            F.array_sort(F.collect_set("close")).alias("closes"),
        )
        .where(F.col("row_count") >= 2)
    )


def filter_bars(history: DataFrame, tickers: DataFrame, start: int, end: int) -> DataFrame:
    """History rows of the given tickers (exact match) within an inclusive YYYYMMDD range."""
    wanted = tickers.select("ticker").distinct()
    return history.where(F.col("date_numeric").between(start, end)).join(wanted, "ticker", "left_semi").select(
        *HISTORY_COLUMNS
    )
