"""Jobs that fetch from the vendors, bring the stored history up to date with what they
answered, and compare the two bar feeds.

The jobs over a data folder play recorded answers back through the vendor source; a live
run passes its own transport to the functions that they call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import forecast as slots
from barsmith.operators import history, quotes, trades
from barsmith.operators.latest import pick_last
from barsmith.plans import forecast
from barsmith.plans.etl import DEFAULT_AS_OF, new_store
from barsmith.runtime import stored
from barsmith.schemas import HISTORY, HISTORY_COLUMNS
from barsmith.sources import responses as rest
from barsmith.sources import vendors
from barsmith.sources.tables import read_table

CHUNK_DAYS = 366
#: Recorded answers are played back until one is usable or none is left, without waiting.
REPLAY = {"max_attempts": None, "backoff_seconds": 0, "final_statuses": frozenset()}


# --- fetching ---------------------------------------------------------------------------------


def fetched_bars(plan: DataFrame, transport, store, **options) -> DataFrame:
    """Fetch every planned range and return the bars of its usable answer.

    Answers are written once, since asking again would fetch again. Ranges left without a
    usable answer go to the store's ``unanswered_ranges`` with their attempts and last status.
    """
    answers = stored(vendors.fetch_bar_answers(plan, transport, **options), "bar-answers")
    store.overwrite(vendors.unanswered(answers, vendors.BAR_REQUEST), "unanswered_ranges")
    keys = [*vendors.BAR_REQUEST, "attempt"]
    return rest.bars_of(rest.classify_responses(answers, [*keys, "http_status"]), keys)


def fetched_quotes(tickers: DataFrame, transport, store, as_of: str | dt.date, **options) -> DataFrame:
    """Fetch every ticker's quote of the ``as_of`` session, in the history layout.

    Tickers left without a usable answer go to the store's ``unanswered_tickers``.
    """
    answers = stored(vendors.fetch_quote_answers(tickers, transport, **options), "quote-answers")
    store.overwrite(vendors.unanswered(answers, vendors.QUOTE_REQUEST), "unanswered_tickers")
    return quotes.session_quotes(answers, as_of).select(*HISTORY_COLUMNS)


def _replayed_bars(spark: SparkSession, data_dir: str, symbols: DataFrame, store, as_of: str | dt.date) -> DataFrame:
    plan = rest.request_plan(symbols, as_of, chunk_days=CHUNK_DAYS)
    plan = vendors.with_recorded(plan, read_table(spark, data_dir, "vendor_answers"), "path")
    return fetched_bars(plan, vendors.RecordedAnswers(), store, **REPLAY)


def _replayed_quotes(spark: SparkSession, data_dir: str, symbols: DataFrame, store, as_of: str | dt.date) -> DataFrame:
    stocks = symbols.where(F.col("asset_class") == "stock").select("ticker")
    stocks = vendors.with_recorded(stocks, read_table(spark, data_dir, "quote_answers"), "ticker")
    return fetched_quotes(stocks, vendors.RecordedAnswers(), store, as_of, **REPLAY)


def fetch_daily_bars(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Two years of daily bars of every symbol, fetched in ranges of a year from recorded answers."""
    return _replayed_bars(spark, data_dir, read_table(spark, data_dir, "symbols"), new_store(spark, "fetched"), as_of)


def fetch_latest_quote(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every stock's quote of the ``as_of`` session, fetched from recorded answers, as history rows."""
    return _replayed_quotes(spark, data_dir, read_table(spark, data_dir, "symbols"), new_store(spark, "fetched"), as_of)


# --- keeping the stored history current --------------------------------------------------------


def refreshed_rows(stored_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per stored ticker and day: the vendor's bar if there is one, else the latest stored row.

    History and bars meet in one pick per ticker and day, so repeated rows and a hot ticker
    are trimmed before the shuffle. Equal rows aside, the pick has one outcome: a second run
    finds the rows that it would write.
    """
    known = stored_rows.select("ticker").distinct()
    vendor = rest.bars_to_history(bars).join(known, "ticker", "left_semi")
    both = stored_rows.select(*HISTORY_COLUMNS, F.lit(0).alias("from_vendor")).unionByName(vendor.withColumn("from_vendor", F.lit(1)))
    order = ["from_vendor", "unix_timestamp", "close", "open", "high", "low", "num_of_trans", "trading_volume"]
    return pick_last(both, ["ticker", "date_numeric"], [F.col(c) for c in order]).select(*HISTORY_COLUMNS)


def update_history(spark: SparkSession, answers: DataFrame, store) -> DataFrame:
    """Bring the store's history up to date in place with the vendor's answers.

    Gaps are filled, new sessions added and leftover quote rows replaced by bars. Unusable
    answers are set aside in ``answer_quarantine``. Tickers that the history lacks are not
    added. Returns the history as read back.
    """
    classified = stored(rest.classify_responses(answers, rest.ANSWER_KEYS), "answers")
    store.overwrite(classified.where("reason IS NOT NULL").drop("_bars"), "answer_quarantine")
    store.overwrite(refreshed_rows(store.read("history", HISTORY), rest.latest_answer_bars(classified)), "history")
    return store.read("history", HISTORY)


# --- the evening run ------------------------------------------------------------------------------


def forecast_run(
    spark: SparkSession, stocks: DataFrame, bars: DataFrame, quote_rows: DataFrame, store, as_of: str | dt.date, **training
) -> DataFrame:
    """Rebuild the store's history from fetched bars and quotes, then forecast every stock's close of ``as_of``.

    A day that two ranges answer keeps the later range's bar; quotes that lack a price are
    left out. Overwrites the history and prediction tables. A stock without enough history
    keeps its row with a null prediction.
    """
    daily = pick_last(bars, ["ticker", "day"], [F.col("range_start"), F.col("pos")])
    complete = quote_rows.dropna(subset=quotes.PRICE_COLUMNS)
    store.overwrite(rest.bars_to_history(daily).unionByName(complete).select(*HISTORY_COLUMNS), "history")
    rows = store.read("history", HISTORY)
    store.overwrite(slots.forecast_scaffold(stocks, as_of, 1), "prediction")
    predicted = forecast.forecast_into_store(spark, rows, store, **training)
    counts = rows.groupBy("ticker").agg(F.count("*").alias("history_rows"))
    latest = history.latest_bar(rows).select("ticker", F.col("open").alias("latest_open"))
    return (
        predicted.join(counts, "ticker", "left")
        .join(latest, "ticker", "left")
        .select("date", "date_numeric", "ticker", F.coalesce("history_rows", F.lit(0)).alias("history_rows"), "latest_open", "prediction")
    )


def stock_forecast_run(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The whole evening job for stocks, from recorded answers: fetch, rebuild the history, train and forecast."""
    store = new_store(spark, "evening")
    stocks = read_table(spark, data_dir, "symbols").where(F.col("asset_class") == "stock")
    bars = _replayed_bars(spark, data_dir, stocks, store, as_of)
    return forecast_run(spark, stocks, bars, _replayed_quotes(spark, data_dir, stocks, store, as_of), store, as_of)


# --- comparing the feeds -------------------------------------------------------------------------


def compared_bars(traded: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars made from trades beside the vendor's, one row per ticker and session that either has."""
    vendor = bars.select("ticker", "day", F.col("o").alias("vendor_open"), F.col("c").alias("vendor_close"), F.col("v").alias("vendor_volume"))
    own = traded.select("ticker", "day", *(F.col(c).alias(f"trade_{c}") for c in ("open", "close", "volume")))
    both = own.join(vendor, ["ticker", "day"], "full")
    columns = []
    for c in ("open", "close", "volume"):
        difference = F.round(F.col(f"trade_{c}") - F.col(f"vendor_{c}"), 6).alias(f"{c}_diff")
        columns += [f"trade_{c}", f"vendor_{c}", difference]
    return both.select("ticker", "day", *columns)


def trade_vs_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, close and volume from trades next to the vendor's, to find missing prints and revised bars."""
    traded = trades.session_bars(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "symbols"))
    classified = rest.classify_responses(read_table(spark, data_dir, "vendor_answers"), rest.ANSWER_KEYS)
    return compared_bars(traded, rest.latest_answer_bars(classified))
