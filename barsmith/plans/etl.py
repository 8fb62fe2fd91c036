"""Jobs that maintain the stored tables: the history ETL, the forecast scaffold,
history overwrites, prediction write-backs and publishing bars to the topic.

Stored tables live in a store (``ParquetStore`` or ``JdbcStore``). Every
overwrite goes through staged rows, so a job may rewrite the table it read
and a rerun leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.payloads import parse_bars
from barsmith.functions.time import as_date, local_day, lookback_start
from barsmith.operators import forecast, history, quotes, series
from barsmith.runtime import run_dir
from barsmith.schemas import BAR_RESPONSES, HISTORY, HISTORY_COLUMNS, PREDICTION, PREDICTION_COLUMNS, QUOTES
from barsmith.sources import responses as rest
from barsmith.sources import topic
from barsmith.sources.tables import ParquetStore, read_table, stage

DEFAULT_AS_OF = dt.date(2026, 6, 30)
TOPIC = "bars.crypto.daily"


def new_store(spark: SparkSession, label: str = "store") -> ParquetStore:
    """A fresh Parquet store in the session's shared folder."""
    return ParquetStore(spark, run_dir(spark, label))


# --- the stock history ETL -------------------------------------------------------------


def history_rows(
    bar_responses: DataFrame,
    quote_rows: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    months: int = 24,
    zone: str = quotes.QUOTE_ZONE,
    classified: DataFrame | None = None,
) -> DataFrame:
    """The rows of the history table: vendor bars plus today's quote per ticker.

    Bars come from usable responses, one per ticker and UTC day (last arrival
    wins), within ``months`` before ``as_of`` through ``as_of``. Each ticker
    that has a response then gets its latest quote of the ``as_of`` session
    appended as a quote row (count, volume and timestamp 0). A day present in
    both feeds gives two rows. ``classified`` may pass responses already run
    through ``classify_responses``, so bodies are parsed once.
    """
    day = as_date(as_of)
    if classified is None:
        classified = rest.classify_responses(bar_responses)
    bars = rest.latest_of(rest.bars_of(classified)).where(
        F.col("day").between(lookback_start(day, months), F.lit(day))
    )
    tickers = bar_responses.select("ticker").distinct()
    quote = quotes.latest_quotes(
        quote_rows.where(local_day("date", zone) == F.lit(day)), zone
    ).join(tickers, "ticker", "left_semi")
    return rest.bars_to_history(bars).unionByName(quotes.to_history(quote)).select(*HISTORY_COLUMNS)


def run_history_etl(
    spark: SparkSession,
    bar_responses: DataFrame,
    quote_rows: DataFrame,
    store,
    as_of: str | dt.date = DEFAULT_AS_OF,
    horizon: int = 1,
) -> DataFrame:
    """Overwrite the store's history and prediction tables from the two feeds.

    Also writes the unusable responses to ``response_quarantine``. Returns
    the history table as read back from the store.
    """
    # Bodies are parsed once: the classified responses are staged in the
    # shared folder and both the quarantine and the history read them.
    classified = stage(spark, rest.classify_responses(bar_responses), run_dir(spark, "responses"))
    store.overwrite(rest.quarantine_of(classified), "response_quarantine")
    store.overwrite(history_rows(bar_responses, quote_rows, as_of, classified=classified), "history")
    tickers = bar_responses.select("ticker").distinct()
    store.overwrite(forecast.forecast_scaffold(tickers, as_of, horizon), "prediction")
    return store.read("history", HISTORY)


def stock_history_etl(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """History table from vendor responses and quotes, plus the forecast placeholder table."""
    return run_history_etl(
        spark,
        read_table(spark, data_dir, "bar_responses"),
        read_table(spark, data_dir, "quotes"),
        new_store(spark),
        as_of,
    )


# --- other stored-table jobs --------------------------------------------------------------


def forecast_scaffold(
    spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF, horizon: int = 3
) -> DataFrame:
    """Forecast placeholder rows for every symbol over ``horizon`` days, written as the prediction table."""
    store = new_store(spark)
    symbols = read_table(spark, data_dir, "symbols")
    store.overwrite(forecast.forecast_scaffold(symbols, as_of, horizon), "prediction")
    return store.read("prediction", PREDICTION)


def overwrite_history(spark: SparkSession, rows: DataFrame, store) -> DataFrame:
    """Replace the store's history table with ``rows``; returns it as read back."""
    store.overwrite(rows.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY.fields]), "history")
    return store.read("history", HISTORY)


def overwrite_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored history rows into a history table, replacing its contents."""
    return overwrite_history(spark, read_table(spark, data_dir, "daily_history"), new_store(spark))


def write_back_naive_forecast(spark: SparkSession, history_df: DataFrame, store) -> DataFrame:
    """Fill the store's prediction table with the latest close and overwrite it in place.

    The stand-in forecast of a slot is the close of its ticker's latest
    history row (null without history). The rows are staged before the
    overwrite, so the table keeps every row although it is both read and
    written.
    """
    slots = store.read("prediction", PREDICTION)
    latest = history.latest_bar(history_df).select("ticker", F.col("close").alias("prediction"))
    filled = slots.drop("prediction").join(latest, "ticker", "left").select(*PREDICTION_COLUMNS)
    store.overwrite(filled, "prediction")
    return store.read("prediction", PREDICTION)


# --- publishing bars to the topic -------------------------------------------------------------


def publish_bars(bar_responses: DataFrame, sink) -> None:
    """Publish each ticker's de-duplicated vendor bars as one keyed message."""
    bars = rest.latest_response_bars(bar_responses)
    sink.publish(topic.encode_messages(bars))


def published_summary(messages: DataFrame) -> DataFrame:
    """What a topic holds per message: ticker, bar count, first and last t, value text."""
    m = messages.select(
        F.col("key").cast("string").alias("ticker"), F.col("value").cast("string").alias("value")
    )
    ts = F.transform(parse_bars(F.col("value")), lambda b: b["t"])
    return m.select(
        "ticker",
        F.size(ts).cast("int").alias("n_bars"),
        F.array_min(ts).alias("first_t"),
        F.array_max(ts).alias("last_t"),
        "value",
    )


def publish_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish vendor bars to a topic, one keyed message per ticker, and read the topic back."""
    sink = topic.ParquetTopic(f"{run_dir(spark, 'topic')}/{TOPIC}", TOPIC)
    publish_bars(read_table(spark, data_dir, "bar_responses"), sink)
    return published_summary(sink.read(spark))


def average_through_topic(spark: SparkSession, bar_responses: DataFrame, sink) -> DataFrame:
    """Publish vendor bars to a topic, read the whole topic back and average the daily closes.

    ``bar_responses`` may be recorded responses or fresh ones from
    ``vendors.fetch_daily_bars``; ``sink`` is a ``ParquetTopic`` or a
    ``KafkaTopic``. Each ticker's de-duplicated bars go out as one keyed
    message; the topic is read from the earliest offset, the last-arriving bar
    per day is kept and its close averaged over the ticker's days so far.
    """
    publish_bars(bar_responses, sink)
    last = topic.last_bar_per_day(topic.decode_messages(sink.read(spark), null_prices=True))
    return series.cumulative_moving_average(last.select("ticker", "day", F.col("c").alias("close")))


def moving_average_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars through the topic to each ticker's daily close and cumulative average.

    The round trip changes no row, so the result equals the average computed
    straight from the responses.
    """
    sink = topic.ParquetTopic(f"{run_dir(spark, 'topic')}/{TOPIC}", TOPIC)
    return average_through_topic(spark, read_table(spark, data_dir, "bar_responses"), sink)


def fetch_and_load_history(
    spark: SparkSession,
    symbols: DataFrame,
    bar_transport,
    quote_transport,
    store,
    as_of: str | dt.date = DEFAULT_AS_OF,
    chunk_days: int | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Fetch two years of daily bars and today's quotes, then rebuild the stored tables.

    Requests are planned from ``symbols`` (optionally in date chunks), fetched
    on executors through ``bar_transport`` with retries, and kept in the store
    as ``bar_responses`` (every attempt, for audits and refetch plans); stock
    tickers' quotes come through ``quote_transport``. The history and
    prediction tables are then rebuilt as ``run_history_etl`` does.
    """
    from barsmith.sources import vendors

    plan = rest.request_plan(symbols, as_of, chunk_days=chunk_days)
    store.overwrite(vendors.fetch_daily_bars(plan, bar_transport, max_attempts=max_attempts), "bar_responses")
    responses = store.read("bar_responses", BAR_RESPONSES)
    stocks = symbols.where(F.col("asset_class") == "stock").select("ticker")
    store.overwrite(vendors.fetch_latest_quotes(stocks, quote_transport), "quotes")
    return run_history_etl(spark, responses, store.read("quotes", QUOTES), store, as_of)
