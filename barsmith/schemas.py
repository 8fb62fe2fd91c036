"""Declared schemas. Nothing in the package infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One daily bar as the vendor sends it: o/h/l/c prices, n trades, v volume,
# t = epoch milliseconds of the session start. n is read as a double so that
# counts written in exponent form still parse; it is narrowed to a long later.
RAW_BAR = StructType(
    [
        StructField("o", DoubleType()),
        StructField("h", DoubleType()),
        StructField("l", DoubleType()),
        StructField("c", DoubleType()),
        StructField("n", DoubleType()),
        StructField("v", DoubleType()),
        StructField("t", LongType()),
    ]
)
RAW_BARS = ArrayType(RAW_BAR)

# A REST response body.
RESPONSE_ENVELOPE = StructType(
    [
        StructField("results", RAW_BARS),
        StructField("resultsCount", StringType()),
    ]
)

TRADES = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("ticker", StringType()),
        StructField("ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("size", DoubleType()),
        StructField("venue", StringType()),
        StructField("conditions", ArrayType(StringType())),
        StructField("received_at", TimestampType()),
    ]
)

SYMBOLS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("name", StringType()),
        StructField("asset_class", StringType()),
        StructField("exchange", StringType()),
        StructField("quote_zone", StringType()),
        StructField("currency", StringType()),
        StructField("listed_on", DateType()),
        StructField("delisted_on", DateType()),
        StructField("active", BooleanType()),
    ]
)

BAR_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("ticker", StringType()),
        StructField("range_start", DateType()),
        StructField("range_end", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Kafka's row layout, as spark.read.format("kafka") returns it.
BAR_MESSAGES = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

HISTORY = StructType(
    [
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("num_of_trans", LongType()),
        StructField("trading_volume", DoubleType()),
        StructField("unix_timestamp", LongType()),
        StructField("ticker", StringType()),
        StructField("date_numeric", LongType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

QUOTES = StructType(
    [
        StructField("date", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("ticker", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# The stored prediction table as it is kept: the prediction is text.
PREDICTION_SLOTS = StructType(
    [
        StructField("date", StringType()),
        StructField("date_numeric", LongType()),
        StructField("prediction", StringType()),
        StructField("ticker", StringType()),
    ]
)

# The prediction table as this package writes it: a real number or null.
PREDICTION = StructType(
    [
        StructField("date", StringType()),
        StructField("date_numeric", LongType()),
        StructField("prediction", DoubleType()),
        StructField("ticker", StringType()),
    ]
)
PREDICTION_COLUMNS = [f.name for f in PREDICTION.fields]

# Recorded answers of the two vendors, one row per request and attempt.
VENDOR_ANSWERS = StructType(
    [
        StructField("path", StringType()),
        StructField("attempt", IntegerType()),
        StructField("ticker", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)
QUOTE_ANSWERS = StructType([f for f in VENDOR_ANSWERS.fields if f.name != "path"])

SESSIONS = StructType([StructField("exchange", StringType()), StructField("day", DateType())])

TABLES = {
    "symbols": SYMBOLS,
    "trades": TRADES,
    "bar_responses": BAR_RESPONSES,
    "bar_messages": BAR_MESSAGES,
    "daily_history": HISTORY,
    "quotes": QUOTES,
    "prediction_slots": PREDICTION_SLOTS,
    "nightly_history": HISTORY,
    "sessions": SESSIONS,
    "vendor_answers": VENDOR_ANSWERS,
    "quote_answers": QUOTE_ANSWERS,
}

# Column types to declare when a table is created over JDBC.
HISTORY_JDBC_TYPES = (
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, num_of_trans BIGINT, "
    "trading_volume DOUBLE, unix_timestamp BIGINT, ticker VARCHAR(32), date_numeric BIGINT"
)
PREDICTION_JDBC_TYPES = (
    "date VARCHAR(10), date_numeric BIGINT, prediction DOUBLE, ticker VARCHAR(32)"
)
