"""Streaming jobs over the recorded bar topic and trade feed.

Each job streams its table from the start with a fresh checkpoint in the
session's shared folder, stops once the input is drained and returns the
final content of its sink table. The same ``run_*`` functions in
``barsmith.streaming.bars`` accept a Kafka stream (``KafkaTopic.read_stream``)
instead of the recorded files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.runtime import run_dir
from barsmith.streaming import bars as streams


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table (a Parquet file or a folder of them)."""
    return streams.read_stream_files(spark, schemas.TABLES[name], f"{data_dir.rstrip('/')}/{name}.parque[t]", max_files)


def _run(spark: SparkSession, label: str) -> streams.StreamRun:
    return streams.StreamRun(run_dir(spark, label))


def stream_replay_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar topic as a stream into bar rows, quarantining bad messages."""
    bars, _ = streams.run_bar_replay(stream_source(spark, data_dir, "bar_messages"), _run(spark, "replay"))
    return bars.read(spark)


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table a bar replay stream fills with unusable messages."""
    _, quarantine = streams.run_bar_replay(stream_source(spark, data_dir, "bar_messages"), _run(spark, "replay"))
    return quarantine.read(spark)


def stream_last_bar_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table a stream keeps: the last-arriving bar per ticker and UTC day."""
    table = streams.run_last_bar_per_day(stream_source(spark, data_dir, "bar_messages"), _run(spark, "last-bars"))
    return table.read(spark)


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close and cumulative average per ticker, kept current by a stream."""
    table = streams.run_moving_average(stream_source(spark, data_dir, "bar_messages"), _run(spark, "moving-average"))
    return table.read(spark)


def stream_trade_bars(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    """Daily bars kept current by a trade stream; late trades still update their day."""
    table, _ = streams.run_trade_bars(stream_source(spark, data_dir, "trades"), _run(spark, "trade-bars"), watermark)
    return table.read(spark)
