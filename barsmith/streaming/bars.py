"""Streaming jobs over the bar topic and the trade feed.

Every job reads its source from the start with a fresh checkpoint, runs with
``trigger(availableNow=True)`` so it stops by itself once the input is
drained, and resumes from its checkpoint after a stop without loss or
repeats. Outputs go to ``barsmith.streaming.tables`` sinks.

A ``StreamRun`` may instead carry a processing-time trigger to keep running.

* ``run_bar_replay`` - decode every message into bar rows and divert
  unusable messages to a quarantine table, in one pass; a bad message never
  stops the stream.
* ``run_last_bar_per_day`` - a stateful aggregation keeps, per ticker and
  UTC day, the bar that arrived last; no watermark, so a bar of any age
  still revises its day. Changed keys are upserted into a bar table.
* ``run_moving_average`` - the same state, one entry per ticker and day, feeds a
  table of closes that is read with its cumulative averages.
* ``run_trade_bars`` - trades de-duplicated across micro-batches and rolled
  up to daily bars; an optional watermark bounds state and drops (and counts)
  trades later than it.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from barsmith.functions.payloads import usable_bars
from barsmith.functions.time import date_numeric, utc_day
from barsmith.operators import series
from barsmith.operators.trades import TRADE_COLUMNS
from barsmith.sources import topic
from barsmith.streaming.tables import AppendTable, UpsertTable


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and output tables, and how it runs.

    Without ``trigger`` the job drains what is available and stops (scheduled
    runs, replays). With a trigger such as ``{"processingTime": "1 minute"}``
    it keeps running; the started query is kept in ``query``.
    """

    base: str
    trigger: dict | None = None
    query: object = None

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.base}/{name}"


def _start(writer, run: StreamRun):
    writer = writer.option("checkpointLocation", run.checkpoint)
    if run.trigger:
        run.query = writer.trigger(**run.trigger).start()
        return run.query
    run.query = writer.trigger(availableNow=True).start()
    run.query.awaitTermination()
    return run.query


# --- replay and quarantine ---------------------------------------------------------------


def run_bar_replay(stream: DataFrame, run: StreamRun) -> tuple[AppendTable, AppendTable]:
    """Decode a message stream into ``bars`` and ``quarantine`` tables until drained."""
    bars = AppendTable(run.table("bars"))
    quarantine = AppendTable(run.table("quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = topic.classify_messages(batch).persist()
        try:
            decoded = usable_bars(classified, [*topic.MESSAGE_ID, "timestamp", "ticker"])
            bars.write_batch(decoded, batch_id)
            bad = classified.where(F.col("reason").isNotNull()).select(*topic.MESSAGE_ID, "timestamp", "reason")
            quarantine.write_batch(bad, batch_id)
        finally:
            classified.unpersist()

    _start(stream.writeStream.foreachBatch(write), run)
    return bars, quarantine


# --- last bar per day ---------------------------------------------------------------------


def last_bar_state(decoded: DataFrame) -> DataFrame:
    """Streaming aggregation: the last-arriving bar per ticker and day (update mode)."""
    latest = decoded.groupBy("ticker", "day").agg(
        F.max(F.struct("timestamp", "partition", "offset", "pos", "o", "h", "l", "c", "n", "v", "t")).alias("b")
    )
    return latest.select(
        "ticker",
        "day",
        date_numeric("day").alias("date_numeric"),
        *[F.col(f"b.{c}").alias(c) for c in ["o", "h", "l", "c", "n", "v", "t", "offset"]],
    )


def run_last_bar_per_day(stream: DataFrame, run: StreamRun) -> UpsertTable:
    table = UpsertTable(run.table("last_bars"), ["ticker", "day"])
    state = last_bar_state(topic.decode_messages(stream))
    _start(state.writeStream.outputMode("update").foreachBatch(table.write_batch), run)
    return table


# --- cumulative moving average with revisions ----------------------------------------------------------


class AverageTable(UpsertTable):
    """Each ticker's close per day, read with its cumulative average.

    Only closes are kept. A revised day is one changed row, however many later averages it
    moves: these are made when the table is read, from one row per ticker and day.
    """

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        return series.cumulative_moving_average(super().read(spark, schema))


def run_moving_average(stream: DataFrame, run: StreamRun) -> AverageTable:
    table = AverageTable(run.table("closes"), ["ticker", "day"])
    state = last_bar_state(topic.decode_messages(stream)).select("ticker", "day", "date_numeric", F.col("c").alias("close"))
    _start(state.writeStream.outputMode("update").foreachBatch(table.write_batch), run)
    return table


# --- trades to daily bars ---------------------------------------------------------------------------


def trade_bar_state(trades: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming daily bars from trades, repeats dropped across micro-batches."""
    valid = trades.where(F.col("price") > 0)
    if watermark:
        valid = valid.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(TRADE_COLUMNS)
        group = [F.col("ticker"), F.window("ts", "1 day").alias("w")]
    else:
        valid = valid.dropDuplicates(TRADE_COLUMNS)
        group = [F.col("ticker"), utc_day("ts").alias("day")]
    order = F.struct("ts", "trade_id", "price")
    bars = valid.groupBy(*group).agg(
        F.min(F.struct(order.alias("k"), F.col("price").alias("p"))).alias("first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct(order.alias("k"), F.col("price").alias("p"))).alias("last"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("volume"),
    )
    if watermark:
        bars = bars.withColumn("day", utc_day(F.col("w.start"))).drop("w")
    return bars.select(
        "ticker",
        "day",
        date_numeric("day").alias("date_numeric"),
        F.col("first.p").alias("open"),
        "high",
        "low",
        F.col("last.p").alias("close"),
        "trades",
        "volume",
    )


LATE_ROWS = "batch bigint, late_rows bigint"


class LateRows(StreamingQueryListener):
    """Stores how many rows each batch of one query dropped for arriving after the watermark.

    Spark tells a listener of every batch, while a query itself remembers its last hundred.
    Batches that dropped nothing leave no row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.table, self.name = spark, AppendTable(path), path
        self.ended = threading.Event()
        self.run_id = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name:
            late = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
            if late:
                row = self.spark.createDataFrame([(event.progress.batchId, late)], LATE_ROWS)
                self.table.write_batch(row, event.progress.batchId)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()
            self.spark.streams.removeListener(self)

    def total(self) -> int:
        """Rows dropped so far, by earlier runs of the stream too."""
        stored = self.table.read(self.spark, LATE_ROWS)
        return stored.agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0]


def run_trade_bars(stream: DataFrame, run: StreamRun, watermark: str | None = None) -> tuple[UpsertTable, int]:
    """Daily bars from a trade stream; returns the bar table and the trades dropped as too late.

    The number dropped by each batch is kept in the table ``late_trades``, also while a
    continuous run goes on; its total so far is returned.
    """
    table = UpsertTable(run.table("trade_bars"), ["ticker", "day"])
    bars = trade_bar_state(stream, watermark)
    late = LateRows(stream.sparkSession, run.table("late_trades"))
    stream.sparkSession.streams.addListener(late)
    query = _start(bars.writeStream.queryName(late.name).outputMode("update").foreachBatch(table.write_batch), run)
    if not query.isActive:
        # Events arrive after the query's end; the last one says that all have.
        late.ended.wait(timeout=60)
    return table, late.total()


#: Files older than this beside the newest one are skipped by a resumed stream; no real file is.
MAX_FILE_AGE = "36500d"


def read_stream_files(spark: SparkSession, schema: StructType, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder or glob of Parquet files, in file order."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
