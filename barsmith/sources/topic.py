"""The bar topic: messages in Kafka's row layout, each value a JSON array of bars.

Two interchangeable topic handles produce and accept the same rows
``(key, value, topic, partition, offset, timestamp, timestampType)``:

* ``KafkaTopic`` - a real topic through Spark's Kafka connector, always read
  from the earliest offset with no consumer group.
* ``ParquetTopic`` - a folder of Parquet files in the same layout, used to
  replay recorded topic dumps and as an offline sink.

A message is usable when its key is set and its value is UTF-8 JSON: an array
of objects with numbers ``o, h, l, c`` and an integer ``t``. The ticker is the
key as text. "Last arrival" orders by (timestamp, partition, offset, position
in the array).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barsmith.functions.payloads import bars_complete, encode_bars, is_json_array, message_text, parse_bars, usable_bars
from barsmith.functions.time import date_numeric
from barsmith.operators.latest import pick_first, pick_last
from barsmith.schemas import BAR_MESSAGES

MESSAGE_ID = ["topic", "partition", "offset"]
ARRIVAL = ["timestamp", "partition", "offset"]


def classify_messages(messages: DataFrame, default_ticker: str | None = None, null_prices: bool = False) -> DataFrame:
    """Messages with ``ticker``, parsed ``_bars`` and ``reason`` (null when usable).

    The typed parse runs once per message; the cheaper "is it an array at all"
    parse runs only for messages whose bars are incomplete, to tell broken
    JSON ('bad_json') from well-formed arrays of bad bars ('bad_bars').
    A message without a key is unusable ('no_key') unless ``default_ticker``
    names the ticker of a topic whose producer sends no keys. ``null_prices``
    accepts bars without prices, which this package publishes for NaN.
    """
    text = message_text(F.col("value"))
    key_text = F.col("key").cast("string")
    if default_ticker is not None:
        key_text = F.coalesce(key_text, F.lit(default_ticker))
    staged = messages.select(
        *MESSAGE_ID,
        "timestamp",
        key_text.alias("ticker"),
        key_text.isNull().alias("_no_key"),
        F.col("value").isNull().alias("_no_value"),
        text.alias("_text"),
    ).withColumn("_bars", parse_bars(F.col("_text")))
    reason = (
        F.when(F.col("_no_key"), "no_key")
        .when(F.col("_no_value"), "no_value")
        .when(F.col("_text").isNull(), "bad_json")
        .when(bars_complete(F.col("_bars"), null_prices), F.lit(None).cast("string"))
        .when(is_json_array(F.col("_text")), "bad_bars")
        .otherwise("bad_json")
    )
    return staged.withColumn("reason", reason).drop("_no_key", "_no_value", "_text")


def message_quarantine(messages: DataFrame, default_ticker: str | None = None) -> DataFrame:
    """One row per unusable message with the first reason that applies."""
    return (
        classify_messages(messages, default_ticker)
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_ID, "timestamp", "reason")
    )


def decode_messages(messages: DataFrame, default_ticker: str | None = None, null_prices: bool = False) -> DataFrame:
    """One row per bar of every usable message, resent copies included."""
    return usable_bars(classify_messages(messages, default_ticker, null_prices), [*MESSAGE_ID, "timestamp", "ticker"])


def first_messages(messages: DataFrame, default_ticker: str | None = None) -> DataFrame:
    """Per ticker, the bars of its earliest usable message only.

    This is what a single consumer reading from the start sees when it takes
    one message and stops; later messages, revisions included, are ignored.
    """
    usable = classify_messages(messages, default_ticker).where(F.col("reason").isNull())
    first = pick_first(usable, ["ticker"], [F.col(c) for c in ARRIVAL])
    bars = usable_bars(first, ["ticker", "partition", "offset"])
    return bars.select("ticker", "partition", "offset", "pos", "day", F.col("c").alias("close"))


def last_bar_per_day(bars: DataFrame) -> DataFrame:
    """Per ticker and UTC day, the decoded bar that arrived last.

    A later bar for a day revises it; a resent copy, arriving later, wins.
    """
    latest = pick_last(bars, ["ticker", "day"], [F.col(c) for c in [*ARRIVAL, "pos"]])
    return latest.select(
        "ticker",
        "day",
        date_numeric("day").alias("date_numeric"),
        "o",
        "h",
        "l",
        "c",
        "n",
        "v",
        "t",
        "offset",
    )


def encode_messages(bars: DataFrame, ticker: str = "ticker", max_bars: int | None = None) -> DataFrame:
    """Keyed messages whose value is a JSON array of bars in ascending t.

    One message per ticker, or, with ``max_bars``, consecutive runs of at
    most that many bars per message, to stay within a broker's message size
    limit. Expects at most one bar per ticker and day (de-duplicate first), so
    a message holds at most one element per calendar day of the series.
    """
    keys = [ticker]
    if max_bars is not None:
        if max_bars < 1:
            raise ValueError("max_bars must be at least 1")
        rank = F.row_number().over(Window.partitionBy(ticker).orderBy("t")) - 1
        bars = bars.withColumn("_chunk", F.floor(rank / max_bars))
        keys = [ticker, "_chunk"]
    packed = bars.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("t").alias("_t"),
                    F.struct(
                        F.col("o").alias("o"),
                        F.col("h").alias("h"),
                        F.col("l").alias("l"),
                        F.col("c").alias("c"),
                        F.col("n").cast("long").alias("n"),
                        F.col("v").alias("v"),
                        F.col("t").alias("t"),
                    ).alias("bar"),
                )
            )
        ).alias("_bars")
    )
    bar_list = F.transform("_bars", lambda e: e["bar"])
    return packed.select(
        F.col(ticker).alias("ticker"),
        F.encode(F.col(ticker), "UTF-8").alias("key"),
        F.encode(encode_bars(bar_list), "UTF-8").alias("value"),
    )


@dataclass
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader(self, reader):
        return (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .options(**self.options)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark.read).option("endingOffsets", "latest").load()

    def read_stream(self, spark: SparkSession, max_per_trigger: int | None = None) -> DataFrame:
        reader = self._reader(spark.readStream)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()

    def publish(self, messages: DataFrame) -> None:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
            .options(**self.options)
            .save()
        )

    def publish_stream(self, messages: DataFrame, checkpoint: str):
        """Start a stream writing keyed messages to the topic; returns the running query."""
        return (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
            .option("checkpointLocation", checkpoint)
            .options(**self.options)
            .start()
        )


@dataclass
class ParquetTopic:
    """A topic kept as Parquet files in Kafka's row layout.

    Publishing appends one file set per call. A message goes to partition
    ``pmod(hash(key), partitions)`` and takes the next offsets of that
    partition, so the folder reads back exactly like a Kafka topic.
    """

    path: str
    topic: str
    partitions: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BAR_MESSAGES).parquet(self.path)

    def read_stream(self, spark: SparkSession, max_per_trigger: int | None = None) -> DataFrame:
        # A resumed stream must not skip files for their age.
        reader = spark.readStream.schema(BAR_MESSAGES).option("maxFileAge", "36500d")
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(self.path)

    def _next_offsets(self, spark: SparkSession) -> DataFrame:
        try:
            existing = self.read(spark)
        except AnalysisException:
            return spark.createDataFrame([], "partition int, base long")
        return existing.groupBy("partition").agg((F.max("offset") + 1).alias("base"))

    def publish(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        keyed = messages.select(
            "key",
            "value",
            F.pmod(F.hash("key"), F.lit(self.partitions)).cast("int").alias("partition"),
        )
        w = Window.partitionBy("partition").orderBy("key", "value")
        numbered = keyed.withColumn("_n", F.row_number().over(w) - 1)
        bases = F.broadcast(self._next_offsets(spark))
        rows = numbered.join(bases, "partition", "left").select(
            "key",
            "value",
            F.lit(self.topic).alias("topic"),
            "partition",
            (F.coalesce(F.col("base"), F.lit(0)) + F.col("_n")).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        rows.write.mode("append").parquet(self.path)
