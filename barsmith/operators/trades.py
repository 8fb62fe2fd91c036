"""Trades to daily bars.

A trade is valid when its price is present and above zero. Exact repeats of a
row (every column equal) are delivered twice by the feed and count once. The
bar day is the UTC date of the trade time; arrival time plays no part, so a
late print lands in its own day.

Plan shape: one full shuffle, keyed by the whole row and preceded by a
map-side partial aggregate, removes repeats; then a grouped aggregate by
(ticker, day) whose partial stage collapses each partition to one row per
key before the second, small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import date_numeric, local_day, utc_day

TRADE_COLUMNS = ["trade_id", "ticker", "ts", "price", "size", "venue", "conditions", "received_at"]


def invalid_price_reason(price) -> F.Column:
    """'no_price' for a missing price, 'bad_price' for zero or below, else null."""
    return F.when(price.isNull(), "no_price").when(price <= 0, "bad_price")


def daily_bars(trades: DataFrame) -> DataFrame:
    """Roll trades up to one bar per ticker and UTC day.

    open/close are the prices of the first/last valid trade ordered by
    (ts, trade_id, price); high/low the extreme prices; trades the count of
    distinct valid trades; volume the sum of their sizes (null when every size
    is null).

    Plan: repeats are removed by an aggregate over all columns whose partial
    stage runs map-side, so even a group of copies holding a third of all rows
    leaves each map task as one row; its shuffle by the whole row spreads a hot
    ticker evenly. The daily aggregate then collapses each partition to one
    row per (ticker, day) before a small shuffle. The first/last pick orders by
    a struct (ts, trade_id, price), exact for ties, which Spark evaluates with
    a sort-based aggregate: a local sort instead of a second shuffle.
    """
    distinct = trades.where(F.col("price") > 0).dropDuplicates(TRADE_COLUMNS)
    order = F.struct("ts", "trade_id", "price")
    return (
        distinct.withColumn("day", utc_day("ts"))
        .groupBy("ticker", "day")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.count(F.lit(1)).alias("trades"),
            F.sum("size").alias("volume"),
        )
        .select(
            "ticker",
            "day",
            date_numeric("day").alias("date_numeric"),
            "open",
            "high",
            "low",
            "close",
            "trades",
            "volume",
        )
    )


#: Every time zone in use is a whole number of these away from UTC, so none of them spans two sessions.
SLOT_SECONDS = 15 * 60


def session_bars(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Open, close and volume per ticker and session: the date of ts in the ticker's own zone.

    Tickers that ``symbols`` lacks follow UTC. Valid and repeated trades count as in
    ``daily_bars``. Trades are first reduced to one row per ticker and quarter of an hour, so the
    join with the zones meets few rows however often a ticker trades.
    """
    valid = trades.where(F.col("price") > 0).dropDuplicates(TRADE_COLUMNS)
    print_ = F.struct("ts", "trade_id", "price")
    slots = valid.groupBy("ticker", F.floor(F.unix_seconds("ts") / SLOT_SECONDS).alias("slot")).agg(
        F.min(print_).alias("first"), F.max(print_).alias("last"), F.sum("size").alias("volume")
    )
    zones = symbols.groupBy("ticker").agg(F.max("quote_zone").alias("zone"))
    placed = slots.join(zones, "ticker", "left").withColumn("day", local_day("first.ts", F.coalesce("zone", F.lit("UTC"))))
    return placed.groupBy("ticker", "day").agg(
        F.min("first")["price"].alias("open"), F.max("last")["price"].alias("close"), F.sum("volume").alias("volume")
    )


def daily_bar_versions(trades: DataFrame) -> DataFrame:
    """Every version of each daily bar: one per UTC date on which a valid trade of the day arrived.

    A version covers the trades that had arrived by ``known_on`` and holds until ``replaced_on``,
    which is null for the current one. Trades are reduced to one row per ticker, day and
    arrival date before the versions are built up from one another.
    """
    valid = trades.where(F.col("price") > 0).dropDuplicates(TRADE_COLUMNS)
    print_ = F.struct("ts", "trade_id", "price")
    arrivals = valid.groupBy("ticker", utc_day("ts").alias("day"), utc_day("received_at").alias("known_on")).agg(
        F.min(print_).alias("first"),
        F.max(print_).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("volume"),
    )
    order = Window.partitionBy("ticker", "day").orderBy("known_on")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrivals.select(
        "ticker",
        "day",
        "known_on",
        F.lead("known_on").over(order).alias("replaced_on"),
        F.min("first").over(so_far)["price"].alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max("last").over(so_far)["price"].alias("close"),
        F.sum("trades").over(so_far).alias("trades"),
        F.sum("volume").over(so_far).alias("volume"),
    )


def trade_quarantine(trades: DataFrame) -> DataFrame:
    """Count the trades that cannot enter daily bars, per ticker, UTC day and reason.

    Reasons: 'no_price', 'bad_price' (every delivered row counts) and 'repeat'
    (rows equal to an earlier row, valid or not), so that rows minus repeats
    per day gives the number of distinct rows.
    """
    copies = (
        trades.groupBy(*TRADE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            "ticker",
            utc_day("ts").alias("day"),
            invalid_price_reason(F.col("price")).alias("bad"),
            "copies",
        )
    )
    per_reason = copies.select(
        "ticker",
        "day",
        F.explode(
            F.array(
                F.struct(F.col("bad").alias("reason"), F.col("copies").alias("rows")),
                F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("rows")),
            )
        ).alias("r"),
    ).select("ticker", "day", "r.reason", "r.rows")
    return (
        per_reason.where(F.col("reason").isNotNull() & (F.col("rows") > 0))
        .groupBy("ticker", "day", "reason")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )
