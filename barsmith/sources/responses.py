"""Daily-bar vendor responses: request plan, parsing, quarantine and gaps.

The vendor answers one HTTP request per ticker and date range with a JSON
envelope whose ``results`` array holds the bars. Responses are stored as rows
``(response_id, ticker, range_start, range_end, fetched_at, http_status,
body)``; the ticker comes from the request, never from the body.

Ranges may be split over several requests, refetched (a later fetch may revise
a bar) or fail. "Last arrival wins" means the latest ``fetched_at``, then the
larger ``response_id``, then the later position in ``results``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.payloads import bars_complete, is_json_object, response_envelope, usable_bars
from barsmith.functions.time import as_date, date_numeric, lookback_start
from barsmith.operators.latest import pick_last

# The vendor's daily-bar request: path /v2/aggs/ticker/{ticker}/range/1/day/{start}/{end}
# with dates as YYYY-MM-DD, and this query string.
BAR_QUERY = "adjusted=true&sort=asc"
RESPONSE_KEYS = ["response_id", "ticker", "range_start", "range_end", "fetched_at", "http_status"]
BAR_KEYS = ["response_id", "ticker", "fetched_at"]
# Recorded answers: one row per request path and attempt.
ANSWER_KEYS = ["path", "attempt", "ticker", "http_status"]


def classify_responses(responses: DataFrame, keys: Sequence[str] = RESPONSE_KEYS) -> DataFrame:
    """Every response with its parsed bars (``_bars``) and ``reason`` (null when usable).

    ``keys`` are the columns to keep, ``http_status`` among them.
    """
    body = F.col("body")
    parsed = responses.select(*keys, "body", response_envelope(body).alias("_env"))
    parsed = parsed.withColumn("_bars", F.col("_env.results"))
    # Results that are no array of objects are read as null too.
    no_results = F.get_json_object(body, "$.results").isNull()
    no_results_ok = F.coalesce(F.col("_env.resultsCount") == "0", F.lit(False)) & no_results
    bars_ok = F.when(F.col("_bars").isNull(), no_results_ok).otherwise(bars_complete(F.col("_bars")))
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(bars_ok, F.lit(None).cast("string"))
        .when(is_json_object(body), "bad_bars")
        .otherwise("bad_json")
    )
    return parsed.withColumn("reason", reason).drop("_env", "body")


def response_quarantine(responses: DataFrame) -> DataFrame:
    """One row per unusable response with the first reason that applies."""
    return quarantine_of(classify_responses(responses))


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The unusable rows of already classified responses."""
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id", "ticker", "fetched_at", "http_status", "reason"
    )


def response_bars(responses: DataFrame) -> DataFrame:
    """One row per bar of every usable response; pos is the 0-based position."""
    return bars_of(classify_responses(responses))


def bars_of(classified: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """One row per bar of the usable rows of already classified responses."""
    return usable_bars(classified, keys)


def latest_response_bars(responses: DataFrame) -> DataFrame:
    """One bar per ticker and UTC day: the one that arrived last."""
    return latest_of(response_bars(responses))


def latest_of(bars: DataFrame) -> DataFrame:
    """Per ticker and UTC day, the bar with the latest fetch, response id and position."""
    return pick_last(bars, ["ticker", "day"], [F.col("fetched_at"), F.col("response_id"), F.col("pos")])


def latest_answer_bars(classified: DataFrame) -> DataFrame:
    """Of classified recorded answers, one bar per ticker and UTC day: highest attempt, larger path, later position."""
    bars = bars_of(classified, ["path", "attempt", "ticker"])
    return pick_last(bars, ["ticker", "day"], [F.col("attempt"), F.col("path"), F.col("pos")])


def bars_to_history(bars: DataFrame) -> DataFrame:
    """Vendor bars in the history layout (open ... date_numeric)."""
    return bars.select(
        F.col("o").alias("open"),
        F.col("h").alias("high"),
        F.col("l").alias("low"),
        F.col("c").alias("close"),
        F.col("n").alias("num_of_trans"),
        F.col("v").alias("trading_volume"),
        F.col("t").alias("unix_timestamp"),
        "ticker",
        date_numeric("day").alias("date_numeric"),
    )


def normalized_bars(responses: DataFrame) -> DataFrame:
    """De-duplicated vendor bars shaped as history rows, one per ticker and day."""
    return bars_to_history(latest_response_bars(responses))


def _request_path(start: F.Column, end: F.Column) -> F.Column:
    """/v2/aggs/ticker/{ticker}/range/1/day/{start}/{end}, dates as YYYY-MM-DD."""
    fmt = "yyyy-MM-dd"
    return F.concat(
        F.lit("/v2/aggs/ticker/"),
        F.col("ticker"),
        F.lit("/range/1/day/"),
        F.date_format(start, fmt),
        F.lit("/"),
        F.date_format(end, fmt),
    )


def request_plan(
    symbols: DataFrame, as_of: str | dt.date, months: int = 24, chunk_days: int | None = None
) -> DataFrame:
    """One daily-bar request per symbol covering ``months`` back from ``as_of``.

    With ``chunk_days`` the range is cut into consecutive chunks of at most
    that many days, one request each, so no single response grows too large.
    The plan holds only the path and query; credentials are added by the
    transport at request time and never stored in a column.
    """
    end = F.lit(as_date(as_of))
    start = lookback_start(as_date(as_of), months)
    if chunk_days is None:
        ranges = symbols.select("ticker", start.alias("range_start"), end.alias("range_end"))
    else:
        if chunk_days < 1:
            raise ValueError("chunk_days must be at least 1")
        firsts = F.sequence(start, end, F.expr(f"INTERVAL {int(chunk_days)} DAYS"))
        ranges = symbols.select("ticker", F.explode(firsts).alias("range_start")).select(
            "ticker",
            "range_start",
            F.least(F.date_add("range_start", chunk_days - 1), end).alias("range_end"),
        )
    return ranges.select(
        "ticker",
        "range_start",
        "range_end",
        _request_path(F.col("range_start"), F.col("range_end")).alias("path"),
        F.lit(BAR_QUERY).alias("query"),
    )


def missing_ranges(responses: DataFrame) -> DataFrame:
    """Requested ranges with no usable response, to be fetched again."""
    classified = classify_responses(responses).drop("_bars")
    return (
        classified.groupBy("ticker", "range_start", "range_end")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("http_status", "fetched_at").alias("last_status"),
            F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("_usable"),
        )
        .where(F.col("_usable") == 0)
        .drop("_usable")
    )


def refetch_plan(responses: DataFrame) -> DataFrame:
    """The next round of requests: one per requested range with no usable response.

    Carries how often the range was tried and its last status, so callers can
    back off or give up on ranges that keep failing.
    """
    gaps = missing_ranges(responses)
    return gaps.select(
        "ticker",
        "range_start",
        "range_end",
        _request_path(F.col("range_start"), F.col("range_end")).alias("path"),
        F.lit(BAR_QUERY).alias("query"),
        "attempts",
        "last_status",
    )
