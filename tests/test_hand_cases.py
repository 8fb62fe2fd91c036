"""Small hand-built cases for the operators, including odd rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.time import date_numeric, epoch_ms_to_day, lookback_start
from barsmith.operators import forecast, history, series, splits, trades
from barsmith.sources import responses as rest
from barsmith.sources import topic
from barsmith.sources.tables import load_predictions

# Invented bars: a repeated day an hour later, an unknown field and a volume in exponent form.
PAYLOAD = {
    "results": [
        {"t": 1692748800000, "o": 9.0, "h": 11.0, "l": 8.0, "c": 10.0, "n": 5, "v": 100},
        {"t": 1692835200000, "o": 10.0, "h": 13.0, "l": 9.0, "c": 12.0, "n": 6, "v": 5.2e7},
        {"t": 1692838800000, "o": 10.0, "h": 15.0, "l": 9.0, "c": 14.0, "n": 7, "v": 300},
        {"t": 1692921600000, "o": 14.0, "h": 19.0, "l": 13.0, "c": 18.0, "n": 8, "v": 400, "extra": 1},
    ]
}
FETCHED = dt.datetime(2023, 8, 26, 12, 0, tzinfo=dt.timezone.utc)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_RESPONSES)


def response(rid, body, status=200, ticker="F", fetched=FETCHED):
    return (rid, ticker, dt.date(2023, 8, 23), dt.date(2023, 8, 25), fetched, status, body)


def history_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def hrow(ticker, day, close, open_=None, unix=1, high=None, low=None):
    return (open_ if open_ is not None else close, high or close, low or close, close, 1, 1.0, unix, ticker, day)


def test_repeated_day_keeps_last_bar_and_average(spark):
    bars = rest.latest_response_bars(responses_df(spark, [response(1, json.dumps(PAYLOAD))]))
    out = series.cumulative_moving_average(bars.select("ticker", "day", F.col("c").alias("close")))
    rows = sorted((r["day"], r["close"], r["cma"]) for r in out.collect())
    assert [r[1] for r in rows] == [10.0, 14.0, 18.0]
    assert [r[2] for r in rows] == [10.0, 12.0, 14.0]
    norm = rest.bars_to_history(bars).orderBy("date_numeric").collect()
    assert [r["date_numeric"] for r in norm] == [20230823, 20230824, 20230825]
    assert norm[0]["trading_volume"] == 100.0


def test_exponent_volume_and_missing_count(spark):
    body = json.dumps({"results": [{"t": 1692748800000, "o": 1, "h": 2, "l": 0.5, "c": 1.5, "v": 5.2e7}]})
    bar = rest.response_bars(responses_df(spark, [response(1, body)])).collect()[0]
    assert bar["v"] == 5.2e7 and bar["n"] is None and bar["pos"] == 0


def test_epoch_day_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = spark.range(1).select(epoch_ms_to_day(F.lit(1693180800000)).alias("d")).collect()[0]["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2023, 8, 28)


def test_lookback_clamps_leap_day(spark):
    start = spark.range(1).select(lookback_start(dt.date(2024, 2, 29)).alias("s")).collect()[0]["s"]
    assert start == dt.date(2022, 2, 28)


def test_scaffold_has_real_null_prediction(spark):
    tickers = spark.createDataFrame([("F",)], "ticker string")
    rows = forecast.forecast_scaffold(tickers, "2023-08-28", 1).collect()
    assert [tuple(r) for r in rows] == [("2023-08-28", 20230828, None, "F")]
    three = forecast.forecast_scaffold(tickers, "2024-02-28", 3).collect()
    assert [r["date"] for r in three] == ["2024-02-28", "2024-02-29", "2024-03-01"]


def test_last_arrival_survives_shuffled_rows(spark):
    bars = rest.response_bars(responses_df(spark, [response(1, json.dumps(PAYLOAD))]))
    shuffled = bars.orderBy(F.rand(7)).repartition(3)
    last = rest.pick_last(shuffled, ["ticker", "day"], [F.col("fetched_at"), F.col("response_id"), F.col("pos")])
    assert sorted(r["c"] for r in last.collect()) == [10.0, 14.0, 18.0]


def test_refetch_revises_a_bar(spark):
    later = {"results": [{"t": 1692748800000, "o": 9.0, "h": 11.0, "l": 8.0, "c": 16.0, "n": 5, "v": 100}]}
    rows = [response(1, json.dumps(PAYLOAD)), response(2, json.dumps(later), fetched=FETCHED + dt.timedelta(hours=1))]
    closes = {r["day"]: r["c"] for r in rest.latest_response_bars(responses_df(spark, rows)).collect()}
    assert closes[dt.date(2023, 8, 23)] == 16.0


def test_moving_average_skips_nan(spark):
    df = spark.createDataFrame(
        [("A", 1, float("nan")), ("A", 2, 1.0), ("A", 3, float("nan")), ("A", 4, 3.0)], "ticker string, day int, close double"
    )
    out = series.cumulative_moving_average(df).orderBy("day").collect()
    assert [r["cma"] for r in out] == [None, 1.0, 1.0, 2.0]


def test_moving_average_counts_repeated_rows(spark):
    df = spark.createDataFrame([("A", 1, 2.0), ("A", 1, 2.0), ("A", 2, 5.0)], "ticker string, day int, close double")
    assert sorted(r["cma"] for r in series.cumulative_moving_average(df).collect()) == [2.0, 2.0, 3.0]


@pytest.mark.parametrize("n,train,test", [(502, 351, 151), (10, 7, 3), (2, 1, 1), (1, 0, 1)])
def test_split_sizes(spark, n, train, test):
    rows = [hrow("A", 20200101 + i, float(i)) for i in range(n)]
    split = splits.chronological_split(history_rows(spark, rows))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test
    shapes = {r["split"]: r["row_count"] for r in splits.split_shapes(history_rows(spark, rows)).collect()}
    assert shapes == {"train": train, "test": test}


def test_split_orders_quote_after_bar(spark):
    rows = [hrow("A", 20200101, 1.0), hrow("A", 20200102, 9.0, unix=0), hrow("A", 20200102, 2.0)]
    split = splits.chronological_split(history_rows(spark, rows)).orderBy("seq").collect()
    assert [r["close"] for r in split] == [1.0, 2.0, 9.0]
    assert split[-1]["split"] == "test"


def test_standardize_and_constant(spark):
    rows = [hrow("A", 20200101 + i, 5.0, open_=float(i + 1)) for i in range(3)]
    df = splits.chronological_split(history_rows(spark, rows)).withColumn("split", F.lit("train"))
    z = sorted(r["z_open"] for r in splits.standardize(df).collect())
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    y = [r["y"] for r in splits.minmax_normalize(df).collect()]
    assert y == [0.0, 0.0, 0.0]


def test_minmax_inverts(spark):
    rows = [hrow("A", 20200101 + i, c) for i, c in enumerate([10.0, 14.0, 18.0])]
    df = splits.chronological_split(history_rows(spark, rows)).withColumn("split", F.lit("train"))
    y = sorted(r["y"] for r in splits.minmax_normalize(df).collect())
    assert y == [0.0, 0.5, 1.0]
    back = spark.createDataFrame([(v,) for v in y], "y double").select(
        splits.denormalize(F.col("y"), F.lit(10.0), F.lit(18.0)).alias("c")
    )
    assert sorted(r["c"] for r in back.collect()) == [10.0, 14.0, 18.0]


def test_train_scaling_maps_test_outside_unit_range(spark):
    # 10 rows: the first 7 train (closes 10..16), the last 3 test (17..19).
    rows = [hrow("A", 20200101 + i, 10.0 + i) for i in range(10)]
    per_split = splits.prepare_training_data(history_rows(spark, rows), "per_split")
    train = splits.prepare_training_data(history_rows(spark, rows), "train")
    test_ps = sorted(r["y"] for r in per_split.where("split = 'test'").collect())
    test_tr = sorted(r["y"] for r in train.where("split = 'test'").collect())
    assert test_ps == [0.0, 0.5, 1.0]
    assert test_tr == pytest.approx([7 / 6, 8 / 6, 9 / 6])


def test_regression_error(spark):
    rows = [hrow("A", 20200101, 1.0, open_=0.0), hrow("A", 20200102, 1.0, open_=1.0)]
    df = splits.chronological_split(history_rows(spark, rows)).withColumn("split", F.lit("train"))
    r = splits.regression_error(df).collect()[0]
    assert r["mse"] == 0.5 and r["rmse"] == pytest.approx(0.707107, abs=1e-6)


def test_quote_row_wins_latest_and_union_keeps_both(spark):
    rows = [hrow("A", 20200101, 1.0, unix=5), hrow("A", 20200102, 2.0, unix=7), hrow("A", 20200102, 3.0, unix=0)]
    h = history_rows(spark, rows)
    latest = history.latest_bar(h).collect()[0]
    assert latest["close"] == 3.0 and latest["trading_volume"] == 1.0
    conflicts = history.history_day_conflicts(h).collect()
    assert [(r["row_count"], r["quote_rows"], r["closes"]) for r in conflicts] == [(2, 1, [2.0, 3.0])]
    assert history.dedupe_history_days(h).count() == 2


def test_every_horizon_slot_gets_latest_open(spark):
    h = history_rows(spark, [hrow("A", 20200101, 1.0, open_=11.0), hrow("A", 20200102, 2.0, open_=14.0)])
    slots = forecast.forecast_scaffold(spark.createDataFrame([("A",), ("B",)], "ticker string"), "2020-01-03", 3)
    out = forecast.attach_latest_open(slots, h).collect()
    assert sorted(r["open"] for r in out if r["ticker"] == "A") == [14.0, 14.0, 14.0]
    assert all(r["open"] is None for r in out if r["ticker"] == "B")


def test_date_feature_jumps_at_year_end(spark):
    days = spark.createDataFrame([(dt.date(2022, 12, 31),), (dt.date(2023, 1, 1),)], "d date")
    vals = [r["n"] for r in days.select(date_numeric("d").alias("n")).collect()]
    assert vals[1] - vals[0] == 8870


def test_prediction_placeholders_become_nulls(spark):
    slots = spark.createDataFrame(
        [("2026-06-30", 20260630, p, "A") for p in ["NULL", "", None, " 5.25 ", "abc", "1e5", "-3.", "\t7\n"]],
        schemas.PREDICTION_SLOTS,
    )
    got = [r["prediction"] for r in load_predictions(slots).collect()]
    assert got == [None, None, None, 5.25, None, None, -3.0, 7.0]


def test_trade_rules(spark):
    t0 = dt.datetime(2024, 1, 2, 23, 59, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 3, 0, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)
    rows = [
        (1, "A", t0, 10.0, 1.0, "X", [], t0),
        (1, "A", t0, 10.0, 1.0, "X", [], t0),  # an exact repeat counts once
        (2, "A", t0, 12.0, None, None, None, late),  # late arrival lands in its own day
        (3, "A", t0, None, 1.0, "X", [], t0),
        (4, "A", t0, -1.0, 1.0, "X", [], t0),
        (5, "A", t1, 11.0, 2.0, "X", ["I"], t1),
        (6, "a", t1, 11.0, 2.0, "X", [], t1),  # tickers match exactly
    ]
    df = spark.createDataFrame(rows, schemas.TRADES)
    bars = {(r["ticker"], r["day"]): r for r in trades.daily_bars(df).collect()}
    jan2 = bars[("A", dt.date(2024, 1, 2))]
    assert (jan2["open"], jan2["close"], jan2["high"], jan2["low"], jan2["trades"], jan2["volume"]) == (
        10.0, 12.0, 12.0, 10.0, 2, 1.0
    )
    assert bars[("a", dt.date(2024, 1, 3))]["trades"] == 1
    q = {(r["ticker"], r["day"], r["reason"]): r["rows"] for r in trades.trade_quarantine(df).collect()}
    assert q == {
        ("A", dt.date(2024, 1, 2), "no_price"): 1,
        ("A", dt.date(2024, 1, 2), "bad_price"): 1,
        ("A", dt.date(2024, 1, 2), "repeat"): 1,
    }


def test_response_reasons(spark):
    rows = [
        response(1, json.dumps(PAYLOAD)),
        response(2, None, status=None),
        response(3, '{"status":"ERROR"}', status=429),
        response(4, json.dumps(PAYLOAD)[:40]),  # cut off mid-text
        response(5, json.dumps({"results": [{"o": "x", "h": 1, "l": 1, "c": 1, "t": 1}]})),
        response(6, json.dumps({"resultsCount": 0, "status": "OK"})),
        response(7, json.dumps({"resultsCount": 2})),
        response(8, "[1, 2]"),
        response(9, json.dumps({"results": [{"o": 1, "h": 1, "l": 1, "c": 1, "t": 1.5}]})),
    ]
    df = responses_df(spark, rows)
    reasons = {r["response_id"]: r["reason"] for r in rest.response_quarantine(df).collect()}
    assert reasons == {2: "no_response", 3: "http_error", 4: "bad_json", 5: "bad_bars", 7: "bad_bars", 8: "bad_json", 9: "bad_bars"}
    assert rest.response_bars(df).count() == 4


def message(offset, key, value, ts=None, partition=0):
    """A topic row in Kafka's layout (made up for the tests)."""
    ts = ts or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=offset)
    return (
        None if key is None else bytearray(key.encode()),
        None if value is None else bytearray(value if isinstance(value, bytes) else value.encode()),
        "bars.crypto.daily",
        partition,
        offset,
        ts,
        0,
    )


# A made-up bar; the close and t are filled in per case.
BAR = '{"v":1,"vw":1,"o":1,"c":%s,"h":2,"l":0.5,"t":%d,"n":3}'


def test_message_reasons_and_nan(spark):
    rows = [
        message(1, "X:AUSD", "[" + BAR % ("NaN", 1704067200000) + "]"),
        message(2, None, "[" + BAR % ("1", 1704067200000) + "]"),
        message(3, "X:AUSD", None),
        message(4, "X:AUSD", "[{oops"),
        message(5, "X:AUSD", b"\xff\xfe[]"),
        message(6, "X:AUSD", '[{"o":1}]'),
        message(7, "X:AUSD", BAR % ("1", 1704067200000)),  # an object, not an array
    ]
    df = spark.createDataFrame(rows, schemas.BAR_MESSAGES)
    reasons = {r["offset"]: r["reason"] for r in topic.message_quarantine(df).collect()}
    assert reasons == {2: "no_key", 3: "no_value", 4: "bad_json", 5: "bad_json", 6: "bad_bars", 7: "bad_json"}
    decoded = topic.decode_messages(df).collect()
    assert len(decoded) == 1 and decoded[0]["c"] is None and decoded[0]["n"] == 3


def test_first_message_ignores_later_revision(spark):
    rows = [
        message(1, "X:AUSD", "[" + BAR % ("10", 1704067200000) + "]"),
        message(2, "X:AUSD", "[" + BAR % ("16", 1704067200000) + "," + BAR % ("20", 1704153600000) + "]"),
    ]
    df = spark.createDataFrame(rows, schemas.BAR_MESSAGES)
    first = topic.first_messages(df).collect()
    assert [(r["offset"], r["close"]) for r in first] == [(1, 10.0)]
    last = {r["day"]: r["c"] for r in topic.last_bar_per_day(topic.decode_messages(df)).collect()}
    assert last == {dt.date(2024, 1, 1): 16.0, dt.date(2024, 1, 2): 20.0}


def test_resent_message_wins_with_its_offset(spark):
    value = "[" + BAR % ("10", 1704067200000) + "]"
    df = spark.createDataFrame([message(1, "X:AUSD", value), message(9, "X:AUSD", value)], schemas.BAR_MESSAGES)
    last = topic.last_bar_per_day(topic.decode_messages(df)).collect()
    assert [r["offset"] for r in last] == [9]


def test_encode_decode_round_trip(spark):
    bars = rest.latest_response_bars(responses_df(spark, [response(1, json.dumps(PAYLOAD))]))
    msgs = topic.encode_messages(bars)
    value = json.loads(bytes(msgs.collect()[0]["value"]).decode())
    assert [b["t"] for b in value] == sorted(b["t"] for b in value)
    assert set(value[0]) == {"o", "h", "l", "c", "n", "v", "t"}
    framed = msgs.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = topic.decode_messages(framed).select("o", "h", "l", "c", "n", "v", "t").collect()
    expect = bars.select("o", "h", "l", "c", "n", "v", "t").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, expect))


def test_request_plan_has_no_secret(spark):
    symbols = spark.createDataFrame([("ab C",)], "ticker string")
    row = rest.request_plan(symbols, "2024-02-29").collect()[0]
    assert row["path"] == "/v2/aggs/ticker/ab C/range/1/day/2022-02-28/2024-02-29"
    assert "key" not in " ".join(str(v).lower() for v in row)


def test_keyless_topic_takes_ticker_from_argument(spark):
    value = "[" + BAR % ("10", 1704067200000) + "]"
    df = spark.createDataFrame([message(1, None, value)], schemas.BAR_MESSAGES)
    assert topic.decode_messages(df).count() == 0
    named = topic.decode_messages(df, default_ticker="X:ETHUSD").collect()
    assert [(r["ticker"], r["c"]) for r in named] == [("X:ETHUSD", 10.0)]
    assert topic.message_quarantine(df, default_ticker="X:ETHUSD").count() == 0


def test_request_plan_in_chunks_covers_the_range_once(spark):
    symbols = spark.createDataFrame([("AAAA",)], "ticker string")
    whole = rest.request_plan(symbols, "2026-06-30").collect()[0]
    chunks = rest.request_plan(symbols, "2026-06-30", chunk_days=100).orderBy("range_start").collect()
    assert chunks[0]["range_start"] == whole["range_start"] and chunks[-1]["range_end"] == whole["range_end"]
    for a, b in zip(chunks, chunks[1:]):
        assert (b["range_start"] - a["range_end"]).days == 1
    assert all((c["range_end"] - c["range_start"]).days < 100 for c in chunks)
    assert sum((c["range_end"] - c["range_start"]).days + 1 for c in chunks) == (
        whole["range_end"] - whole["range_start"]
    ).days + 1


def test_messages_split_by_size_decode_to_the_same_bars(spark):
    bars = rest.latest_response_bars(responses_df(spark, [response(1, json.dumps(PAYLOAD))]))
    msgs = topic.encode_messages(bars, max_bars=2)
    values = [json.loads(bytes(r["value"]).decode()) for r in msgs.collect()]
    assert sorted(len(v) for v in values) == [1, 2]
    ts = sorted(b["t"] for v in values for b in v)
    assert ts == sorted(r["t"] for r in bars.collect())


def test_day_of_last_microsecond_is_exact(spark):
    ts = spark.sql(
        "SELECT timestamp'9999-12-31 23:59:59.999999' AS ts UNION ALL SELECT timestamp'1969-12-31 23:59:59.999999'"
    )
    from barsmith.functions.time import utc_day

    assert [r[0] for r in ts.select(utc_day("ts").cast("string")).collect()] == ["9999-12-31", "1969-12-31"]
    ms = spark.createDataFrame([(253402300799999,), (-1,)], "t long")
    assert [r[0] for r in ms.select(epoch_ms_to_day("t").cast("string")).collect()] == ["9999-12-31", "1969-12-31"]
