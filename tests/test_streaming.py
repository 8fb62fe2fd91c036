"""Streams equal their batch twins, across micro-batches, restarts and revisions."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import series, trades
from barsmith.sources import topic
from barsmith.streaming import bars as streams
from compare import _close


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_table(src, folder, parts):
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def _stage_files(src, scratch, parts, first):
    """Write a table as several files; only the first ``first`` are visible to the stream at once."""
    import os
    import shutil

    hold = f"{scratch}/hold"
    live = f"{scratch}/live"
    os.makedirs(hold)
    os.makedirs(live)
    paths = _split_table(src, hold, parts)
    for p in paths[:first]:
        shutil.copy(p, live)
    return live, paths[first:]


def _release(paths, live):
    import shutil

    for p in paths:
        shutil.copy(p, live)


def test_replay_and_quarantine_survive_restart(spark, sf001, scratch_dir):
    live, rest_paths = _stage_files(f"{sf001}/bar_messages.parquet", scratch_dir, 6, 3)
    run = streams.StreamRun(f"{scratch_dir}/run")
    src = lambda: streams.read_stream_files(spark, schemas.BAR_MESSAGES, live, max_files=1)
    streams.run_bar_replay(src(), run)
    _release(rest_paths, live)
    bars, quarantine = streams.run_bar_replay(src(), run)
    batch = spark.read.schema(schemas.BAR_MESSAGES).parquet(f"{sf001}/bar_messages.parquet")
    assert _rows(bars.read(spark).select(*topic.decode_messages(batch).columns)) == _rows(topic.decode_messages(batch))
    assert _rows(quarantine.read(spark)) == _rows(topic.message_quarantine(batch))


def test_last_bar_and_moving_average_streams_equal_batch(spark, sf001, scratch_dir):
    live, rest_paths = _stage_files(f"{sf001}/bar_messages.parquet", scratch_dir, 5, 2)
    src = lambda: streams.read_stream_files(spark, schemas.BAR_MESSAGES, live, max_files=1)
    run_last = streams.StreamRun(f"{scratch_dir}/last")
    run_ma = streams.StreamRun(f"{scratch_dir}/ma")
    streams.run_last_bar_per_day(src(), run_last)
    streams.run_moving_average(src(), run_ma)
    _release(rest_paths, live)
    last = streams.run_last_bar_per_day(src(), run_last).read(spark)
    ma = streams.run_moving_average(src(), run_ma).read(spark)
    batch = spark.read.schema(schemas.BAR_MESSAGES).parquet(f"{sf001}/bar_messages.parquet")
    want_last = topic.last_bar_per_day(topic.decode_messages(batch))
    assert _rows(last.select(*want_last.columns)) == _rows(want_last)
    want_ma = series.cumulative_moving_average(want_last.select("ticker", "day", "date_numeric", F.col("c").alias("close")))
    got = _rows(ma.select(*want_ma.columns))
    want = _rows(want_ma)
    assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def test_revised_day_re_emits_later_averages(spark, scratch_dir):
    bar = '{"o":1,"h":1,"l":1,"c":%s,"t":%d}'
    day = 86_400_000
    t0 = 1692748800000
    first = "[" + ",".join(bar % (c, t0 + k * day) for k, c in enumerate([10, 14, 18])) + "]"
    revision = "[" + bar % (16, t0) + "]"
    ts = dt.datetime(2023, 8, 26, tzinfo=dt.timezone.utc)
    live = f"{scratch_dir}/live"
    import os

    os.makedirs(live)
    mk = lambda off, v, when: (bytearray(b"X:AUSD"), bytearray(v.encode()), "t", 0, off, when, 0)
    spark.createDataFrame([mk(0, first, ts)], schemas.BAR_MESSAGES).write.parquet(f"{live}/a")
    src = lambda: streams.read_stream_files(spark, schemas.BAR_MESSAGES, f"{live}/*", max_files=1)
    run = streams.StreamRun(f"{scratch_dir}/run")
    streams.run_moving_average(src(), run)
    spark.createDataFrame([mk(1, revision, ts + dt.timedelta(days=1))], schemas.BAR_MESSAGES).write.parquet(f"{live}/b")
    table = streams.run_moving_average(src(), run)
    got = [r["cma"] for r in table.read(spark).orderBy("day").collect()]
    assert got == [16.0, 15.0, 16.0]


def test_trade_stream_equals_batch_bars(spark, sf001, scratch_dir):
    live, rest_paths = _stage_files(f"{sf001}/trades.parquet", scratch_dir, 4, 2)
    run = streams.StreamRun(f"{scratch_dir}/run")
    src = lambda: streams.read_stream_files(spark, schemas.TRADES, live, max_files=1)
    streams.run_trade_bars(src(), run)
    _release(rest_paths, live)
    table, dropped = streams.run_trade_bars(src(), run)
    batch = trades.daily_bars(spark.read.schema(schemas.TRADES).parquet(f"{sf001}/trades.parquet"))
    got = _rows(table.read(spark).select(*batch.columns))
    want = _rows(batch)
    assert dropped == 0
    assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def test_trade_stream_watermark_drops_and_counts_late_rows(spark, scratch_dir):
    base = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    row = lambda i, when: (i, "A", when, 10.0 + i, 1.0, "X", [], when)
    live = f"{scratch_dir}/live"
    spark.createDataFrame([row(1, base), row(2, base + dt.timedelta(days=5))], schemas.TRADES).write.parquet(f"{live}/a")
    src = lambda: streams.read_stream_files(spark, schemas.TRADES, f"{live}/*", max_files=1)
    run = streams.StreamRun(f"{scratch_dir}/run")
    streams.run_trade_bars(src(), run, watermark="1 hour")
    spark.createDataFrame([row(3, base)], schemas.TRADES).write.parquet(f"{live}/b")
    table, dropped = streams.run_trade_bars(src(), run, watermark="1 hour")
    days = {r["day"]: r["trades"] for r in table.read(spark).collect()}
    assert days == {dt.date(2024, 3, 1): 1, dt.date(2024, 3, 6): 1}
    assert dropped >= 1


def test_continuous_run_keeps_going_until_stopped(spark, sf001, scratch_dir):
    live, _ = _stage_files(f"{sf001}/bar_messages.parquet", scratch_dir, 2, 2)
    run = streams.StreamRun(f"{scratch_dir}/run", trigger={"processingTime": "1 second"})
    table = streams.run_last_bar_per_day(streams.read_stream_files(spark, schemas.BAR_MESSAGES, live), run)
    try:
        assert run.query.isActive
        run.query.processAllAvailable()
    finally:
        run.query.stop()
    batch = spark.read.schema(schemas.BAR_MESSAGES).parquet(f"{sf001}/bar_messages.parquet")
    want = topic.last_bar_per_day(topic.decode_messages(batch))
    assert _rows(table.read(spark).select(*want.columns)) == _rows(want)
