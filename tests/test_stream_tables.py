"""Keyed stream tables over many batches, and rows that come after the watermark."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith import schemas
from barsmith.sources.tables import folder_names
from barsmith.streaming import bars as streams
from barsmith.streaming.tables import UpsertTable


def batch(spark, n):
    """Batch n changes two of seven keys."""
    return spark.createDataFrame([(k % 7, n) for k in (n, n + 3)], "key int, value int").coalesce(1)


def expected(batches):
    return {k % 7: n for n in range(batches) for k in (n, n + 3)}


def contents(table, spark):
    return {r.key: r.value for r in table.read(spark).collect()}


def test_reads_open_few_files_however_many_batches_came(spark, scratch_dir):
    table = UpsertTable(f"{scratch_dir}/t", ["key"], compact_every=10)
    opened = []
    for n in range(60):
        table.write_batch(batch(spark, n), n)
        if n % 10 == 8:
            opened.append(len(table.read(spark).inputFiles()))
            assert contents(table, spark) == expected(n + 1)
    assert max(opened[1:]) <= 9 + 8 and opened[-1] <= opened[1]
    # What the last two copies cover is gone.
    assert len(folder_names(spark, table.path)) <= 22


def test_a_crash_while_compacting_loses_nothing(spark, scratch_dir, monkeypatch):
    table = UpsertTable(f"{scratch_dir}/t", ["key"], compact_every=3)
    for n in range(5):
        table.write_batch(batch(spark, n), n)
    # An interrupted copy: files but no mark of completion.
    batch(spark, 999).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/_compacted/upto=5-dead")
    with monkeypatch.context() as broken:
        broken.setattr(table, "_compact", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.write_batch(batch(spark, 5), 5)
    assert contents(table, spark) == expected(6)
    resumed = UpsertTable(table.path, ["key"], compact_every=3)
    for n in range(5, 9):  # the failed batch comes again
        resumed.write_batch(batch(spark, n), n)
    assert contents(resumed, spark) == contents(table, spark) == expected(9)


def test_late_trades_are_counted_over_more_than_a_hundred_batches(spark, scratch_dir):
    def trade(i, when):
        return i, "A", when, 10.0, 1.0, "X", [], when

    start = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    for n in range(110):
        rows = [trade(n, start + dt.timedelta(days=n))]
        # From the third batch on, every batch brings one trade from before the watermark.
        rows += [trade(1000 + n, start)] if n > 2 else []
        spark.createDataFrame(rows, schemas.TRADES).coalesce(1).write.parquet(f"{scratch_dir}/in/{n:03d}")
    source = streams.read_stream_files(spark, schemas.TRADES, f"{scratch_dir}/in/*", max_files=1)
    run = streams.StreamRun(f"{scratch_dir}/run")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        table, late = streams.run_trade_bars(source, run, watermark="1 hour")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert late == 107 and table.read(spark).count() == 110
