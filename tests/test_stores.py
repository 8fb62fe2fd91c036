"""Stored tables: overwrites from staged rows, idempotent reruns, declared types."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from barsmith import schemas
from barsmith.plans import etl
from barsmith.schemas import PREDICTION
from barsmith.sources.tables import ParquetStore, read_table
from barsmith.streaming.bars import read_stream_files


@pytest.mark.parametrize("base", ["{}", "{}/with space", "{}//twice", "relative"])
def test_rewriting_the_table_that_was_read_keeps_every_row(spark, scratch_dir, base):
    base = os.path.relpath(scratch_dir) if base == "relative" else base.format(scratch_dir)
    store = ParquetStore(spark, base)
    store.overwrite(spark.range(7).select(F.col("id").alias("x")), "t")
    current = store.read("t", "x long")
    store.overwrite(current.withColumn("x", F.col("x") * 2), "t")
    assert sorted(r.x for r in store.read("t", "x long").collect()) == [0, 2, 4, 6, 8, 10, 12]


def test_history_etl_rerun_leaves_the_same_tables(spark, sf0001, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    responses = read_table(spark, sf0001, "bar_responses")
    quotes = read_table(spark, sf0001, "quotes")
    first = sorted(map(tuple, etl.run_history_etl(spark, responses, quotes, store).collect()))
    first_pred = sorted(map(tuple, store.read("prediction", schemas.PREDICTION).collect()))
    second = sorted(map(tuple, etl.run_history_etl(spark, responses, quotes, store).collect()))
    second_pred = sorted(map(tuple, store.read("prediction", schemas.PREDICTION).collect()))
    assert first == second and first_pred == second_pred
    assert all(r[2] is None for r in first_pred)
    assert {r[0] for r in first_pred} == {"2026-06-30"}
    assert store.read("history", schemas.HISTORY).schema == schemas.HISTORY


def test_history_overwrite_replaces_old_rows(spark, sf0001, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    junk = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, "JUNK", 20000101)], schemas.HISTORY)
    store.overwrite(junk, "history")
    out = etl.overwrite_history(spark, read_table(spark, sf0001, "daily_history"), store)
    assert out.where("ticker = 'JUNK'").count() == 0
    assert out.count() == read_table(spark, sf0001, "daily_history").count()


def test_jdbc_store_stages_rows_and_declares_types(spark, scratch_dir, monkeypatch):
    from barsmith.sources import tables

    calls = []

    def capture(df, url, table, properties, column_types, batchsize):
        calls.append((sorted(r.id for r in df.collect()), df.inputFiles()[0], url, table, column_types, batchsize))

    monkeypatch.setattr(tables, "jdbc_overwrite", capture)
    store = tables.JdbcStore(spark, "jdbc:example:market", {"user": "reader"}, staging=f"{scratch_dir}/staging")
    store.overwrite(spark.range(3), "history")
    rows, staged_file, url, table, types, batch = calls[0]
    assert rows == [0, 1, 2] and "/staging/" in staged_file
    assert (url, table, types, batch) == ("jdbc:example:market", "history", schemas.HISTORY_JDBC_TYPES, 10_000)


def test_topic_offsets_continue_across_publishes(spark, sf0001, scratch_dir):
    from barsmith.sources import topic

    sink = topic.ParquetTopic(f"{scratch_dir}/topic", "bars.test", partitions=3)
    responses = read_table(spark, sf0001, "bar_responses")
    etl.publish_bars(responses, sink)
    first = sink.read(spark).count()
    etl.publish_bars(responses, sink)
    rows = sink.read(spark).collect()
    assert len(rows) == 2 * first
    ids = [(r["partition"], r["offset"]) for r in rows]
    assert len(set(ids)) == len(ids)
    for p in {r["partition"] for r in rows}:
        offsets = sorted(r["offset"] for r in rows if r["partition"] == p)
        assert offsets == list(range(len(offsets)))


def test_history_etl_quarantines_unusable_responses(spark, data_root, scratch_dir):
    from barsmith.sources import responses as rest

    d = f"{data_root}/sf0.01"
    store = ParquetStore(spark, scratch_dir)
    responses = read_table(spark, d, "bar_responses")
    etl.run_history_etl(spark, responses, read_table(spark, d, "quotes"), store)
    stored = store.read("response_quarantine", rest.response_quarantine(responses).schema)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rest.response_quarantine(responses).collect()))
    assert stored.count() > 0


def test_resumed_stream_reads_files_of_any_age(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"

    def drain():
        rows = read_stream_files(spark, StructType().add("id", LongType()), source)
        query = rows.writeStream.option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True)
        query.format("parquet").start(out).awaitTermination()
        return spark.read.parquet(out).count()

    spark.range(3).coalesce(1).write.parquet(source)
    assert drain() == 3
    present = set(os.listdir(source))
    spark.range(4).coalesce(1).write.mode("append").parquet(source)
    for name in set(os.listdir(source)) - present:
        os.utime(f"{source}/{name}", (time.time() - 10 * 86400,) * 2)
    assert drain() == 7


def test_store_reads_text_placeholders_and_other_table_names(spark, scratch_dir):
    store = ParquetStore(spark, scratch_dir, {"prediction": "PREDICTION_DATA"})
    # A table made up as an older job would have written it: numbers and placeholders as text.
    rows = [("2026-07-01", 20260701, "NULL", "A"), ("2026-07-01", 20260701, " 1.5 ", "B"), ("2026-07-01", 20260701, None, "C")]
    old = spark.createDataFrame(rows, "date string, date_numeric long, prediction string, ticker string")
    old.write.parquet(f"{scratch_dir}/PREDICTION_DATA")
    found = store.read("prediction", PREDICTION)
    assert {r.ticker: r.prediction for r in found.collect()} == {"A": None, "B": 1.5, "C": None}
    store.overwrite(found, "prediction")
    assert store.read("prediction", PREDICTION).count() == 3
