"""Physical-plan checks: pushdown, pruning, no single-partition funnels, Python only where needed."""

from __future__ import annotations

import pytest

from barsmith.plans import forecast, history, market

BATCH_JOBS = [
    (market, n)
    for n in [
        "daily_bars", "trade_bars_moving_average", "quarantine_bad_trades", "parse_bar_responses",
        "quarantine_bad_responses", "normalize_response_bars", "missing_ranges", "request_plan",
        "moving_average_from_responses", "decode_bar_messages", "quarantine_bad_messages", "first_message",
        "last_bar_per_day", "crypto_moving_average", "price_vs_average",
    ]
] + [
    (history, n)
    for n in [
        "load_history_table", "load_prediction_table", "filter_bars", "order_bars", "latest_bar",
        "dedupe_history_days", "history_day_conflicts", "cumulative_moving_average", "latest_quote",
        "conform_quotes", "attach_latest_open", "chronological_split", "split_shapes", "target_range",
        "feature_moments", "standardize", "minmax_normalize", "regression_error", "prepare_training_data",
        "forecast_inputs",
    ]
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_batch_job_stays_in_the_jvm_and_partitioned(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text
    assert "SinglePartition" not in text, text


def test_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(history.filter_bars(spark, sf0001))
    assert "PushedFilters: [IsNotNull(date_numeric), GreaterThanOrEqual(date_numeric,20250101)" in text
    assert "EqualTo(exchange,XNYS)" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(market.first_message(spark, sf0001))
    schema = text[text.index("ReadSchema: ") :].splitlines()[0]
    assert "timestampType" not in schema and "topic" not in schema and "value:binary" in schema
    text = plan_text(history.conform_quotes(spark, sf0001))
    schema = text[text.index("ReadSchema: ") :].splitlines()[0]
    assert "volume" not in schema and "dividends" not in schema and "fetched_at" in schema


def test_model_scoring_is_the_only_python_stage(spark, sf0001):
    text = plan_text(forecast.lstm_score(spark, sf0001))
    assert text.count("MapInPandas") == 1
    assert not any(node in text for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"))
    assert "SinglePartition" not in text


def test_order_bars_lays_rows_out_by_ticker_and_seq(spark, sf001):
    from pyspark.sql import functions as F

    df = history.order_bars(spark, sf001).withColumn("pid", F.spark_partition_id())
    spread = df.groupBy("ticker").agg(F.countDistinct("pid").alias("parts"))
    assert spread.where("parts > 1").count() == 0
    rows = df.select("pid", "ticker", "seq").collect()
    by_partition: dict[int, list] = {}
    for r in rows:
        by_partition.setdefault(r["pid"], []).append((r["ticker"], r["seq"]))
    for seqs in by_partition.values():
        assert seqs == sorted(seqs)
