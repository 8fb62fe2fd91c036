"""Learned outputs: their fixed parts against SQL, the learned parts by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barsmith.plans import forecast, oracles
from barsmith.sources.tables import read_table
from compare import diff, duckdb_connection


@pytest.fixture(scope="module")
def tables(sf0001):
    return sf0001, duckdb_connection(sf0001)


def test_backtest_rows_and_naive_error_are_fixed(spark, tables):
    d, duck = tables
    rows = forecast.backtest(spark, d)
    assert diff(rows.select("ticker", "seq", "date_numeric", "actual"), duck, oracles.BACKTEST_ROWS) is None
    errors = forecast.backtest_error(spark, d)
    assert diff(errors.select("ticker", "n_test", "naive_rmse"), duck, oracles.BACKTEST_NAIVE_ERROR) is None
    assert all(math.isfinite(r["rmse"]) and r["rmse"] >= 0 for r in errors.collect())
    assert all(math.isfinite(r["predicted"]) for r in rows.collect())


def test_epoch_metrics_cover_every_epoch(spark, tables):
    d, duck = tables
    metrics = forecast.epoch_metrics(spark, d)
    tickers = duck.sql(oracles.BACKTEST_NAIVE_ERROR).fetchall()
    assert metrics.count() == 100 * len(tickers)
    per_ticker = metrics.groupBy("ticker").agg(F.min("epoch").alias("lo"), F.max("epoch").alias("hi")).collect()
    assert all((r["lo"], r["hi"]) == (0, 99) for r in per_ticker)
    assert metrics.where("NOT (train_rmse >= 0 AND test_rmse >= 0) OR isnan(train_rmse) OR isnan(test_rmse)").count() == 0


def test_models_are_reused_not_refitted(spark, tables):
    d, _ = tables
    first = forecast.trained_models(spark, d)[1]
    again = forecast.trained_models(spark, d)[1]
    assert first is again


def test_a_changed_close_retrains_whatever_the_file_looks_like(spark, sf0001, scratch_dir):
    """Only the rows count: their order doesn't, and neither do a file's size and time."""
    history = read_table(spark, sf0001, "daily_history")

    def key(df):
        return forecast.content_key(df)

    one = F.when((F.col("ticker") == history.first().ticker) & (F.col("date_numeric") == history.first().date_numeric), 0.01).otherwise(0.0)
    assert key(history) == key(history.repartition(7).orderBy("close"))
    assert key(history) != key(history.withColumn("close", F.col("close") + one))
    assert key(history) != key(history.union(history.limit(1)))
    models = []
    for change in (0.0, 1.0):
        changed = history.where("date_numeric < 20240901").withColumn("close", F.col("close") + change)
        changed.write.mode("overwrite").parquet(f"{scratch_dir}/daily_history.parquet")
        models.append(forecast.trained_models(spark, scratch_dir, epochs=1)[1])
    assert models[0] is not models[1]


def test_fitted_split_sizes_match_sql(spark, tables):
    d, duck = tables
    fitted = {r["ticker"]: (r["n_train"], r["n_test"]) for r in forecast.lstm_fit(spark, d).collect()}
    shapes = {}
    for ticker, split, rows, _ in duck.sql(oracles.SPLIT_SHAPES).fetchall():
        shapes.setdefault(ticker, {})[split] = rows
    expected = {t: (s["train"], s["test"]) for t, s in shapes.items() if s["train"] > 0}
    assert fitted == expected


def test_forecasts_exist_exactly_for_tickers_with_a_train_row(spark, tables, scratch_dir):
    from barsmith.schemas import PREDICTION_COLUMNS
    from barsmith.sources.tables import ParquetStore, load_predictions

    d, duck = tables
    store = ParquetStore(spark, scratch_dir)
    store.overwrite(load_predictions(read_table(spark, d, "prediction_slots")).select(*PREDICTION_COLUMNS), "prediction")
    out = forecast.forecast_into_store(
        spark, read_table(spark, d, "daily_history"), store, "train", trained=forecast.trained_models(spark, d, "train")
    )
    trained = {t for t, s, rows, _ in duck.sql(oracles.SPLIT_SHAPES).fetchall() if s == "train" and rows > 0}
    for r in out.collect():
        assert (r["prediction"] is not None) == (r["ticker"] in trained), r
