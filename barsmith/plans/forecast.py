"""Close-price forecasting jobs: fit, evaluate, backtest and forecast per ticker.

The forecaster predicts a day's close from its date (as the number YYYYMMDD)
and open. Per ticker, history is split by time, scaled, and one LSTM is
fitted on the train split (see ``barsmith.operators.lstm``).

Two scalings exist. ``per_split`` (the default) fits every scaler on the split
it scales and scales a forecast row by itself; a forecast row then always
becomes [0, 0], so the forecast ignores the slot's date and open. ``train`` fits every scaler on the train split, so
forecasts depend on their inputs; use it for real forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from barsmith.operators import forecast, history, lstm, splits, walk_forward
from barsmith.runtime import run_dir
from barsmith.schemas import PREDICTION, PREDICTION_COLUMNS
from barsmith.sources.tables import ParquetStore, path_exists, read_table, stage

EPOCHS = 100
SEED = 0

# The fixed stand-in model of lstm_score: every input weight 0.1, every
# recurrent weight -0.05, biases 0, every output weight 1/16.
STAND_IN_WEIGHTS = (0.1, -0.05, 1.0 / 16)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def _persist(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write an expensive intermediate (such as fitted models) once and read it back."""
    return stage(spark, df, run_dir(spark, label))


def content_key(df: DataFrame) -> tuple:
    """A key of a table's rows, whatever their order: the same rows give the same key, changed ones another.

    Two independent 64-bit hashes of every row are summed, and the rows counted, in one aggregate.
    """
    hashes = [F.xxhash64(*df.columns), F.xxhash64(F.lit("other"), *df.columns)]
    return tuple(df.agg(F.count("*"), *(F.sum(h.cast("decimal(38,0)")) for h in hashes)).first())


def trained_models(
    spark: SparkSession, data_dir: str, scaling: str = "per_split", epochs: int = EPOCHS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Prepared rows and the model table for a folder's history, fitted once per content.

    Training is seeded per ticker, so the models of one history are fixed. The
    model table is written to the shared folder on first use and read back by
    every later job of the session that asks for a history with the same rows,
    scaling, epochs and seed; a changed row retrains.
    """
    key = (content_key(_history(spark, data_dir)), scaling, epochs, seed)
    registry = _model_registry(spark)
    known = registry.get(key)
    if known is None or not all(path_exists(spark, folder) for folder in known[0]):
        # The prepared rows are read several times (to size and range-partition
        # the fit, then by backtests and forecasts), so they are staged once.
        rows_folder, models_folder = run_dir(spark, "training"), run_dir(spark, "models")
        prepared = stage(spark, splits.prepare_training_data(_history(spark, data_dir), scaling), rows_folder)
        fitted = stage(spark, lstm.fit_models(prepared, epochs=epochs, seed=seed), models_folder)
        known = ((rows_folder, models_folder), prepared, fitted)
        registry[key] = known
    return known[1], known[2]


def _model_registry(spark: SparkSession) -> dict:
    sc = spark.sparkContext
    if not hasattr(sc, "_barsmith_models"):
        sc._barsmith_models = {}
    return sc._barsmith_models


# --- building blocks ----------------------------------------------------------------


def train_models(history_df: DataFrame, scaling: str = "per_split", epochs: int = EPOCHS, seed: int = SEED):
    """Prepared training rows and the fitted model table for every ticker."""
    prepared = splits.prepare_training_data(history_df, scaling)
    models = lstm.fit_models(prepared, epochs=epochs, seed=seed)
    return prepared, models


def backtest_rows(prepared: DataFrame, models: DataFrame) -> DataFrame:
    """True against predicted close on each ticker's test split, in price units.

    The test split is fed as one sequence from zero state and outputs are
    mapped back with the test split's close range.
    """
    test = prepared.where(F.col("split") == "test").select(
        "ticker",
        "seq",
        "date_numeric",
        F.col("z_date").alias("x1"),
        F.col("z_open").alias("x2"),
        "open",
        "close",
        "test_min",
        "test_max",
    )
    scored = lstm.score_models(test, models, carry_state=True)
    return scored.select(
        "ticker",
        "seq",
        "date_numeric",
        F.col("close").alias("actual"),
        splits.denormalize(F.col("score"), F.col("test_min"), F.col("test_max")).alias("predicted"),
        "open",
    )


def slot_forecasts(
    slots: DataFrame,
    history_df: DataFrame,
    prepared: DataFrame,
    models: DataFrame,
    scaling: str,
) -> DataFrame:
    """Predicted close per (ticker, date_numeric) slot, each slot scored from zero state."""
    keys = slots.select("ticker", "date_numeric").distinct()
    if scaling == "per_split":
        # Each slot is scaled by itself, which maps any row to [0, 0].
        inputs = keys.select("ticker", "date_numeric", F.lit(0.0).alias("x1"), F.lit(0.0).alias("x2"))
        ranges = prepared.groupBy("ticker").agg(F.first("test_min").alias("lo"), F.first("test_max").alias("hi"))
    else:
        inputs = splits.forecast_inputs(keys, history_df).select(
            "ticker", "date_numeric", F.col("z_date").alias("x1"), F.col("z_open").alias("x2")
        )
        ranges = splits.train_statistics(history_df).select(
            "ticker", F.col("min_close").alias("lo"), F.col("max_close").alias("hi")
        )
    features = inputs.where(F.col("x1").isNotNull() & F.col("x2").isNotNull()).withColumn(
        "seq", F.col("date_numeric")
    )
    scored = lstm.score_models(features, models, carry_state=False)
    return scored.join(ranges, "ticker").select(
        "ticker", "date_numeric", splits.denormalize(F.col("score"), F.col("lo"), F.col("hi")).alias("prediction")
    )


def forecast_into_store(
    spark: SparkSession,
    history_df: DataFrame,
    store: ParquetStore,
    scaling: str = "per_split",
    epochs: int = EPOCHS,
    seed: int = SEED,
    trained: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Fit per-ticker models, record epoch errors and write forecasts into the store.

    Reads the store's ``prediction`` table, fills every slot's prediction
    (null when the ticker has no train row), overwrites that same table from
    staged rows so no row is lost, keeps ``epoch_metrics`` beside it, and
    returns the prediction table as read back.
    """
    if trained is None:
        # Both are read several times, so both are written once.
        prepared = _persist(spark, splits.prepare_training_data(history_df, scaling), "training")
        models = _persist(spark, lstm.fit_models(prepared, epochs=epochs, seed=seed), "models")
    else:
        prepared, models = trained
    store.overwrite(lstm.epoch_metrics(models), "epoch_metrics")
    slots = store.read("prediction", PREDICTION)
    scores = slot_forecasts(slots, history_df, prepared, models, scaling)
    store.overwrite(forecast.fill_predictions(slots, scores), "prediction")
    return store.read("prediction", PREDICTION).select(*PREDICTION_COLUMNS)


# --- jobs over a folder of input tables ----------------------------------------------


def lstm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed stand-in LSTM run over each ticker's standardized history, state carried."""
    h = history.with_seq(_history(spark, data_dir))
    w = Window.partitionBy("ticker")
    d = F.col("date_numeric").cast("double")
    o = F.col("open")
    feats = h.select(
        "ticker",
        "seq",
        "date_numeric",
        splits.zscore(d, F.avg(d).over(w), F.stddev_pop(d).over(w), F.min(d).over(w), F.max(d).over(w)).alias("x1"),
        splits.zscore(o, F.avg(o).over(w), F.stddev_pop(o).over(w), F.min(o).over(w), F.max(o).over(w)).alias("x2"),
    )
    params = lstm.stand_in_params(*STAND_IN_WEIGHTS)
    return lstm.score_fixed(feats, params, carry_state=True).select("ticker", "seq", "date_numeric", "score")


def lstm_fit(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """One fitted model per ticker: weights, split sizes and final train/test RMSE."""
    _, models = trained_models(spark, data_dir, "per_split", epochs, seed)
    return models.select(
        "ticker",
        "n_train",
        "n_test",
        "epochs",
        F.element_at("train_rmse", -1).alias("train_rmse"),
        F.element_at("test_rmse", -1).alias("test_rmse"),
        "params",
    )


def epoch_metrics(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Train and test RMSE after every epoch, per ticker."""
    _, models = trained_models(spark, data_dir, "per_split", epochs, seed)
    return lstm.epoch_metrics(models)


def backtest(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Actual against predicted close on every ticker's test split."""
    prepared, models = trained_models(spark, data_dir, "per_split", epochs, seed)
    return backtest_rows(prepared, models).drop("open")


def backtest_error(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Backtest RMSE in price units next to the naive open-as-close RMSE, per ticker."""
    prepared, models = trained_models(spark, data_dir, "per_split", epochs, seed)
    rows = backtest_rows(prepared, models)
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("open") - F.col("actual"), 2))).alias("naive_rmse"),
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Every quarter's closes as a model fitted on earlier quarters alone would have forecast them."""
    return walk_forward.walk_forward(_history(spark, data_dir), epochs, seed).drop("open")


def day_trades(forecasts: DataFrame) -> DataFrame:
    """What buying at the open whenever a higher close is forecast, and selling at the close, would have earned.

    Each day the whole value is spread evenly over the rows bought that day; equity is the
    value of 1 after it. Days are few, so the running product over them needs no splitting.
    """
    bought = F.coalesce((F.col("open") > 0) & (F.col("predicted") > F.col("open")), F.lit(False))
    trades = forecasts.withColumn("bought", bought).withColumn(
        "gain", F.when(F.col("bought"), (F.col("actual") - F.col("open")) / F.col("open")).otherwise(0.0)
    )
    days = trades.groupBy("date_numeric").agg((1 + F.coalesce(F.avg(F.when(F.col("bought"), F.col("gain"))), F.lit(0.0))).alias("growth"))
    so_far = Window.orderBy("date_numeric").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equity = days.select("date_numeric", F.product("growth").over(so_far).alias("equity"))
    return trades.join(equity, "date_numeric").select(
        "ticker", "date_numeric", "open", "actual", "predicted", "bought", "gain", "equity"
    )


def day_trade_backtest(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Day trading on the walk-forward forecasts of the history with one row per ticker and day."""
    rows = history.dedupe_history_days(_history(spark, data_dir))
    # Trained once: the rows are read for the trades and again for the daily equity.
    return day_trades(_persist(spark, walk_forward.walk_forward(rows, epochs, seed), "walk-forward"))
