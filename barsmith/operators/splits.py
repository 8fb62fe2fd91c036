"""Time-ordered train/test splits and per-split scaling.

Each ticker's history is ordered in time; the last ``ceil(3n/10)`` rows are the
test split and the rest train, never shuffled. Scalers are fitted per ticker
and split, as the forecaster does:

* features are standardized by mean and *population* deviation;
* the target is min-max scaled;
* a constant column (min == max) maps to 0 rather than dividing by zero.

Everything is computed with windows partitioned by ticker. The statistics
windows partition by (ticker, split), which the ticker partitioning already
satisfies, so the whole preparation costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.history import latest_bar, with_seq

TEST_TENTHS = 3


def test_rows(n: Column) -> Column:
    """ceil(3n/10) in exact integer arithmetic."""
    return ((n * TEST_TENTHS + 9) / 10).cast("long")


def chronological_split(history: DataFrame) -> DataFrame:
    """Every history row with ``seq`` and ``split`` ('train' or 'test')."""
    numbered = with_seq(history)
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return numbered.withColumn("_n", n).withColumn(
        "split",
        F.when(F.col("seq") > F.col("_n") - test_rows(F.col("_n")), "test").otherwise("train"),
    ).drop("_n")


def split_shapes(history: DataFrame, cols: int = 2) -> DataFrame:
    """Row and column counts of each ticker's train and test splits (two rows per ticker)."""
    counts = history.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    test = test_rows(F.col("n"))
    return counts.select(
        "ticker",
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("split"), (F.col("n") - test).alias("row_count")),
                F.struct(F.lit("test").alias("split"), test.alias("row_count")),
            )
        ),
    ).select("ticker", "split", F.col("row_count").cast("long"), F.lit(cols).alias("cols"))


def target_range(split: DataFrame, target: str = "close") -> DataFrame:
    """Smallest and largest target per ticker and non-empty split."""
    return split.groupBy("ticker", "split").agg(
        F.min(target).alias(f"min_{target}"), F.max(target).alias(f"max_{target}")
    )


def feature_moments(split: DataFrame) -> DataFrame:
    """Mean and population deviation of date_numeric and open per ticker and split."""
    d = F.col("date_numeric").cast("double")
    return split.groupBy("ticker", "split").agg(
        F.avg(d).alias("mean_date"),
        F.stddev_pop(d).alias("std_date"),
        F.avg("open").alias("mean_open"),
        F.stddev_pop("open").alias("std_open"),
    )


def zscore(x: Column, mean: Column, std: Column, lo: Column, hi: Column) -> Column:
    """(x - mean) / std; 0 for a constant column (lo == hi)."""
    return F.when(lo == hi, F.lit(0.0)).otherwise((x - mean) / std)


def minmax(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0 for a constant column."""
    return F.when(lo == hi, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def denormalize(y: Column, lo: Column, hi: Column) -> Column:
    """Inverse of minmax: y * (hi - lo) + lo, unclipped."""
    return y * (hi - lo) + lo


def _stats(x: Column, w: Window, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_mean": F.avg(x).over(w),
        f"{prefix}_std": F.stddev_pop(x).over(w),
        f"{prefix}_min": F.min(x).over(w),
        f"{prefix}_max": F.max(x).over(w),
    }


def standardize(split: DataFrame) -> DataFrame:
    """z_date and z_open standardized within each row's ticker and split."""
    w = Window.partitionBy("ticker", "split")
    d = F.col("date_numeric").cast("double")
    s = split.withColumns({**_stats(d, w, "_d"), **_stats(F.col("open"), w, "_o")})
    return s.select(
        "ticker",
        "seq",
        "split",
        zscore(d, F.col("_d_mean"), F.col("_d_std"), F.col("_d_min"), F.col("_d_max")).alias("z_date"),
        zscore(F.col("open"), F.col("_o_mean"), F.col("_o_std"), F.col("_o_min"), F.col("_o_max")).alias("z_open"),
    )


def minmax_normalize(split: DataFrame, target: str = "close") -> DataFrame:
    """y, the target scaled to [0, 1] within each row's ticker and split."""
    w = Window.partitionBy("ticker", "split")
    lo, hi = F.min(target).over(w), F.max(target).over(w)
    return split.select("ticker", "seq", "split", minmax(F.col(target), lo, hi).alias("y"))


def regression_error(split: DataFrame, prediction: str = "open", actual: str = "close") -> DataFrame:
    """MSE and RMSE of a prediction column against the actual, per ticker and split."""
    sq = F.pow(F.col(prediction) - F.col(actual), 2)
    return (
        split.groupBy("ticker", "split")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse"))
        .withColumn("rmse", F.sqrt("mse"))
    )


def _split_only(x: Column, which: str) -> Column:
    return F.when(F.col("split") == which, x)


def prepare_training_data(history: DataFrame, scaling: str = "per_split") -> DataFrame:
    """The model-ready table: split, standardized features, min-max target.

    ``scaling='per_split'`` fits every scaler on the row's own split.
    ``scaling='train'`` fits them on the train split and applies them to both,
    so test rows are scaled without looking at test values; a ticker with no
    train row then gets nulls. ``test_min``/``test_max`` (or, under 'train',
    the train close range in ``scale_min``/``scale_max``) map outputs back.
    """
    if scaling not in ("per_split", "train"):
        raise ValueError(f"unknown scaling {scaling!r}")
    split = chronological_split(history)
    d = F.col("date_numeric").cast("double")
    o = F.col("open")
    c = F.col("close")
    if scaling == "per_split":
        w = Window.partitionBy("ticker", "split")
        stats = {**_stats(d, w, "_d"), **_stats(o, w, "_o"), **_stats(c, w, "_c")}
    else:
        w = Window.partitionBy("ticker")
        stats = {
            **_stats(_split_only(d, "train"), w, "_d"),
            **_stats(_split_only(o, "train"), w, "_o"),
            **_stats(_split_only(c, "train"), w, "_c"),
        }
    wt = Window.partitionBy("ticker")
    stats["test_min"] = F.min(_split_only(c, "test")).over(wt)
    stats["test_max"] = F.max(_split_only(c, "test")).over(wt)
    s = split.withColumns(stats)
    return s.select(
        "ticker",
        "seq",
        "date_numeric",
        "split",
        zscore(d, F.col("_d_mean"), F.col("_d_std"), F.col("_d_min"), F.col("_d_max")).alias("z_date"),
        zscore(o, F.col("_o_mean"), F.col("_o_std"), F.col("_o_min"), F.col("_o_max")).alias("z_open"),
        minmax(c, F.col("_c_min"), F.col("_c_max")).alias("y"),
        "open",
        "close",
        "test_min",
        "test_max",
        F.col("_c_min").alias("scale_min"),
        F.col("_c_max").alias("scale_max"),
    )


def train_statistics(history: DataFrame) -> DataFrame:
    """Per ticker, the train split's feature moments and close range."""
    split = chronological_split(history).where(F.col("split") == "train")
    d = F.col("date_numeric").cast("double")
    return split.groupBy("ticker").agg(
        F.avg(d).alias("mean_date"),
        F.stddev_pop(d).alias("std_date"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.avg("open").alias("mean_open"),
        F.stddev_pop("open").alias("std_open"),
        F.min("open").alias("min_open"),
        F.max("open").alias("max_open"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )


def forecast_inputs(slots: DataFrame, history: DataFrame) -> DataFrame:
    """Scaled model input of every forecast slot from the latest open and train statistics."""
    latest = latest_bar(history).select("ticker", "open")
    stats = train_statistics(history)
    joined = slots.select("ticker", "date_numeric").join(latest, "ticker", "left").join(stats, "ticker", "left")
    d = F.col("date_numeric").cast("double")
    return joined.select(
        "ticker",
        "date_numeric",
        "open",
        zscore(d, F.col("mean_date"), F.col("std_date"), F.col("min_date"), F.col("max_date")).alias("z_date"),
        zscore(F.col("open"), F.col("mean_open"), F.col("std_open"), F.col("min_open"), F.col("max_open")).alias(
            "z_open"
        ),
        F.col("min_close").alias("train_min"),
        F.col("max_close").alias("train_max"),
    )
