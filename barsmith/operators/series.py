"""Per-ticker series operators: cumulative moving average and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.payloads import nan_to_null


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def cumulative_moving_average(
    df: DataFrame,
    value: str = "close",
    order: Sequence[str | Column] = ("day",),
    key: str = "ticker",
    out: str = "cma",
) -> DataFrame:
    """Mean of ``value`` over each row and every earlier row of its key.

    Rows count, not distinct order values (a ROWS frame, so ties never merge).
    Nulls and NaN are skipped; the mean stays null until a value appears.
    The window is partitioned by ``key``, so one task holds one series.
    """
    w = (
        Window.partitionBy(key)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.avg(nan_to_null(F.col(value))).over(w))


def price_vs_average(
    series: DataFrame,
    price: str = "close",
    average: str = "cma",
    order: str = "day",
    key: str = "ticker",
) -> DataFrame:
    """Long-form chart data: (ticker, step, series, value), step 0-based per ticker."""
    w = Window.partitionBy(key).orderBy(order)
    stepped = series.select(
        key,
        (F.row_number().over(w) - 1).cast("int").alias("step"),
        F.col(price).alias("price"),
        F.col(average).alias("average"),
    )
    return stepped.unpivot(
        [key, "step"], ["price", "average"], "series", "value"
    )
