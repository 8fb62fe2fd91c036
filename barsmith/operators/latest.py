"""Pick one row per key by an explicit order: the building block of every
"last arrival wins" and "latest row" rule in the package.

Planned as ``row_number() == 1`` over a window partitioned by the key; Spark
rewrites that into a WindowGroupLimit that already trims each map partition
to one row per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order`` (ascending columns)."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending columns)."""
    w = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_first() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
