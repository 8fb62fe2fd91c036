"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.runtime import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component): every linked node with the smallest node it can reach.

    `links` has two columns of nodes; order, repeats and self-links don't matter.
    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    least node nearby, until each component is a star around its smallest node.
    Passes grow with the logarithm of the longest path, and no neighbour list is
    ever gathered in one place.
    """
    a, b = links.columns
    stars = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("node", F.col("root").alias("component")).union(
                stars.select("root", "root").distinct()
            )
        state = now
        both = stars.union(stars.select("root", "node")).toDF("u", "v")
        near = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.join(near, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        )
        near = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(near, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")), "m")
        rest = near.select("u", "m")
        stars = stored(small.union(rest).toDF("node", "root").where("node != root").distinct(), "links")
