"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Unit vectors are assigned to the cell of the centre with the largest cosine. A
vector is compared with the members of its own cell and with visitors: vectors that
can be linked with a member of that cell. Linked vectors are at most `REACH` apart, so
their cosines with two centres differ by at most that times the centres' distance, and
no link across cell borders is missed. Centres are fitted on at most `SAMPLE` vectors; every
vector is assigned and compared.

Comparisons happen within groups (equal, not null) only. A cell is dealt out in
blocks of bounded size, and each task multiplies one block of members with one block
of candidates in double precision. A task returns counts and one link per vector and
block component, never the pairs. Equal vectors are reduced to one first.

Vectors that are null, zero or hold a null or non-finite component are linked with
nothing, as are vectors without a group. A null id belongs to no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.graph import components
from barsmith.runtime import ship_package, stored

MIN_COSINE = 0.98
#: Distance of two unit vectors at the least cosine, and a little for rounding.
REACH = (2 - 2 * MIN_COSINE) ** 0.5 + 1e-9
SAMPLE = 20_000
CELL_ROWS = 3000
BLOCK_ROWS = 1500
MAX_CELLS = 1024


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine with their members."""
    rng = np.random.default_rng(seed)
    found = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        member = np.argmax(sample @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, member, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 0, sums / np.maximum(size, 1e-300), found)
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))


def compare(group: pa.Table) -> pa.Table:
    """Links between the members and the candidates of one pair of blocks."""
    home = group.column("home").to_numpy()
    ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
    rows = _matrix(group.column("unit"))
    left, right = np.flatnonzero(home), np.flatnonzero(~home)
    near = (rows[left] @ rows[right].T >= MIN_COSINE) & (ids[left][:, None] != ids[right][None])
    n_links = near @ copies[right]
    far = np.iinfo(np.int64).max
    a, b = ids[left].copy(), ids[right].copy()
    while near.any():
        low_a = np.minimum(a, np.where(near, b[None], far).min(1))
        low_b = np.minimum(b, np.where(near, low_a[:, None], far).min(0))
        if (low_a == a).all() and (low_b == b).all():
            break
        a, b = low_a, low_b
    linked = near.any(0)
    return pa.table(
        {
            "id": np.concatenate([ids[left], ids[right][linked]]),
            "least": np.concatenate([a, b[linked]]),
            "n_links": np.concatenate([n_links, np.zeros(linked.sum(), np.int64)]).astype(np.int64),
        }
    )


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", group: str = "label") -> DataFrame:
    """One row per vector: id, n_links (other vectors linked directly), component_id (the smallest id it can reach), kept."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(f"`{vec_id}`").cast("long").alias("id"),
        F.col(f"`{vector}`").cast("array<double>").alias("vector"),
        F.col(f"`{group}`").alias("group"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = valid & F.col("group").isNotNull() & F.col("id").isNotNull()
    rows = stored(rows.withColumn("key", F.when(usable, F.struct("group", "vector"))).select("id", "key"), "vectors")
    distinct = stored(
        rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct"
    )
    shape = distinct.agg(F.count("*"), F.approx_count_distinct("key.group")).first()
    cells = int(np.clip(shape[0] / max(shape[1], 1) / CELL_ROWS, 1, MAX_CELLS))
    sample = distinct.select("key.vector", F.xxhash64("id").alias("order")).orderBy("order").limit(SAMPLE).toPandas()
    by_size: dict[int, list] = {}
    for v in sample["vector"]:
        by_size.setdefault(len(v), []).append(v)
    shared = spark.sparkContext.broadcast({n: centres(unit(np.array(v, float)), cells) for n, v in by_size.items()})

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, visits, own = [], [], []
            for v in batch.column("vector"):
                row = np.array(v.as_py(), float)
                row = row / np.abs(row).max()
                row /= np.linalg.norm(row)
                middle = shared.value.get(len(row))
                cosine = middle @ row if middle is not None else np.zeros(1)
                units.append(row)
                own.append(int(cosine.argmax()))
                apart = np.linalg.norm(middle - middle[own[-1]], axis=1) if middle is not None else np.zeros(1)
                visits.append(np.flatnonzero(cosine >= cosine.max() - REACH * apart - 1e-12).astype(np.int32))
            yield pa.RecordBatch.from_pydict(
                {k: batch.column(k) for k in ("id", "copies", "place")}
                | {"unit": pa.array(units, pa.list_(pa.float64())), "cell": pa.array(own, pa.int32()), "visits": pa.array(visits, pa.list_(pa.int32()))}
            )

    # Vectors of different lengths are never compared.
    place = F.xxhash64("key.group", F.size("key.vector"))
    placed = stored(
        distinct.select("id", "copies", place.alias("place"), "key.vector").mapInArrow(
            assigned, "id long, copies long, place long, unit array<double>, cell int, visits array<int>"
        ),
        "cells",
    )
    members = placed.select("id", "copies", "place", "unit", "cell")
    visitors = placed.select("id", "copies", "place", "unit", F.explode("visits").alias("cell"))
    sizes = visitors.groupBy("place", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        members.join(sizes, ["place", "cell"])
        .select("*", block.alias("i"), every.alias("j"), F.lit(True).alias("home"))
        .union(visitors.join(sizes, ["place", "cell"]).select("*", every.alias("i"), block.alias("j"), F.lit(False).alias("home")))
    )
    found = stored(
        blocks.select("place", "cell", "i", "j", "home", "id", "copies", "unit")
        .groupBy("place", "cell", "i", "j")
        .applyInArrow(compare, "id long, least long, n_links long"),
        "near",
    )
    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    reached = components(found.select("id", "least"))
    owner = distinct.join(links, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
    owner = owner.select(
        "key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.join(owner, "key", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
