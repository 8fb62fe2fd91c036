"""Near-duplicate documents by min-max hashing of word shingles.

Texts are compared by their sets of five-word shingles; A-Z count as lower case
and a shorter text is one shingle. Under each hash permutation both the smallest
and the largest value of a set are kept, so each is evaluated for two values. Two
sets agree in any one of them with a probability equal to their similarity. Five
values make a band, and documents with an equal band are candidates. There are as many
bands as it takes for two sets at the threshold to miss each other in all of them with a
probability below one in a million: 24 at 0.85, where 60 permutations give 120 values.
Every candidate link is confirmed on the full sets.

Groups of copies are never expanded into pairs. Equal sets are first reduced to
one member. The members of each band's group are then compared with one central
document only. Where this leaves members in different components, a small group is
compared pair by pair. In a larger one, two such members can be similar only if they
share more than half of the differences that one of them has from the centre. So only
members that share one of the first differences, ordered by how few members have them,
are compared. No link between components is missed.

Texts without words are linked with nothing. A null id belongs to no component
and its row is kept. Rows that repeat an id count as one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.graph import components
from barsmith.llm.words import mix, range_keys, slices, split_words, window_keys
from barsmith.runtime import ship_package, stored

SHINGLE_WORDS = 5
#: Shared shingles per hundred of the union from which on two documents are linked.
MIN_SIMILARITY_PERCENT = 85
BAND_VALUES = 5
#: Chance that two sets at the threshold have no band in common.
MISS = 1e-6
SMALL_GROUP = 16


def bands_for(percent: int) -> int:
    """Bands that a similarity needs; an even number, since permutations give two values each."""
    return 2 * math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_VALUES) / 2 - 1e-9)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all shingles, with repeats, and each text's position in them."""
    words = split_words(texts, lower=True)
    keys, count = words.keys(), np.diff(words.first)
    size = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, count > 0)
    offsets = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(offsets[-1], np.uint64)
    at, windows = window_keys(keys, words.row, SHINGLE_WORDS)
    out[offsets[words.row[at]] + at - words.first[words.row[at]]] = windows
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    out[offsets[short]] = range_keys(keys, words.first[short], words.first[short + 1])
    return out, offsets


def band_keys(keys: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """One row of `count` band keys for each text with shingles."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors = mix(np.arange(1, count * BAND_VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    values = np.empty((len(starts), 2 * len(factors)), np.uint64)
    for i, factor in enumerate(factors if len(starts) else ()):
        permuted = keys * factor
        values[:, 2 * i] = np.minimum.reduceat(permuted, starts)
        values[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    bands = np.repeat(np.arange(count, dtype=np.uint64)[None], len(starts), 0)
    for i in range(BAND_VALUES):
        bands = mix(bands + values[:, i::BAND_VALUES] * np.uint64(3))
    return bands.view(np.int64)


_SKETCH = "id long, n_shingles long, set_key binary, bands array<long>"


def _sketches(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            keys, offsets = shingles(part.column("text"))
            sets = [np.unique(keys[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            full = np.array([len(s) > 0 for s in sets])
            at = np.concatenate([[0], np.cumsum(full * count)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(band_keys(keys, offsets, count).ravel())),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            keys, offsets = shingles(part.column("text"))
            sets = [np.unique(keys[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))], ["id", "shingles"]
            )


def _comparable(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return _with_sets(pairs, sets).where(100 * shared >= percent * union).select("a", "b")


def _compared(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every member a against its centre b: similar or not and, in large groups, how their sets differ."""
    pairs = spokes.groupBy(F.col("id").alias("a"), "b").agg(F.max("crowd").alias("crowd"))
    new, gone = F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a")
    union = F.size("set_b") + F.size("new")
    found = _with_sets(pairs, sets).select(
        "a", "b", "crowd", "set_a", "set_b", new.alias("new"), gone.alias("gone")
    )
    return found.select(
        "a",
        "b",
        F.size("set_a").alias("size"),
        F.size("set_b").alias("size_b"),
        (100 * (F.size("set_a") - F.size("new")) >= percent * union).alias("similar"),
        F.when(F.col("crowd") > SMALL_GROUP, F.concat("new", "gone")).alias("changes"),
    )


def _rarest_first(rows: DataFrame) -> DataFrame:
    """Rows with `changes` as (members, change) in the order of how many members of the centre have each.

    A part that many members have in common is a change of all of them. It comes last, so
    the few first changes hardly ever meet those of another member by chance.
    """
    each = rows.select("b", "a", F.explode("changes").alias("change"))
    members = each.groupBy("b", "change").agg(F.count("*").alias("members"))
    ordered = each.join(members, ["b", "change"]).groupBy("b", "a").agg(F.sort_array(F.collect_list(F.struct("members", "change"))).alias("changes"))
    return rows.drop("changes").join(ordered, ["b", "a"])


def _sharing_changes(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can be similar, among members of the same centre.

    `compared` has the component of each member and of its centre (component_b). Sets
    are similar if they differ in at most r * (sum of their sizes) shingles. One of the
    two, the outsider, is not similar to the centre and so differs from it in more than
    that. Both must then share over half of the other one's changes, so a shared change
    lies among the first ones of each, in any order that is the same for both, and
    enough changes must follow it.
    """
    gap, whole = 100 - percent, 100 + percent
    n = F.size("changes")
    shared = F.floor((whole * n - gap * (F.col("size") - F.col("size_b"))) / (2 * whole))
    least = F.ceil((whole * n - gap * (F.col("size") + F.col("size_b")) + whole - gap) / (2 * whole))

    def first(rows: DataFrame, count: Column) -> DataFrame:
        changes = F.slice("changes", F.lit(1), F.greatest(count, F.lit(0)).cast("int"))
        place = rows.select("b", "a", "size", "component", n.alias("n"), F.posexplode(changes).alias("at", "change"))
        place = place.withColumn("left", F.col("n") - F.col("at")).where("change.members > 1")
        return place.withColumn("change", F.col("change.change"))

    crowds = compared.where("component != component_b").select("b").distinct()
    # Read from both sides of the join.
    ordered = stored(_rarest_first(compared.join(crowds, "b", "left_semi")), "changes")
    x = first(ordered.where("component != component_b"), n - F.greatest(least, F.lit(1)) + 1).alias("x")
    y = first(ordered, n - shared).alias("y")
    # The first change that two sets share has all the others after it.
    needed = F.expr(f"{whole} * (x.n + y.n) - {gap} * (x.size + y.size)")
    enough = 2 * whole * F.least("x.left", "y.left") >= needed
    return (
        x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.change") == F.col("y.change")))
        .where("x.component != y.component")
        .where(enough)
        .select(F.greatest("x.a", "y.a").alias("a"), F.least("x.a", "y.a").alias("b"))
    )


def _split(placed: DataFrame) -> DataFrame:
    """Rows of groups (band) that hold more than one component."""
    found = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    return placed.join(found.where("lo < hi").select("band"), "band")


def _across(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one group but different components."""
    x, y = groups.alias("x"), groups.alias("y")
    return (
        x.join(y, F.col("x.band") == F.col("y.band"))
        .where("x.component < y.component")
        .where(_comparable("x.size", "y.size", percent))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )


def _centres(members: DataFrame) -> DataFrame:
    """The document (b) that the members of each band's group are compared with.

    It is the group's most central member. The large groups of a crowd of near copies overlap
    and have many such members. Where one of these is itself in a large group with a more
    central one, its groups take that one, so that few members are compared more than once.
    """
    # The member whose groups are the largest differs least from the others.
    weight = members.groupBy("id").agg(F.sum("crowd").alias("weight"))
    best = F.max(F.struct("weight", (-F.col("id")).alias("order"))).alias("best")
    centre = members.join(weight, "id").groupBy("band", "crowd").agg(best)
    large = centre.where(F.col("crowd") > SMALL_GROUP)
    leader = members.join(large.select("band", "best"), "band").groupBy("id").agg(F.max("best").alias("leader"))
    led = large.join(leader, -F.col("best.order") == F.col("id")).select("band", (-F.col("leader.order")).alias("b"))
    return led.union(centre.where(F.col("crowd") <= SMALL_GROUP).select("band", -F.col("best.order")))


def _linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of all similar pairs among rows (band, id, size, crowd) that share a band."""
    spokes = members.join(_centres(members), "band").where("id != b")
    compared = stored(_compared(spokes, sets, percent), "compared")
    links = compared.where("similar").select("a", "b")
    reached = stored(components(links), "components").toDF("node", "found")

    def placed(rows: DataFrame, node: str, into: str) -> DataFrame:
        known = rows.join(reached, rows[node] == reached.node, "left")
        return known.select(*rows.columns, F.coalesce("found", node).alias(into))

    small = _split(placed(members.where(F.col("crowd") <= SMALL_GROUP), "id", "component"))
    large = placed(placed(compared.where("changes IS NOT NULL"), "a", "component"), "b", "component_b")
    pairs = _across(small, percent).union(_sharing_changes(large, percent)).distinct()
    return components(links.union(confirmed(pairs, sets, percent)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id it can reach by links), kept.

    percent: shared shingles per hundred of the union that make a link.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    bands = bands_for(percent)
    sketches = stored(texts.mapInArrow(lambda batches: _sketches(batches, bands), _SKETCH), "sketches")

    distinct = stored(
        sketches.where("id IS NOT NULL AND set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        "sets",
    )
    members = distinct.select("id", "size", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = stored(members.join(crowded, "band"), "bands")

    # The ids grow with the corpus, so they are never broadcast.
    wanted = members.select("id").distinct().hint("merge")
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"), "shingles")
    reached = _linked(members, sets, percent)

    owner = stored(
        distinct.join(reached, distinct.id == reached.node, "left").select(
            "set_key", F.coalesce("component", "id").alias("component")
        ),
        "components",
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(owner, "set_key", "left").select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Documents without near-duplicates of a smaller id; rows that repeat an id all stay."""
    dropped = near_duplicates(docs, doc_id, text, percent).where("NOT kept").select(doc_id).distinct()
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
