"""Ranked lexical search of a set of items over all documents.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased. Documents are reduced to the terms of the items: a bag of term counts. Two
documents with the same bag and the same length factor m score alike for every item, so
they form a class that is scored once. Rows meet by a hash of the bag and are told apart by
the bag itself. A class keeps its `best` smallest ids, since no ranking holds more.

With N documents that have terms, L terms in them and n in a document, m is
100 - 90 + (90 n N) div L. A term in df documents weighs w = floor(1000 ln((2N + 2) / (2 df + 1))).
A document's score is the sum over the item's distinct terms of w ((10^9 tf) div (1000 tf + 8 m)).

Items are handled in blocks of bounded size, each in its own pass over the documents, so
the terms sent to the tasks stay small. Rows with the same item id are one item with the
terms of all its texts. Null texts have no terms; an item without terms, or whose terms no
document has, gives no row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.words import utf8
from barsmith.runtime import ship_package, stored

#: Bytes of item text, and items, in one block; a longer item is a block of its own.
BLOCK_BYTES = 1 << 20
BLOCK_ITEMS = 1000
#: Numbers in one block of the products that score classes.
_CELLS = 1 << 21
#: Terms added up as doubles at a time: sums stay whole numbers below 2^53.
_EXACT_TERMS = 100_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(raw: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, with repeats."""
    return raw.translate(_FOLD).split()


def item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """Item ids with their terms, in blocks of bounded size."""
    block: dict[int, set[bytes]] = {}
    size = 0
    for row in items.select("item_id", "text").where("item_id IS NOT NULL").orderBy("item_id").toLocalIterator():
        raw = (row["text"] or "").encode()
        if block and row["item_id"] not in block and (size + len(raw) > BLOCK_BYTES or len(block) == BLOCK_ITEMS):
            yield block
            block, size = {}, 0
        block.setdefault(row["item_id"], set()).update(terms_of(raw))
        size += len(raw)
    if block:
        yield block


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: its number of terms, and which of the numbered ones it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids, sizes, terms, times = [], [], [], []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                words = terms_of(data[offsets[i] : offsets[i + 1]].tobytes())
                if words:
                    bag = sorted((numbers[w], c) for w, c in Counter(words).items() if w in numbers)
                    ids.append(doc)
                    sizes.append(len(words))
                    terms.append([t for t, _ in bag])
                    times.append([c for _, c in bag])
            counts = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, counts), pa.array(times, counts)],
                ["doc_id", "n", "terms", "times"],
            )

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column in one array, and the length of each list."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def _score_classes(classes: DataFrame, weights: np.ndarray, items: dict[int, np.ndarray], best: int) -> DataFrame:
    """Each task's `best` classes for every item, by score and then smallest id."""
    names = np.array(list(items), np.int64)
    has = np.repeat(np.arange(len(items)), [len(t) for t in items.values()]), np.concatenate(list(items.values()))

    def keep(found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        item, score, first = found[:3]
        order = np.lexsort((first, -score, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        return tuple(c[order[rank < best]] for c in found)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object))
        least = np.ones(len(items), np.int64)
        width = min(_EXACT_TERMS, max(1, len(weights)))
        member = np.zeros((width, len(items)))
        step = max(1, _CELLS // max(width, len(items)))
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                terms, lengths = _flat(batch.column("terms"))
                times = _flat(batch.column("times"))[0].astype(np.int64)
                row = np.repeat(np.arange(batch.num_rows), lengths)
                m = batch.column("m").to_numpy(zero_copy_only=False)[row]
                worth = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * m))
                total = np.zeros((batch.num_rows, len(items)), np.int64)
                for low in range(0, len(weights), width):
                    member[:] = 0
                    here = (has[1] >= low) & (has[1] < low + width)
                    member[has[1][here] - low, has[0][here]] = 1
                    cells = np.zeros((batch.num_rows, width))
                    here = (terms >= low) & (terms < low + width)
                    cells[row[here], terms[here] - low] = worth[here]
                    total += (cells @ member).astype(np.int64)
                hit, item = np.nonzero(total >= least)
                if not len(hit):
                    continue
                ids = batch.column("doc_ids").to_numpy(zero_copy_only=False)
                first = np.array([x[0] for x in ids], np.int64)
                new = (item, total[hit, item], first[hit], ids[hit])
                kept = keep(tuple(np.concatenate(pair) for pair in zip(kept, new)))
                full = np.bincount(kept[0], minlength=len(items)) == best
                lowest = np.full(len(items), np.iinfo(np.int64).max)
                np.minimum.at(lowest, kept[0], kept[1])
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[kept[0]]), pa.array(kept[1]), pa.array(list(kept[3]), pa.list_(pa.int64()))], ["item_id", "score", "doc_ids"]
        )

    return classes.mapInArrow(score, "item_id bigint, score bigint, doc_ids array<bigint>")


def _search_block(docs: DataFrame, block: dict[int, set[bytes]], best: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*block.values()))
    numbers = {term: i for i, term in enumerate(vocabulary)}
    bags = stored(_bags(docs, numbers), "bags")
    totals = bags.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the block at most.
    for term, n in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    m = F.expr(f"100 - 90 + (90 * n * {totals['docs']}L) div {totals['terms']}L").alias("m")
    bag = ["hash", "m", "terms", "times"]
    same = bags.where(F.size("terms") > 0).select("doc_id", m, "terms", "times").withColumn("hash", F.xxhash64("m", "terms", "times"))
    place = F.row_number().over(Window.partitionBy(*bag).orderBy("doc_id"))
    classes = (
        same.withColumn("place", place)
        .where(F.col("place") <= best)
        .groupBy(*bag)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
    )
    items = {i: np.array(sorted(numbers[t] for t in terms), np.int64) for i, terms in block.items()}
    scored = _score_classes(classes, weights, items, best)
    return scored.select("item_id", F.explode("doc_ids").alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The `best` highest-scoring documents of each item: item_id, rank from 1, doc_id and score.

    docs has doc_id and text, items item_id and text. Equal scores go by rising doc_id.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    found = [_search_block(docs, block, best) for block in item_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
