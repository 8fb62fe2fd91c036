"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A word is a bag of subwords: itself between marks and its runs of 3 to 5 bytes, each
hashed to a row of an embedding table. A text is the average of its subwords'
vectors, scaled by the root of its length so that a few words still count in a long
text, and a linear softmax over it gives the score. Subwords count less the more
texts have them, and not at all if most texts or fewer than one in a hundred do. Table and softmax are trained
together. A misspelling that never occurred in training shares most of its subwords,
and so their vectors, with the word it stands for.

The classifier is fitted on at most `sample` labelled texts of each class, taken in
the order of a hash of their ids; scores are set back to the classes' true shares.
Every text is scored, repeated rows too. Null and empty texts get the
score of a text without words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.words import Words, range_keys, slices, split_words
from barsmith.runtime import ship_package

BUCKETS = 1 << 20
SIZES = (3, 4, 5)
DIMENSIONS = 4
SAMPLE = 2500
#: Training steps, and texts in each.
STEPS = 800
BATCH = 64
DECAY = 1e-4


def _marked(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words' bytes, each word between marks, and where each ends. < and > never touch another word."""
    length = words.end[at] - words.start[at] + 2
    ends = np.cumsum(length)
    inside = np.arange(int(length.sum())) + np.repeat(words.start[at] - 1 - (ends - length), length)
    data = words.data[np.clip(inside, 0, max(len(words.data) - 1, 0))]
    data[ends - length], data[ends - 1] = 60, 62
    return data, ends


def _subwords(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the marked words, then of their runs of each size, with the word that each belongs to."""
    first = np.concatenate([[0], ends[:-1]])
    yield (range_keys(data, first, ends) % np.uint64(BUCKETS)).astype(np.int64), np.arange(len(ends))
    place = np.repeat(np.arange(len(ends)), ends - first)
    left = np.repeat(ends, ends - first) - np.arange(len(data))
    for size in SIZES:
        start = np.flatnonzero(left >= size)
        yield (range_keys(data, start, start + size) % np.uint64(BUCKETS)).astype(np.int64), place[start]


def _distinct(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """All words, where each distinct one first stands, and which of these every word is."""
    words = split_words(texts, lower=True)
    _, at, word = np.unique(words.keys(), return_index=True, return_inverse=True)
    return words, at, word


@dataclass
class Model:
    """A text's logit is bias + sum of its words' mean subword weights / sqrt(words)."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, at, word = _distinct(texts)
        total = np.zeros(len(texts))
        count = np.bincount(words.row, minlength=len(texts))
        if len(word):
            each, subwords = np.zeros(len(at)), np.zeros(len(at))
            for buckets, owner in _subwords(*_marked(words, at)):
                each += np.bincount(owner, self.weights[buckets], len(at))
                subwords += np.bincount(owner, minlength=len(at))
            total = np.bincount(words.row, (each / subwords)[word], len(texts))
        logit = self.bias + total / np.sqrt(np.maximum(count, 1))
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as buckets and their weights."""
    for batch in batches:
        for i in range(batch.num_rows):
            part = batch.slice(i, 1)
            words, at, word = _distinct(part.column("text"))
            buckets, owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(at):
                buckets, owner = (np.concatenate(x) for x in zip(*_subwords(*_marked(words, at))))
            share = np.bincount(word, minlength=len(at)) / np.bincount(owner, minlength=len(at)) / np.sqrt(max(len(word), 1))
            used, index = np.unique(buckets, return_inverse=True)
            amount = np.bincount(index, share[owner], len(used))
            yield pa.RecordBatch.from_pydict(
                {"label": part.column("label"), "bucket": pa.array([used.astype(np.int32)]), "amount": pa.array([amount.astype(np.float32)])}
            )


def _texts_with(bags: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """How many texts have each bucket."""
    texts = np.zeros(BUCKETS, np.int64)
    for _, buckets, _ in bags:
        texts[buckets] += 1
    return texts


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], odds: float = 1.0, seed: int = 7) -> Model:
    """Fit embeddings and softmax together on (label, buckets, amounts).

    odds: how many times likelier label 1 is among all labelled texts than in the sample.
    """
    if len({label for label, _, _ in bags}) < 2:
        only = bags[0][0] if bags else 0
        return Model(np.zeros(BUCKETS), 4.0 if only else -4.0)
    rng = np.random.default_rng(seed)
    texts = _texts_with(bags)
    used = np.flatnonzero((texts >= max(2, len(bags) / 100)) & (texts <= len(bags) / 2))
    rarity = np.log((len(bags) + 1) / (texts[used] + 1))
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    bags = [(label, at[at >= 0], (a[at >= 0] * rarity[at[at >= 0]]).astype(np.float32)) for label, b, a in bags for at in [place[b]]]
    table = rng.normal(0, 0.01, (len(used), DIMENSIONS))
    softmax, bias = rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    seen_table, seen_softmax, seen_bias = np.full((len(used), 1), 1e-8), 1e-8, 1e-8
    order: list[int] = []
    for step in range(STEPS):
        if len(order) < BATCH:
            order += rng.permutation(len(bags)).tolist()
        batch, order = [bags[i] for i in order[:BATCH]], order[BATCH:]
        bucket = np.concatenate([b for _, b, _ in batch])
        amount = np.concatenate([a for _, _, a in batch])
        text = np.repeat(np.arange(len(batch)), [len(b) for _, b, _ in batch])
        vectors = np.stack([np.bincount(text, column[bucket] * amount, len(batch)) for column in table.T], 1)
        logits = vectors @ softmax + bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(batch)), [label for label, _, _ in batch]] -= 1
        error /= len(batch)
        back = error @ softmax.T
        slope = np.stack([np.bincount(bucket, column[text] * amount, len(used)) for column in back.T], 1)
        slope += DECAY * table
        turn, lift = vectors.T @ error, error.sum(0)
        # Each step shrinks with the slopes seen so far (Adagrad) and towards the end.
        seen_table += (slope**2).mean(1, keepdims=True)
        seen_softmax += (turn**2).mean()
        seen_bias += (lift**2).mean()
        rate = 0.1 * (1 - step / STEPS)
        table -= rate * slope / np.sqrt(seen_table)
        softmax -= rate * turn / np.sqrt(seen_softmax)
        bias -= rate * lift / np.sqrt(seen_bias)
    weights = np.zeros(BUCKETS)
    weights[used] = (table @ (softmax[:, 1] - softmax[:, 0])) * rarity
    return Model(weights, float(bias[1] - bias[0] + np.log(odds)))


def _chosen(labels: DataFrame, sample: int) -> DataFrame:
    """At most `sample` ids of each label, in the order of a hash of the id."""
    parts = [labels.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample) for label in (0, 1)]
    return parts[0].union(parts[1])


@dataclass
class Sample:
    """Labelled texts as (label, buckets, amounts), and how many texts each label has in all."""

    bags: list[tuple[int, np.ndarray, np.ndarray]]
    every: dict[int, int]


def gather(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Sample:
    """A bounded sample of texts (id, text) with labels (id, label 0 or 1).

    At most `sample` rows of each label are chosen, by id and label alone, so no other text
    leaves its place; only hashed counts of the chosen texts reach the driver. Of texts that
    share an id, one counts.
    """
    ship_package(texts.sparkSession)
    known = labels.where("label IN (0, 1) AND id IS NOT NULL").select("id", F.col("label").cast("int").alias("label")).distinct()
    known = known.join(texts.select("id").distinct(), "id", "left_semi")
    # Twice `sample` rows at most: small enough to send to every task.
    chosen = F.broadcast(_chosen(known, sample))
    rows = texts.select("id", "text").join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    bags = rows.repartition(24, "id").mapInArrow(_bags, "label int, bucket array<int>, amount array<float>").toArrow()
    columns = [bags.column(k) for k in ("label", "bucket", "amount")]
    found = [(label.as_py(), b.values.to_numpy(), a.values.to_numpy()) for label, b, a in zip(*columns)]
    # Buckets of a single text take up most of the memory and are never trained.
    shared = _texts_with(found) > 1
    found = [(label, b[shared[b]], a[shared[b]]) for label, b, a in found]
    return Sample(found, {r.label: r["count"] for r in known.groupBy("label").count().collect()})


def learn(real: Sample, extra: Sample | None = None) -> Model:
    """Train on a sample, and on further texts such as pseudo-labelled ones.

    These come on top, so they displace no real label, and the classes' shares are those of the real labels.
    """
    found = real.bags + (extra.bags if extra else [])
    taken = [sum(label == k for label, _, _ in found) for k in (0, 1)]
    odds = (real.every[1] / taken[1]) / (real.every[0] / taken[0]) if all(taken) and len(real.every) == 2 else 1.0
    return train(sorted(found, key=lambda x: (x[0], len(x[1]), zlib.crc32(x[1]), zlib.crc32(x[2]))), odds)


def fit(texts: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE) -> Model:
    """Train on texts (id, text) with labels (id, label 0 or 1), which may stand in the same table."""
    return learn(gather(texts, texts if labels is None else labels, sample))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; an existing column named `into` is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", times=4)
        found = [shared.value.scores(p.column("text")) for p in parts]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(into, scores(F.col(f"`{text}`")))
