"""Held-out accuracy on invented words, with misspellings never seen in training."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barsmith.llm import toxicity
from barsmith.llm.toxicity import Model, fit, gather, learn, score


def test_finds_unseen_misspellings(spark):
    # "grumblefax" and "snarkwort" stand for insults; they are made up for the test.
    rng = random.Random(1)
    neutral = ["".join(rng.choices("abdeilmnoprstu", k=rng.randrange(2, 9))) for _ in range(400)]

    def text(bad):
        words = rng.choices(neutral, k=rng.randrange(20, 120))
        for word in bad:
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    train = [(i, text(rng.choices(["grumblefax", "snarkwort"], k=3) if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(3000)]
    model = fit(spark.createDataFrame([*train, (None, None, None), (9000, None, 0)], "id long, text string, label int"))
    fresh = [(i, text(["grumblefaxx", "snarkwortt", "grumblefaks"] if i % 2 else []), "x") for i in range(200)]
    docs = spark.createDataFrame([*fresh, (300, None, "x"), (301, "", "x")], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    right = sum((got[i] >= 0.3) == bool(i % 2) for i in range(200))
    assert right >= 190, right
    assert got[300] == got[301] and 0 <= got[300] <= 1


def test_without_labels_every_text_is_scored(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "id long, text string, label int")
    assert score(docs, fit(docs)).count() == 1


def test_unlabelled_rows_push_no_real_label_out(spark, monkeypatch):
    """However many pseudo-labels come along, every chosen real text stays in training."""
    trained = []
    monkeypatch.setattr(toxicity, "train", lambda bags, odds: trained.append((bags, odds)))
    texts = spark.range(103_000).select("id", F.when(F.col("id") < 3000, "genuine").otherwise("other words").alias("text"), F.lit(9).alias("label"))
    real = spark.range(3000).select("id", (F.col("id") % 3 == 0).cast("int").alias("label"))
    pseudo = spark.range(3000, 103_000).select("id", F.lit(1).alias("label"))
    sample = gather(texts, real, 5000)
    learn(sample)
    learn(sample, gather(texts, pseudo, 5000))
    (alone, _), (joined, odds) = trained
    kinds = [sorted((label, len(b)) for label, b, _ in bags) for bags in (alone, joined)]
    assert len(alone) == 3000 and len(joined) == 8000
    # The pseudo-labelled texts differ from the real ones in their number of subwords.
    assert [k for k in kinds[1] if k in set(kinds[0])] == kinds[0]
    # Shares follow the real labels: 1 to 2, although the sample holds 6000 to 2000.
    assert np.isclose(odds, (1000 / 6000) / (2000 / 2000))


def test_scores_add_up_over_subwords():
    """Against one word after the other, with repeated, long, odd and missing words."""
    rng = np.random.default_rng(2)
    model = Model(rng.normal(size=toxicity.BUCKETS), 0.3)
    texts = ["", None, "a", "Ünï a A a", "x" * 3000 + " y", " ".join(f"w{k} the" for k in range(500)), "a"]

    def weight(word):
        words, at, _ = toxicity._distinct(pa.array([word]))
        return model.weights[np.concatenate([b for b, _ in toxicity._subwords(*toxicity._marked(words, at))])].mean()

    want = []
    for text in texts:
        each = [weight(w) for w in (text or "").split()]
        want.append(1 / (1 + np.exp(-0.3 - sum(each) / np.sqrt(max(len(each), 1)))))
    assert np.allclose(model.scores(pa.array(texts)), want)
