"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from barsmith.llm import lexical_search
from barsmith.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, best):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    wanted: dict[int, set] = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    rows = set()
    for item, of in wanted.items():
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in of}
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in of if t in bag)
            scores += [(-score, doc)] if score else []
        rows |= {(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:best], 1)}
    return rows


def corpus():
    rng = random.Random(5)
    words = ["the", "The", "of", "Ünder", "ünder", "x1", "y", "日本", "a", "co-op", "ß"] + [f"w{k}" for k in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[3]] * 60 + [" ".join(reversed(texts[4].split()))] * 5 + [None, "", " .,;\x7f", "the " * 30_000]
    docs = list(enumerate(texts, 10))
    rng.shuffle(docs)
    items = [(k, " ".join(rng.sample(words, 6))) for k in range(12)] + [(3, "w1 w2"), (3, "w1 w2"), (20, None), (21, "absent")]
    return docs, items


@pytest.mark.parametrize("block_items, cells", [(1000, 1 << 21), (5, 600)])
def test_rankings_equal_scoring_everything(spark, monkeypatch, block_items, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    docs, items = corpus()
    # The extra columns have names that the search uses itself.
    given = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, score int").repartition(7)
    out = search(given, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"))
    assert {tuple(r) for r in out.collect()} == expected(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(none, items).collect() == []
    assert search(spark.createDataFrame([(1, "word")], "doc_id long, text string"), items.limit(0)).collect() == []
