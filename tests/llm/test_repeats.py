"""Removed passages against comparing every window of small documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm.repeats import drop_repeats, landmarks, recompress, remove_repeats
from barsmith.llm.words import split_words


def removed(docs, size):
    """Expected (n_words, kept text) by comparing every window with all documents of a smaller id."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    least = {}
    for i, w in words:
        for a in range(len(w) - size + 1):
            key = tuple(w[a : a + size])
            least[key] = min(least.get(key, i), i)
    out = []
    for i, w in words:
        gone = {a + k for a in range(len(w) - size + 1) if least[tuple(w[a : a + size])] < i for k in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_equals_comparing_all_windows(spark, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "é", "b.", f"w{rng.randrange(900)}"])
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 70, 200)] + [["same"] * 80, ["x", "y"] * 60]
    texts = [None, "", "  \n ", "a b"]
    for _ in range(70):
        parts = []
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            cut = rng.choice([0, 0, 3, 20])
            parts += [[word() for _ in range(rng.choice([0, 1, 30]))], p[cut:]]
        texts.append(rng.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    texts += texts[10:30]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, repeats int")
    got = sorted((r.doc_id, *r.repeats) for r in remove_repeats(table).collect())
    assert got == removed(docs, 50)
    left = {r.doc_id: r.text for r in drop_repeats(table).collect()}
    assert left == {i: docs[i][1] if not gone else kept for i, _, gone, kept in got}


def test_odd_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, "new " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.repeats.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 60), (3, 0), (3, 0), (4, 60)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_each_round_shortens_the_texts():
    rng = random.Random(4)
    words = split_words(pa.array([" ".join(f"w{rng.randrange(99)}" for _ in range(3000)), "short text", "same " * 500]))
    sizes = [len(r.name) for r in recompress(words.keys(), words.first, 50, 9)]
    assert len(sizes) > 3 and all(b < 0.9 * a for a, b in zip([3500, *sizes], sizes))


@pytest.mark.parametrize("size", [5, 50])
def test_a_window_has_the_same_landmark_wherever_it_stands(size):
    rng = random.Random(size)
    for _ in range(150):
        shared = [rng.choice("aab") if rng.random() < 0.7 else f"w{rng.randrange(9)}" for _ in range(size)]
        around = lambda: [rng.choice([*"aab", shared[0], shared[-1]]) for _ in range(rng.choice([0, 0, 1, 5, 80]))]
        found = []
        for _ in range(2):
            before = around()
            words = split_words(pa.array(["x y", " ".join(before + shared + around()), "a a a"]))
            at, span, names = landmarks(words, size)
            inside = (at >= 2 + len(before)) & (at + span <= 2 + len(before) + size)
            found.append(set(zip(at[inside] - len(before), span[inside], names[inside])))
        assert found[0] & found[1]


def test_long_runs_and_very_long_texts(spark):
    rng = random.Random(6)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(200_000))
    texts = ["a " * 70, "b " + "a " * 49, "b " + "a " * 55 + "c", "a b " * 60, "b a " * 25, long, "start " + long[: len(long) // 2], None]
    docs = list(enumerate(texts))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    expected = [(i, n, gone) for i, n, gone, _ in removed(docs, 50)]
    assert sorted((r.doc_id, r.repeats.n_words, r.repeats.n_removed) for r in remove_repeats(table).collect()) == expected
