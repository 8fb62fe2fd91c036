"""The word model against a recount, and the suffix tree as a probability model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from barsmith.llm.suffix_tree import grow, score
from barsmith.runtime import shared_dir


def test_word_model_equals_a_recount(spark):
    rng = random.Random(2)
    texts = [None, "", "A a É é"] + [" ".join(rng.choices(["the", "The", "cat", "sat", "\n", f"w{rng.randrange(50)}"], k=rng.randrange(60))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string").repartition(4)
    got = {r.doc_id: r for r in score(docs, F.col("doc_id") % 7 == 2).collect()}
    low = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    seen = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in low(t))
    total = sum(seen.values())
    for i, t in enumerate(texts):
        tokens, r = low(t), got[i]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, len(tokens), sum(w in seen for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score(docs.limit(0), F.lit(False)).count() == 0


def test_next_bytes_have_probability_one(spark):
    # Every next byte after "ababab" and after "zzabab"; only the first is ever followed by anything.
    contexts = [int.from_bytes(c, "big") << 8 for c in (b"ababab", b"zzabab")]
    rows = [(c + b, 40 * (b == 97) + 9 * (b == 32) if c == contexts[0] else 0) for c in contexts for b in range(256)]
    tree = grow(spark.createDataFrame(rows, "gram long, n long"))
    sums = tree.groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "log")).alias("p")).collect()
    assert len(sums) == 2 and np.allclose([r.p for r in sums], 1, atol=1e-4)
    docs = spark.createDataFrame([(i, "abab abab cdcd") for i in range(40)] + [(40, None), (50, "abab"), (51, "acbd")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score(docs, F.col("doc_id") >= 50).collect()}
    assert got[50] > got[51]


def test_rare_contexts_count_in_a_large_corpus(spark):
    # The word "quixotry" makes up less than one in ten thousand of the bytes.
    rng = random.Random(3)
    common = ["".join(rng.choices("abdeilmnoprstu", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(common, k=4000)) + " quixotry" * (i < 40)) for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, "quixotry")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score(docs, F.col("doc_id") == 100).collect()}
    assert got[100] > -12, got[100]


def test_stored_tables_are_smaller_than_the_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilmnoprstu", k=rng.randrange(2, 9))) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=2000)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    folder = Path(shared_dir(spark).removeprefix("file:"))

    def stored_bytes():
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    before = stored_bytes()
    assert score(docs, F.lit(False)).count() == 200
    assert stored_bytes() - before < sum(map(len, texts))
