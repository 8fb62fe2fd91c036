"""Packing against whole texts encoded by the tokenizer, and the plan against its rules."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm.packing import closest_filling, pack, plan

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 4), max_size=5), st.integers(0, 25))
def test_filling_is_the_closest(counts, space):
    sums = {0}
    for length, count in counts.items():
        sums = {s + length * k for s in sums for k in range(count + 1)}
    used = closest_filling(counts, space)
    assert all(c <= counts[n] for n, c in used.items())
    assert sum(n * c for n, c in used.items()) == max(s for s in sums if s <= space)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 31), st.integers(1, 40), max_size=12))
def test_plan_places_every_token_once(counts):
    rows, sequences = plan(counts, 32)
    tokens, filled = set(), {}
    for length, first, number, start, size, sequence, offset in rows:
        for k in range(number):
            for t in range(size):
                assert (length, first + k, start + t) not in tokens
                tokens.add((length, first + k, start + t))
            filled.setdefault(sequence + k, []).append((offset, size))
    assert len(tokens) == sum(n * c for n, c in counts.items())
    gaps = []
    for pieces in filled.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        gaps.append(32 - at)
    assert len(filled) == sequences and sum(g > 0 for g in gaps) <= 1 and min(gaps, default=0) >= 0


def test_pieces_hold_the_ids_of_whole_texts(spark):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " ", "  ", "it's", "'s", "Hello", "wörld", "12", "x.y", "<|endoftext|>", "é", "日本", "\x1f ", "\t"]
    texts = [None, "", " ", "a   b  c"] + ["".join(rng.choices(parts, k=rng.randrange(3000))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    rows = pack(docs, FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and len(found.setdefault(r.doc_id, [])) == r.start
        found[r.doc_id] += ids
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    total, sequences = sum(map(len, found.values())), {r.sequence_id for r in rows}
    assert len(sequences) == -(-total // 2048)
    assert pack(docs.limit(0), FILE).count() == 0
