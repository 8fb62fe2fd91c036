"""Corpus queries over the small tables."""

from __future__ import annotations

import hashlib
import re

from barsmith.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secret_digest(spark, sf0001):
    got = queries.secrets(spark, sf0001).collect()
    assert len(got) == len(texts(spark, sf0001))
    for r in got:
        spans = [s for s in r.spans.split(",") if s and not s.startswith("checked")]
        assert hashlib.sha256(",".join(spans).encode()).hexdigest() == r.base_sha256
        assert len(spans) == r.n_assign + r.n_access + r.n_hex


def test_clean_lines_has_every_document(spark, sf0001):
    assert queries.clean_lines(spark, sf0001).count() == len(texts(spark, sf0001))


def test_repeated_passages(spark, sf0001):
    docs = texts(spark, sf0001)
    first, want = {}, {}
    for i in sorted(docs):
        words = WORD.findall(docs[i])
        gone = set()
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a : a + 50]), i) < i:
                gone.update(range(a, a + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, sf0001).collect()} == want


def test_near_duplicate_groups(spark, sf0001):
    got = queries.near_duplicate_groups(spark, sf0001).collect()
    assert len(got) == len(texts(spark, sf0001))
    assert all(r.component_id <= r.doc_id and r.kept == (r.component_id == r.doc_id) for r in got)
