"""Line rules against a plain recount of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from barsmith.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    n, r = len(words), len(covered)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), r, n < 10 or 100 * r > 20 * n)


def test_counts_equal_a_recount(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 500, "é ü # * | 𝒳"]
    for _ in range(150):
        parts = rng.choices(["a", "b", "cc", "dé", "#", "\n", "\n\n", "\t", "same line here\n", "\x0b", " "], k=rng.randrange(120))
        texts.append(" ".join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, lines string")
    got = line_rules.judge_lines(docs).orderBy("id").select("lines.*").collect()
    for text, row in zip(texts, got):
        assert tuple(row[:6]) == recount(text), repr(text)
        assert not (row.kept and row.base_failed)


def test_verdicts(spark):
    prose = "The old harbour lay quiet under the rain while two boats came in from the north. Nobody spoke on the pier."
    cases = [
        (prose, True),
        (prose.replace(". ", ".\n"), True),
        ("Heute beginnt die lange Reise über das Gebirge und niemand weiß genau wann sie endet", True),
        ("\n".join(["Home | News | Sport | Contact", "Log in", "All rights reserved 2020 by the owners of this page", prose[:40]]), False),
        (" ".join(f"word{i}###" for i in range(40)), False),
        (" | ".join(f"Link{i}" for i in range(40)), False),
        (None, False),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id long, text string")
    got = {r.id for r in line_rules.keep_clean(docs).collect()}
    assert got == {i for i, (_, kept) in enumerate(cases) if kept}
    assert line_rules.keep_clean(docs).columns == docs.columns
    assert line_rules.judge_lines(docs.limit(0)).count() == 0


def test_kept_documents_lose_their_failing_lines(spark):
    prose = "The old harbour lay quiet under the rain while two boats came in from the north."
    more = "Nobody on the pier spoke a word until the lamps were lit."
    cases = [(f"Home | News\n{prose}\nAll rights reserved\n{more}\nSee below.\nSee below.", f"{prose}\n{more}\nSee below."), (f" {prose}\n\n{more} \n", f" {prose}\n\n{more} \n")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id long, text string")
    got = {r.id: r.text for r in line_rules.keep_clean(docs).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "id long, text string")
    plan = line_rules.judge_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_marked_documents_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen = line_rules.judge_lines(docs).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("lines").kept.cast("int")).alias("kept"))
    share = {r.quality: r.kept for r in seen.collect()}
    assert share[1] > 0.97 and share[0] < 0.3, share
