"""Quality scores tell labelled good documents from bad ones."""

from pyspark.sql import functions as F

from barsmith.llm import cotraining
from barsmith.llm.cotraining import quality


def test_good_documents_score_higher(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    hidden = F.col("doc_id") % 5 == 0
    scores = quality(docs, labels.where(~hidden))
    mean = {r.label: r.m for r in scores.join(labels.where(hidden), "doc_id").groupBy("label").agg(F.avg("score").alias("m")).collect()}
    assert mean[1] > mean[0] + 0.2, mean


def test_odd_rows_get_scores(spark):
    docs = spark.createDataFrame(
        [(1, None, None, None, 5), (2, "", "en", "web", 5), (3, "good plain words", "en", None, 5), (3, "good plain words", "en", None, 5), (None, "x" * 200_000, None, "web", 5)],
        "doc_id long, text string, lang string, source string, label int",
    )
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1), (99, 1)], "doc_id long, label int")
    for known in (labels, labels.limit(0)):
        rows = quality(docs, known).collect()
        assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 2, 3, 3]
        assert all(0 <= r.score <= 1 for r in rows)
    assert quality(docs.limit(0), labels).count() == 0


def test_views_exchange_labels_of_all_unlabelled_documents(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(cotraining, "gather", lambda texts, labels, *limit: labels.count())
    monkeypatch.setattr(cotraining, "learn", lambda real, extra=None: seen.append((real, extra)))
    monkeypatch.setattr(cotraining, "score", lambda docs, model, text, into: docs.withColumn(into, F.lit(0.99)))
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("plain words").alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    quality(docs, spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int"))
    first, later = seen[:2], seen[2:]
    assert first[0] == first[1] and 0 < first[0][0] <= 100 and first[0][1] is None and len(later) >= 4
    assert all(n == (first[0][0], 4900) for n in later), seen
