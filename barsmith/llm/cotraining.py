"""Judge document quality by co-training a text view and a metadata view.

Each view has its own classifier. In every exchange each scores all unlabelled
documents and hands its confident ones, with their pseudo-labels, to the other
view's training rows. A logistic fit on labelled documents that neither view trained
on then calibrates and combines both; it scores every document.

Only the rows that a fit reads are bounded samples, in the order of a hash of the id.
Real labels and pseudo-labels have a bound each, so a growing corpus never pushes real
ones out. Samples and exchanges are settled on ids and probabilities; a text is read where
it lies, and only the chosen ones move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.toxicity import gather, learn, score
from barsmith.runtime import stored

EXCHANGES = 3
#: Labelled documents that calibrate the views, at most.
CALIBRATION = 4000
CONFIDENT = 0.95
#: Pseudo-labelled documents of each kind that a view trains on, at most.
PSEUDO = 1000
_VIEWS = ("body", "about")


def _logit(p):
    return F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, score) for docs (doc_id, text, lang, source) and labels (doc_id, label 0 or 1).

    Null texts and metadata count as empty. Repeated rows are all scored. Without labels of
    both kinds every document gets a constant score.
    """
    about = F.concat_ws(" ", F.concat(F.lit("lang_"), "lang"), F.concat(F.lit("source_"), "source"))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"), about.alias("about"))
    views = {v: rows.select("id", F.col(v).alias("text")) for v in _VIEWS}
    known = labels.select(F.col("doc_id").alias("id"), "label")
    spare = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
    real = known.where(~spare)
    samples = {v: gather(views[v], real) for v in _VIEWS}
    models = {v: learn(samples[v]) for v in _VIEWS}
    for _ in range(EXCHANGES):
        pseudo = {}
        for v, other in (_VIEWS, _VIEWS[::-1]):
            judged = stored(score(views[v], models[v], "text", "p").select("id", "p"), "judged")
            sure = judged.where(F.greatest("p", 1 - F.col("p")) >= CONFIDENT).join(known, "id", "left_anti")
            pseudo[other] = sure.select("id", (F.col("p") > 0.5).cast("int").alias("label"))
        models = {v: learn(samples[v], gather(views[v], pseudo[v], PSEUDO)) for v in _VIEWS}

    def both(table: DataFrame) -> DataFrame:
        for v in _VIEWS:
            table = score(table, models[v], v, f"p_{v}")
        return table.withColumns({f"x_{v}": _logit(F.col(f"p_{v}")) for v in _VIEWS})

    tested = known.where(spare & F.col("label").isin(0, 1)).join(rows.select("id").distinct(), "id", "left_semi").distinct()
    # CALIBRATION rows at most: small enough to send to every task.
    tested = rows.join(F.broadcast(tested.orderBy(F.xxhash64("id"), "id", "label").limit(CALIBRATION)), "id")
    tested = tested.groupBy("id", "label").agg(F.min("body").alias("body"), F.min("about").alias("about"))
    seen = both(tested).select("x_body", "x_about", "label").toPandas().to_numpy(float)
    x, y, w = np.c_[np.ones(len(seen)), seen[:, :2] / 10], seen[:, 2], np.array([0.0, 5.0, 5.0])
    for _ in range(2000 if len(seen) else 0):
        w -= 0.5 * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 1e-3 * w)
    total = F.lit(float(w[0])) + F.col("x_body") * float(w[1] / 10) + F.col("x_about") * float(w[2] / 10)
    return both(rows).select(F.col("id").alias("doc_id"), (1 / (1 + F.exp(-total))).alias("score"))
