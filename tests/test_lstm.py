"""The LSTM kernel and its Spark operators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import lstm, splits


def _loss(p, x, y):
    out = lstm.run_sequences(p, x, np.array([1]), carry_state=False)
    return float((out[0, 0] - y) ** 2)


def test_gradient_matches_finite_differences():
    # With Adam's first step the update is -lr * sign(gradient) for every
    # parameter with a gradient well above epsilon.
    rng = np.random.default_rng(3)
    p = lstm.initial_params("ABC", 0)[None, :]
    x = rng.normal(size=(1, 1, 2))
    y = 0.3
    num = np.zeros(lstm.N_PARAMS)
    eps = 1e-6
    for k in range(lstm.N_PARAMS):
        a, b = p.copy(), p.copy()
        a[0, k] += eps
        b[0, k] -= eps
        num[k] = (_loss(a, x, y) - _loss(b, x, y)) / (2 * eps)
    yy = np.array([[y]])
    p1, _, _ = lstm.fit(p, x, yy, np.array([1]), x, yy, np.array([1]), epochs=1, weight_decay=0.0)
    step = (p1 - p)[0]
    strong = np.abs(num) > 1e-6
    assert strong.sum() > 150
    assert np.all(np.sign(-step[strong]) == np.sign(num[strong]))
    assert np.abs(num[lstm._W_HH]).max() == 0.0


def test_one_unit_fixture_carried_and_reset():
    # One unit with input and recurrent weight 0.5 equals 16 equal units with
    # input weight 0.5, recurrent weight 0.5 / 16 and output weights 1 / 16.
    p = lstm.stand_in_params(0.5, 0.5 / 16, 1.0 / 16)[None, :]
    x = np.array([[[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]])
    carried = lstm.run_sequences(p, x, np.array([3]), carry_state=True)[0]
    reset = lstm.run_sequences(p, x, np.array([3]), carry_state=False)[0]
    assert carried == pytest.approx([0.174270, 0.309059, 0.188205], abs=1e-6)
    assert reset == pytest.approx([0.174270, 0.174270, 0.0], abs=1e-6)


def test_training_objective_falls_and_results_are_finite():
    # Training minimises the loss of each row seen from zero state.
    rng = np.random.default_rng(0)
    n = 60
    x = rng.normal(size=(1, n, 2))
    y = 0.5 + 0.3 * np.tanh(x[:, :, 1])
    p0 = lstm.initial_params("A", 1)[None, :]
    p1, tr, te = lstm.fit(p0, x, y, np.array([n]), x[:, :20], y[:, :20], np.array([20]), epochs=20)
    assert np.isfinite(tr).all() and np.isfinite(te).all() and (tr >= 0).all()

    def objective(p):
        return float(np.mean((lstm.run_sequences(p, x, np.array([n]), carry_state=False)[0] - y[0]) ** 2))

    assert objective(p1) < 0.5 * objective(p0)


def test_batching_does_not_change_a_tickers_result():
    rng = np.random.default_rng(5)
    lens = np.array([30, 17, 25])
    x = rng.normal(size=(3, 30, 2))
    y = rng.uniform(size=(3, 30))
    p0 = np.stack([lstm.initial_params(t, 0) for t in "ABC"])
    together, tr, _ = lstm.fit(p0, x, y, lens, x, y, lens, epochs=3)
    for k in range(3):
        alone, tr1, _ = lstm.fit(p0[k : k + 1], x[k : k + 1, : lens[k]], y[k : k + 1, : lens[k]], lens[k : k + 1],
                                 x[k : k + 1, : lens[k]], y[k : k + 1, : lens[k]], lens[k : k + 1], epochs=3)
        np.testing.assert_allclose(alone[0], together[k], rtol=0, atol=1e-12)
        np.testing.assert_allclose(tr1[0], tr[k], rtol=0, atol=1e-12)


def test_a_model_trained_alone_equals_one_of_a_batch():
    rng = np.random.default_rng(7)
    n = np.array([60, 45, 60, 80])
    x, y = rng.normal(size=(4, 80, 2)), rng.uniform(size=(4, 80))
    p = np.stack([lstm.initial_params(t, 0) for t in "ABCD"])
    together = lstm.train(p, x, y, n, 10)
    for k in range(4):
        alone = lstm.train(p[k : k + 1], x[k : k + 1], y[k : k + 1], n[k : k + 1], 10)
        np.testing.assert_array_equal(alone[0], together[k])


def test_weights_without_gradient_follow_adam_to_zero():
    w = lstm.initial_params("A", 0)[None, lstm._DECAYING]
    counts = np.array([[0, 1, 7, 900, 5000]])
    got = lstm._decayed(w, counts, 1e-3, 1e-5)[0]
    now, m, v = w[0].copy(), 0.0, 0.0
    want = {0: w[0]}
    for k in range(1, 5001):
        g = now * 1e-5
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        now = now - 1e-3 * m / (1 - 0.9**k) / (np.sqrt(v / (1 - 0.999**k)) + 1e-8)
        want[k] = now
    np.testing.assert_allclose(got, [want[k] for k in counts[0]], rtol=1e-9, atol=1e-20)


def test_sequences_without_recurrent_weights_run_like_others():
    rng = np.random.default_rng(2)
    p = np.stack([lstm.initial_params(t, 0) for t in "ABCD"])
    p[:, lstm._W_HH] = 0.0
    x, lengths = rng.normal(size=(4, 21, 2)), np.array([3, 21, 0, 17])
    order = np.argsort(-lengths, kind="stable")
    want = lstm._run_recurrent(p[order], x[order], lengths[order])
    got = lstm.run_sequences(p, x, lengths)[order]
    for a, b, n in zip(got, want, lengths[order]):
        np.testing.assert_allclose(a[:n], b[:n], rtol=0, atol=1e-14)


def test_sequences_without_forget_weights_run_like_others():
    rng = np.random.default_rng(4)
    p = np.stack([lstm.initial_params(t, 0) for t in "ABCD"])
    p[:, lstm._DECAYING] = 0.0
    # The longest needs several blocks of steps, with its state carried from one to the next.
    lengths = np.array([700, 256, 1, 0])
    x = rng.normal(size=(4, 700, 2))
    want = lstm._run_recurrent(p, x, lengths)
    got = lstm.run_sequences(p, x, lengths)
    for a, b, n in zip(got, want, lengths):
        np.testing.assert_allclose(a[:n], b[:n], rtol=0, atol=1e-14)


def test_training_follows_adam_row_by_row():
    # Models of unlike length, over more updates than are laid out together.
    rng = np.random.default_rng(6)
    n, epochs = np.array([90, 0, 210]), 3
    x, y = rng.normal(size=(3, 210, 2)), rng.uniform(size=(3, 210))
    p = np.stack([lstm.initial_params(t, 0) for t in "ABC"])
    seen = []
    last = lstm.train(p, x, y, n, epochs, after_epoch=lambda epoch, now: seen.append(now))
    assert n.max() * epochs > lstm.UPDATES_AT_ONCE and len(seen) == epochs
    for k in range(3):
        w, m, v, count = p[k].copy(), 0.0, 0.0, 0
        for epoch in range(epochs):
            for row, target in zip(x[k, : n[k]], y[k, : n[k]]):
                w_ih, _, b_ih, b_hh, w_out, b_out = (a[0] for a in lstm._blocks(w[None]))
                i, f, g, o = (w_ih @ row + b_ih + b_hh).reshape(4, lstm.HIDDEN)
                i, g, o = 1 / (1 + np.exp(-i)), np.tanh(g), 1 / (1 + np.exp(-o))
                c = np.tanh(i * g)
                error = 2 * (w_out @ (o * c) + b_out - target)
                dc = error * w_out * o * (1 - c * c)
                dz = np.concatenate([dc * g * i * (1 - i), 0 * f, dc * i * (1 - g * g), error * w_out * c * o * (1 - o)])
                grad = np.concatenate([np.outer(dz, row).ravel(), np.zeros(lstm.GATES * lstm.HIDDEN), dz, dz, error * o * c, [error]]) + 1e-5 * w
                count += 1
                m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
                w = w - 1e-3 * m / (1 - 0.9**count) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)
            np.testing.assert_allclose(seen[epoch][k], w, rtol=0, atol=1e-10)
        np.testing.assert_array_equal(last[k], seen[-1][k])


def test_many_tickers_train_in_few_full_batches(spark):
    tickers = 200
    rows = spark.range(tickers * 4).selectExpr(
        f"concat('T', id % {tickers}) AS ticker", f"id div {tickers} AS seq", "'train' AS split", "id * 0.001D AS z_date", "0.5D AS z_open", "0.5D AS y"
    )
    models = lstm.fit_models(rows, epochs=1)
    assert models.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism and models.count() == tickers
    lengths = np.random.default_rng(0).integers(1, 500, 1000)
    parts = list(lstm.batches(lengths))
    assert sorted(np.concatenate(parts)) == list(range(1000)) and {len(p) for p in parts} == {125}
    # Very long series train in smaller batches.
    assert all(len(p) * 1_000_000 <= lstm.ROWS_AT_ONCE for p in lstm.batches(np.full(9, 1_000_000)))


def _history(spark, tickers=("A", "B", "C"), n=25):
    """Made-up history: smooth closes per ticker, plus one ticker with a single row."""
    rows = []
    for j, t in enumerate(tickers):
        for i in range(n):
            c = float(10.0 + j + np.sin(i / 3.0))
            rows.append((c - 0.1, c + 0.2, c - 0.3, c, 5, 100.0, 1000 + i, t, 20240101 + i))
    rows.append((5.0, 5.0, 5.0, 5.0, 1, 1.0, 7, "SOLO", 20240101))  # one row: no train split
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_fit_is_deterministic_across_partitionings(spark):
    h = _history(spark)
    prepared = splits.prepare_training_data(h)
    a = {r["ticker"]: r["params"] for r in lstm.fit_models(prepared, epochs=2, tickers_per_group=1).collect()}
    b = {r["ticker"]: r["params"] for r in lstm.fit_models(prepared.repartition(7), epochs=2, tickers_per_group=16).collect()}
    assert set(a) == {"A", "B", "C"}
    for t in a:
        np.testing.assert_allclose(a[t], b[t], rtol=0, atol=1e-12)


def test_epoch_metrics_and_scoring(spark):
    h = _history(spark)
    prepared = splits.prepare_training_data(h)
    models = lstm.fit_models(prepared, epochs=3)
    metrics = lstm.epoch_metrics(models).collect()
    assert len(metrics) == 9 and all(r["train_rmse"] >= 0 and r["test_rmse"] >= 0 for r in metrics)
    feats = prepared.where("split = 'test'").select("ticker", "seq", F.col("z_date").alias("x1"), F.col("z_open").alias("x2"))
    scored = lstm.score_models(feats, models).collect()
    assert len(scored) == 3 * 8 and all(np.isfinite(r["score"]) for r in scored)


def test_per_split_forecast_ignores_slot_inputs_and_train_scaling_does_not(spark):
    from barsmith.operators import forecast as slots_ops
    from barsmith.plans import forecast

    h = _history(spark, tickers=("A",), n=30)
    slots = slots_ops.forecast_scaffold(spark.createDataFrame([("A",)], "ticker string"), "2024-03-01", 2)
    got = {}
    for scaling in ("per_split", "train"):
        prepared, models = forecast.train_models(h, scaling, epochs=2)
        rows = forecast.slot_forecasts(slots, h, prepared, models, scaling).orderBy("date_numeric").collect()
        got[scaling] = [r["prediction"] for r in rows]
    assert len(got["per_split"]) == 2 and got["per_split"][0] == got["per_split"][1]
    assert got["train"][0] != got["train"][1]
