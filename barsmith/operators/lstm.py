"""One LSTM close-price forecaster per ticker, fitted and scored on executors.

Model: one LSTM layer of 16 units over 2 inputs and a linear head,

    z  = W_ih x + b_ih + W_hh h + b_hh      (blocks i, f, g, o of 16)
    c' = sigmoid(f) c + sigmoid(i) tanh(g)
    h' = sigmoid(o) tanh(c')
    y  = w_out . h' + b_out

with state starting at zero. Training: rows in time order, one Adam update per row (rate 1e-3, betas 0.9
and 0.999, epsilon 1e-8, bias-corrected, L2 weight decay 1e-5 added to every
gradient), each update seeing its row as a length-1 sequence from zero state.
After every epoch both splits are scored as one sequence each, carrying state,
and their RMSE recorded. Weights start uniform in +-1/sqrt(16), drawn from a
generator seeded by ``(seed, crc32(ticker))`` so results never depend on how
the data is partitioned.

Spark side: rows are range-partitioned by ticker and each task fits every
ticker of its partition (``mapInPandas``); a partition holds whole tickers,
each bounded by its number of days. The NumPy kernel advances up to 128 of them
in lockstep, one update of each at a time (shorter series are done first), which
amortises Python overhead over many tickers. The arithmetic of one ticker
never mixes with another's, so the partitioning does not change a ticker's
result.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsmith.runtime import ship_package
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

HIDDEN = 16
INPUTS = 2
GATES = 4 * HIDDEN
# Offsets of each weight block in the flat parameter vector.
_W_IH = slice(0, GATES * INPUTS)
_W_HH = slice(_W_IH.stop, _W_IH.stop + GATES * HIDDEN)
_B_IH = slice(_W_HH.stop, _W_HH.stop + GATES)
_B_HH = slice(_B_IH.stop, _B_IH.stop + GATES)
_W_OUT = slice(_B_HH.stop, _B_HH.stop + HIDDEN)
_B_OUT = _W_OUT.stop
N_PARAMS = _B_OUT + 1

def _learned() -> np.ndarray:
    """Where the parameters that gradients reach lie: input weights by feature, biases, the head.

    A row is trained from zero state, so the forget gate and the recurrent weights have no
    part in its output. The other gates come in the order i, o, g.
    """
    at, gates = np.arange(N_PARAMS), np.arange(GATES).reshape(4, HIDDEN)[[0, 3, 2]].ravel()
    by_feature = at[_W_IH].reshape(GATES, INPUTS)[gates].T
    return np.concatenate([by_feature.ravel(), at[_B_IH][gates], at[_B_HH][gates], at[_W_OUT], [_B_OUT]])


_LEARNED = _learned()
_DECAYING = np.setdiff1d(np.arange(N_PARAMS), _LEARNED)

ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
FLUSH_BELOW = 1e-150
#: Weights below this are as good as zero: no output changes in its last digit.
NEGLIGIBLE = 1e-24
#: Models trained in lockstep; their parameters and moments then fit a core's cache.
MODELS_AT_ONCE = 128
#: Updates whose rows and constants are laid out together.
UPDATES_AT_ONCE = 512
#: Padded rows of such a batch, at most, unless one model alone has more; bounds a task's memory.
ROWS_AT_ONCE = 1 << 21

MODEL_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("params", ArrayType(DoubleType())),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("epochs", IntegerType()),
        StructField("train_rmse", ArrayType(DoubleType())),
        StructField("test_rmse", ArrayType(DoubleType())),
    ]
)

# --- NumPy kernel ----------------------------------------------------------------


def _blocks(p: np.ndarray):
    """Views (batch-leading) of the weight blocks of a (B, N_PARAMS) array."""
    b = p.shape[0]
    return (
        p[:, _W_IH].reshape(b, GATES, INPUTS),
        p[:, _W_HH].reshape(b, GATES, HIDDEN),
        p[:, _B_IH],
        p[:, _B_HH],
        p[:, _W_OUT],
        p[:, _B_OUT],
    )


# sigmoid(z) = 0.5 * tanh(z / 2) + 0.5, so one tanh evaluates all four gates
# (i, f, o through the scaled form, g directly).
_GATE_SCALE = np.full(GATES, 0.5)
_GATE_SCALE[2 * HIDDEN : 3 * HIDDEN] = 1.0
_GATE_SHIFT = np.full(GATES, 0.5)
_GATE_SHIFT[2 * HIDDEN : 3 * HIDDEN] = 0.0
_DOUBLING = 2.0 ** np.arange(256)


def initial_params(ticker: str, seed: int) -> np.ndarray:
    """Uniform(-1/sqrt(H), 1/sqrt(H)) weights from a per-ticker generator."""
    rng = np.random.default_rng([seed, zlib.crc32(ticker.encode("utf-8"))])
    bound = 1.0 / math.sqrt(HIDDEN)
    return rng.uniform(-bound, bound, N_PARAMS)


def stand_in_params(input_weight: float, recurrent_weight: float, output_weight: float) -> np.ndarray:
    """A fixed model whose weight blocks are constants and whose biases are zero."""
    p = np.zeros(N_PARAMS)
    p[_W_IH] = input_weight
    p[_W_HH] = recurrent_weight
    p[_W_OUT] = output_weight
    return p


def _input_drive(p: np.ndarray, x: np.ndarray) -> np.ndarray:
    """W_ih x + b_ih + b_hh for every step: x (B, T, 2) -> (B, T, 4H)."""
    w_ih, _, b_ih, b_hh, _, _ = _blocks(p)
    drive = x[:, :, 0, None] * w_ih[:, None, :, 0] + x[:, :, 1, None] * w_ih[:, None, :, 1]
    return drive + (b_ih + b_hh)[:, None, :]


def run_sequences(p: np.ndarray, x: np.ndarray, lengths: np.ndarray, carry_state: bool = True) -> np.ndarray:
    """Model output after every step of each batch row's sequence.

    ``p`` (B, N_PARAMS), ``x`` (B, T, 2) padded, ``lengths`` (B,). With
    ``carry_state=False`` each step starts from zero state. Outputs past a
    sequence's length mean nothing.
    """
    if not carry_state:
        _, _, _, _, w_out, b_out = _blocks(p)
        gates = np.tanh(_input_drive(p, x) * _GATE_SCALE) * _GATE_SCALE + _GATE_SHIFT
        c = gates[:, :, :HIDDEN] * gates[:, :, 2 * HIDDEN : 3 * HIDDEN]
        h = gates[:, :, 3 * HIDDEN :] * np.tanh(c)
        return np.einsum("btk,bk->bt", h, w_out) + b_out[:, None]
    out = np.zeros(x.shape[:2])
    feeds_back = np.abs(p[:, _DECAYING]).max(axis=1, initial=0.0) > NEGLIGIBLE
    # Longest first, so that the sequences still running lead the batch.
    at = np.flatnonzero(feeds_back)
    at = at[np.argsort(-lengths[at], kind="stable")]
    if len(at):
        out[at] = _run_recurrent(p[at], x[at], lengths[at])
    at = np.flatnonzero(~feeds_back)
    if len(at):
        _run_halving(p[at], [x[k, : lengths[k]] for k in at], [out[k, : lengths[k]] for k in at])
    return out


def _run_recurrent(p: np.ndarray, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``run_sequences`` step by step, for sequences ordered from long to short."""
    _, w_hh, _, _, w_out, b_out = _blocks(p)
    out = np.zeros(x.shape[:2])
    h, c = np.zeros((len(p), HIDDEN)), np.zeros((len(p), HIDDEN))
    running = len(p)
    for t in range(int(lengths[0])):
        while lengths[running - 1] <= t:
            running -= 1
        k = slice(running)
        z = _input_drive(p[k], x[k, t : t + 1])[:, 0] + np.matmul(w_hh[k], h[k, :, None])[:, :, 0]
        gates = np.tanh(z * _GATE_SCALE) * _GATE_SCALE + _GATE_SHIFT
        c = gates[:, HIDDEN : 2 * HIDDEN] * c[k] + gates[:, :HIDDEN] * gates[:, 2 * HIDDEN : 3 * HIDDEN]
        h = gates[:, 3 * HIDDEN :] * np.tanh(c)
        out[k, t] = np.einsum("bk,bk->b", h, w_out[k]) + b_out[k]
    return out


def _run_halving(p: np.ndarray, x: list[np.ndarray], out: list[np.ndarray]) -> None:
    """``_run_recurrent`` for models without recurrent and forget weights: each step halves their cell state.

    Scaled by powers of two, which is exact, such a state is a running sum, so many steps of a
    sequence are computed together.
    """
    size = 3 * HIDDEN
    w = p[:, _LEARNED]
    first, second, *biases = w[:, : 4 * size].reshape(-1, 4, size).transpose(1, 0, 2)
    w_in = np.stack([first, second, biases[0] + biases[1]], axis=2)
    w_in[:, : 2 * HIDDEN] *= 0.5
    heads, b_out = w[:, 4 * size : -1], w[:, -1]
    for w_now, head, shift, rows, result in zip(w_in, heads, b_out, x, out):
        state = None
        for start in range(0, len(rows), len(_DOUBLING)):
            now = rows[start : start + len(_DOUBLING)]
            doubling = _DOUBLING[: len(now)]
            gates = w_now[:, :INPUTS] @ now.T
            gates += w_now[:, INPUTS:]
            np.tanh(gates, out=gates)
            sigmoids, (i, o, g) = gates[: 2 * HIDDEN], gates.reshape(3, HIDDEN, -1)
            sigmoids *= 0.5
            sigmoids += 0.5
            i *= g
            if state is not None:
                i[:, 0] += 0.5 * state
            i *= doubling
            np.cumsum(i, axis=1, out=g)
            g /= doubling
            state = g[:, -1].copy()
            np.tanh(g, out=g)
            g *= o
            np.matmul(head, g, out=result[start : start + len(now)])
        result += shift


def _rmse(pred: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mask = np.arange(y.shape[1])[None, :] < lengths[:, None]
    sq = np.where(mask, (pred - y) ** 2, 0.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.sqrt(sq.sum(axis=1) / lengths)


def _decay(w: np.ndarray, lr: float, weight_decay: float) -> Iterator[np.ndarray]:
    """Weights without a gradient after 1, 2, 3... updates: they only decay."""
    beta1, beta2 = ADAM_BETAS
    w = w.copy()
    m, v = np.zeros_like(w), np.zeros_like(w)
    for count in itertools.count(1):
        grad = w * weight_decay
        m *= beta1
        m += grad * (1.0 - beta1)
        grad *= grad
        grad *= 1.0 - beta2
        v *= beta2
        v += grad
        np.sqrt(v, out=grad)
        grad *= 1.0 / math.sqrt(1.0 - beta2**count)
        grad += ADAM_EPS
        np.divide(m, grad, out=grad)
        grad *= lr / (1.0 - beta1**count)
        w -= grad
        yield w


def _decayed(weights: np.ndarray, updates: np.ndarray, lr: float, weight_decay: float) -> np.ndarray:
    """Weights that no gradient reaches, after the given numbers of updates: (rows, counts, weights).

    The largest weight lasts longest. Once it is negligible all are, and they count as zero.
    """
    out = np.zeros((*updates.shape, weights.shape[1]))
    largest = np.abs(weights).max(initial=0.0, keepdims=True)[0]
    most = int(updates.max(initial=0))
    lasting = next((k for k, w in enumerate(_decay(largest, lr, weight_decay), 1) if k >= most or abs(w[0]) < NEGLIGIBLE), 0)
    if most <= lasting:
        lasting = most + 1
    out[updates == 0] = weights[np.nonzero(updates == 0)[0]]
    # Few models at a time, to stay within a core's cache.
    for k in range(0, len(weights), 16):
        counts, rows = updates[k : k + 16], weights[k : k + 16]
        wanted = set(counts[(counts > 0) & (counts < lasting)].tolist())
        for count, w in zip(range(1, max(wanted, default=0) + 1), _decay(rows, lr, weight_decay)):
            if count in wanted:
                row, column = np.nonzero(counts == count)
                out[k + row, column] = w[row]
    return out


def train(
    p: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    n: np.ndarray,
    epochs: int,
    lr: float = 1e-3,
    weight_decay: float = 1e-5,
    after_epoch: Callable[[int, np.ndarray], None] | None = None,
) -> np.ndarray:
    """Train a batch of models in lockstep on ``n`` rows each; return their parameters.

    Each row update treats its row as a length-1 sequence from zero state. ``after_epoch``
    gets the epoch and the parameters after it, for one epoch after the other.

    All models make their k-th update together, whatever epoch each is in, so the constants of
    an update are the same for all and a model leaves the batch only when it is done. Models lie
    along the last axis and every operation works in place, so that a batch of
    ``MODELS_AT_ONCE`` stays in a core's cache.
    """
    order = np.argsort(-n, kind="stable")
    # NumPy adds up a single column in another order than several, which would change a model
    # that trains alone. So at least two are trained, if need be the same one twice.
    if len(order) == 1:
        order = np.repeat(order, 2)
    n = n[order].astype(np.int64)
    features, y = [np.ascontiguousarray(x[order, :, j].T) for j in range(INPUTS)], np.ascontiguousarray(y[order].T)
    w = np.ascontiguousarray(p[order][:, _LEARNED].T)
    kept = np.arange(1, epochs + 1) if after_epoch else np.array([epochs])
    ends = n[:, None] * kept[None, :]
    learned = np.empty((len(kept), *w.shape))
    learned[:, :, n == 0] = w[:, n == 0]
    decayed = _decayed(p[order][:, _DECAYING], ends, lr, weight_decay)
    # The models whose parameters are kept after an update: those of equal length, side by side.
    keep: dict[int, list[tuple[int, slice]]] = {}
    for length in np.unique(n[n > 0]).tolist():
        alike = slice(int((n > length).sum()), int((n >= length).sum()))
        for at, epoch in enumerate(kept.tolist()):
            keep.setdefault(length * epoch, []).append((at, alike))

    # Adam's averages are kept as plain decaying sums; their factors and the corrections of
    # their bias are in the step size and in epsilon, which depend on the number of updates.
    beta1, beta2 = ADAM_BETAS
    m, v = np.zeros_like(w), np.zeros_like(w)
    size, last, k = 3 * HIDDEN, epochs * int(n.max(initial=0)), 0
    for start in range(0, last, UPDATES_AT_ONCE):
        done = np.arange(start, min(start + UPDATES_AT_ONCE, last))
        at, column = done[:, None] % np.maximum(n, 1), np.arange(len(n))
        inputs, targets = np.stack([f[at, column] for f in features], axis=1)[:, :, None], y[at, column]
        root = np.sqrt((1.0 - beta2) / (1.0 - beta2 ** (done + 1.0)))
        step_size = lr * (1.0 - beta1) / (1.0 - beta1 ** (done + 1.0)) / root
        constants = zip(done.tolist(), (ADAM_EPS / root).tolist(), step_size.tolist())
        for now, target, (count, epsilon, step) in zip(inputs, targets, constants):
            live = max(2, int((n * epochs > count).sum())) if count in keep or not k else k
            if live != k:
                k = live
                # Whole blocks of memory are much faster than the leading columns of wider ones.
                w, m, v = (np.ascontiguousarray(a[:, :k]) for a in (w, m, v))
                f, d, z = np.empty_like(w), np.empty((size, k)), np.empty((size, k))
                by_input, row = np.empty((INPUTS, size, k)), np.empty((INPUTS, size, k))
                error, tc, dh = np.empty(k), np.empty((HIDDEN, k)), np.empty((HIDDEN, k))
                # The cell's output, and 1 for the bias of the head.
                h, to_head = np.ones((HIDDEN + 1, k)), np.empty((HIDDEN + 1, k))
                # Blocks of the learned parameters: input weights by feature, two biases, the head.
                (w_in, b), (f_in, f_b) = (a[: 4 * size].reshape(2, 2, size, k) for a in (w, f))
                head, f_head = w[4 * size :], f[4 * size :]
                i, o, g = (z[j * HIDDEN : (j + 1) * HIDDEN] for j in range(3))
                di, do, dg = (d[j * HIDDEN : (j + 1) * HIDDEN] for j in range(3))
                (sigmoids, d_sigmoids), cell, w_out = (a[: 2 * HIDDEN] for a in (z, d)), h[:-1], head[:-1]
            # Laid out once for every gate, since whole blocks also multiply faster.
            np.copyto(row, now[:, :, :k])
            np.multiply(w_in, row, out=by_input)
            np.add(by_input[0], by_input[1], out=z)
            z += b[0]
            z += b[1]
            sigmoids *= 0.5
            np.tanh(z, out=z)
            sigmoids *= 0.5
            sigmoids += 0.5
            np.multiply(i, g, out=tc)
            np.tanh(tc, out=tc)
            np.multiply(o, tc, out=cell)
            np.multiply(head, h, out=to_head)
            np.add.reduce(to_head, axis=0, out=error)
            error -= target[:k]
            error *= 2.0
            # Back through the output gate, then the cell to the other two.
            np.multiply(w_out, error, out=dh)
            np.multiply(dh, cell, out=do)
            dh *= o
            tc *= tc
            np.subtract(1.0, tc, out=tc)
            dh *= tc
            dh *= i
            np.multiply(dh, g, out=di)
            np.subtract(1.0, sigmoids, out=sigmoids)
            d_sigmoids *= sigmoids
            g *= g
            np.subtract(1.0, g, out=g)
            np.multiply(dh, g, out=dg)
            # The gradient with L2 decay.
            np.multiply(w, weight_decay, out=f)
            f_b += d
            row[0] *= d
            row[1] *= d
            f_in += row
            np.multiply(h, error, out=to_head)
            f_head += to_head
            # Adam.
            m *= beta1
            m += f
            f *= f
            v *= beta2
            v += f
            np.sqrt(v, out=f)
            f += epsilon
            np.divide(m, f, out=f)
            f *= step
            w -= f
            for at, alike in keep.get(count + 1, ()):
                learned[at, :, alike] = w[:, alike]
        for a in (w, m, v):
            a[np.abs(a) < FLUSH_BELOW] = 0.0

    def whole(at: int) -> np.ndarray:
        out = np.empty_like(p)
        sorted_p = np.empty((len(order), N_PARAMS))
        sorted_p[:, _LEARNED] = learned[at].T
        sorted_p[:, _DECAYING] = decayed[:, at]
        out[order] = sorted_p
        return out

    if after_epoch:
        for epoch in range(epochs):
            after_epoch(epoch, whole(epoch))
    return whole(-1) if epochs else p.copy()


def batches(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of models to train together: of like length, so few wait for longer ones."""
    order = np.argsort(lengths, kind="stable")
    for part in np.array_split(order, max(1, math.ceil(len(order) / MODELS_AT_ONCE))):
        while len(part):
            fitting = max(1, ROWS_AT_ONCE // max(1, int(lengths[part[-1]])))
            yield part[-fitting:]
            part = part[:-fitting]


def fit(
    p: np.ndarray,
    x_train: np.ndarray,
    y_train: np.ndarray,
    n_train: np.ndarray,
    x_test: np.ndarray,
    y_test: np.ndarray,
    n_test: np.ndarray,
    epochs: int,
    lr: float = 1e-3,
    weight_decay: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``train`` with both splits scored after every epoch; return params and per-epoch RMSEs.

    Train and test sequences of every ticker form one batch of 2B rows, each from zero state.
    """
    bsz = p.shape[0]
    train_rmse, test_rmse = np.zeros((bsz, epochs)), np.zeros((bsz, epochs))
    x_eval = np.zeros((2 * bsz, max(x_train.shape[1], x_test.shape[1]), INPUTS))
    x_eval[:bsz, : x_train.shape[1]] = x_train
    x_eval[bsz:, : x_test.shape[1]] = x_test
    n_eval = np.concatenate([n_train, n_test])

    def score(epoch: int, now: np.ndarray) -> None:
        out = run_sequences(np.concatenate([now, now]), x_eval, n_eval)
        train_rmse[:, epoch] = _rmse(out[:bsz, : y_train.shape[1]], y_train, n_train)
        test_rmse[:, epoch] = _rmse(out[bsz:, : y_test.shape[1]], y_test, n_test)

    return train(p, x_train, y_train, n_train, epochs, lr, weight_decay, score), train_rmse, test_rmse


def _empty(schema: StructType) -> pd.DataFrame:
    """A zero-row frame with the dtypes Arrow expects for ``schema``."""
    kinds = {LongType: "int64", IntegerType: "int32", DoubleType: "float64"}
    return pd.DataFrame({f.name: pd.Series(dtype=kinds.get(type(f.dataType), "object")) for f in schema.fields})


def _pad(groups: list[pd.DataFrame], cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(g) for g in groups], dtype=np.int64)
    width = int(lengths.max()) if len(groups) else 0
    out = np.zeros((len(groups), max(width, 1), len(cols)))
    for k, g in enumerate(groups):
        if len(g):
            out[k, : len(g)] = g[cols].to_numpy(dtype=np.float64)
    return out, lengths


# --- Spark operators ----------------------------------------------------------------


def _partition_count(df: DataFrame, tickers_per_group: int) -> int:
    """One partition per core, or as many for each core once they would exceed ``tickers_per_group`` tickers.

    The kernel's cost per step grows slowly with a small batch, so fewer, fuller
    partitions finish sooner, as long as every core has equally many.
    """
    n = df.select("ticker").distinct().count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n, cores * math.ceil(n / (tickers_per_group * cores))))


def by_ticker(rows: DataFrame, tickers_per_group: int) -> DataFrame:
    """Rows in partitions that hold whole tickers, nearly equally many each.

    Ranges keep a ticker whole, and adaptive execution keeps an explicit number of
    partitions, so small but compute-heavy ones are not merged into one task.
    """
    return rows.repartitionByRange(_partition_count(rows, tickers_per_group), "ticker")


def fit_models(
    training: DataFrame,
    epochs: int = 100,
    seed: int = 0,
    lr: float = 1e-3,
    weight_decay: float = 1e-5,
    tickers_per_group: int = MODELS_AT_ONCE,
) -> DataFrame:
    """Fit one model per ticker from a prepared table.

    ``training`` holds ``ticker, seq, split, z_date, z_open, y`` (see
    ``splits.prepare_training_data``). Tickers without a train row get no
    model. Returns the model table: ``ticker, params, n_train, n_test,
    epochs, train_rmse, test_rmse`` (RMSE arrays indexed by epoch).
    """
    ship_package(training.sparkSession)
    rows = training.select("ticker", "seq", "split", "z_date", "z_open", "y").where(
        F.col("z_date").isNotNull() & F.col("z_open").isNotNull() & F.col("y").isNotNull()
    )
    # Each task fits all tickers of its partition together.
    spread = by_ticker(rows, tickers_per_group)

    def fit_partition(batches):
        frames = [b for b in batches if not b.empty]
        if frames:
            yield fit_tickers(pd.concat(frames, ignore_index=True))

    def fit_tickers(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ticker", "seq"], kind="stable")
        names, trains, tests = [], [], []
        for name, g in pdf.groupby("ticker", sort=True):
            tr = g[g["split"] == "train"]
            if tr.empty:
                continue
            names.append(name)
            trains.append(tr)
            tests.append(g[g["split"] == "test"])
        if not names:
            return _empty(MODEL_SCHEMA)
        return pd.concat(
            [fit_together(*([of[k] for k in at] for of in (names, trains, tests))) for at in batches(np.array([*map(len, trains)]))],
            ignore_index=True,
        )

    def fit_together(names: list[str], trains: list[pd.DataFrame], tests: list[pd.DataFrame]) -> pd.DataFrame:
        features = ["z_date", "z_open"]
        x_tr, n_tr = _pad(trains, features)
        y_tr, _ = _pad(trains, ["y"])
        x_te, n_te = _pad(tests, features)
        y_te, _ = _pad(tests, ["y"])
        p0 = np.stack([initial_params(n, seed) for n in names])
        p, tr_rmse, te_rmse = fit(
            p0, x_tr, y_tr[:, :, 0], n_tr, x_te, y_te[:, :, 0], n_te, epochs, lr, weight_decay
        )
        return pd.DataFrame(
            {
                "ticker": names,
                "params": list(p),
                "n_train": n_tr,
                "n_test": n_te,
                "epochs": epochs,
                "train_rmse": list(tr_rmse),
                "test_rmse": list(te_rmse),
            }
        )

    return spread.mapInPandas(fit_partition, MODEL_SCHEMA)


def epoch_metrics(models: DataFrame) -> DataFrame:
    """One row per ticker and epoch with the train and test RMSE after it."""
    zipped = models.select("ticker", F.posexplode(F.arrays_zip("train_rmse", "test_rmse")).alias("epoch", "m"))
    return zipped.select(
        "ticker",
        F.col("epoch").cast("int").alias("epoch"),
        F.col("m.train_rmse").alias("train_rmse"),
        F.col("m.test_rmse").alias("test_rmse"),
    )


def _score_frame(pdf: pd.DataFrame, params: np.ndarray, carry_state: bool) -> pd.DataFrame:
    pdf = pdf.sort_values("seq", kind="stable")
    x = pdf[["x1", "x2"]].to_numpy(dtype=np.float64)[None, :, :]
    out = run_sequences(params[None, :], x, np.array([len(pdf)]), carry_state)[0]
    return pdf.drop(columns=["x1", "x2"]).assign(score=out)


def _score_schema(features: DataFrame) -> StructType:
    keep = [f for f in features.schema.fields if f.name not in ("x1", "x2")]
    return StructType([*keep, StructField("score", DoubleType())])


def score_fixed(
    features: DataFrame, params: np.ndarray, carry_state: bool = True, tickers_per_group: int = 64
) -> DataFrame:
    """Run one fixed model over each ticker's rows in ``seq`` order.

    ``features`` holds ``ticker, seq, x1, x2`` and any columns to pass
    through. With ``carry_state`` the state runs through the ticker's whole
    series (never across tickers); otherwise every row starts from zero
    state. ``params`` is a fixed-size vector captured by the task closure.
    Rows are range-partitioned by ticker and each task scores all tickers of
    its partition in one batched scan.
    """
    ship_package(features.sparkSession)
    fixed = np.asarray(params, dtype=np.float64)
    schema = _score_schema(features)
    spread = by_ticker(features, tickers_per_group)

    def score(batches):
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(["ticker", "seq"], kind="stable")
        groups = [g for _, g in pdf.groupby("ticker", sort=True)]
        x, lengths = _pad(groups, ["x1", "x2"])
        out = run_sequences(np.repeat(fixed[None, :], len(groups), axis=0), x, lengths, carry_state)
        scored = [g.drop(columns=["x1", "x2"]).assign(score=out[k, : len(g)]) for k, g in enumerate(groups)]
        yield pd.concat(scored, ignore_index=True)[[f.name for f in schema.fields]]

    return spread.mapInPandas(score, schema)


def score_models(
    features: DataFrame, models: DataFrame, carry_state: bool = True, tickers_per_group: int = 64
) -> DataFrame:
    """Run each ticker's own model over its rows in ``seq`` order.

    Feature rows and model rows are unioned and range-partitioned by ticker,
    so each ticker's parameters travel once, into the partition holding its
    rows; each task then scores all of its tickers in one batched scan. Rows
    of tickers without a model give no output.
    """
    ship_package(features.sparkSession)
    schema = _score_schema(features)
    rows = features.withColumn("_params", F.lit(None).cast(ArrayType(DoubleType())))
    params = models.select("ticker", F.col("params").alias("_params"))
    parts = _partition_count(features, tickers_per_group)
    spread = rows.unionByName(params, allowMissingColumns=True).repartitionByRange(parts, "ticker")
    kinds = {LongType: "Int64", IntegerType: "Int32", DoubleType: "float64"}

    def score(batches):
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        is_model = pdf["_params"].notna()
        weights = {t: np.asarray(w, dtype=np.float64) for t, w in zip(pdf.loc[is_model, "ticker"], pdf.loc[is_model, "_params"])}
        data = pdf[~is_model & pdf["ticker"].isin(list(weights))]
        if data.empty:
            return
        data = data.sort_values(["ticker", "seq"], kind="stable")
        names, groups = zip(*[(t, g) for t, g in data.groupby("ticker", sort=True)])
        x, lengths = _pad(list(groups), ["x1", "x2"])
        out = run_sequences(np.stack([weights[t] for t in names]), x, lengths, carry_state)
        scored = pd.concat(
            [g.assign(score=out[k, : len(g)]) for k, g in enumerate(groups)], ignore_index=True
        )[[f.name for f in schema.fields]]
        yield scored.astype({f.name: kinds[type(f.dataType)] for f in schema.fields if type(f.dataType) in kinds})

    return spread.mapInPandas(score, schema)
