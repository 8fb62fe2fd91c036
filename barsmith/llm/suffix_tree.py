"""Score texts with a probabilistic suffix tree, next to a plain word model.

Texts are read as bytes: their words with A-Z in lower case, one space between
words, and an end mark. The tree holds contexts of up to six bytes. A context has a
next-byte distribution of its own if it occurs at least twice and its counts are
likelier under that distribution than under the one of the next shorter context, by a
fixed factor; else it passes on the shorter one's. Both tests are on counts, not on
shares of the corpus, so the tree grows with the text it learns from. Each
distribution is smoothed with the one of the next shorter context, so no text has
probability zero. A text's score sums over its bytes the log10 probability under the
longest context that is in the tree.

Contexts that end in the same three bytes are handled together, by one task, so the
tree is never held as a whole. Texts are kept in parts of a few megabytes. Each part
asks for the bytes and words that occur in it, as packed arrays, and gets back their
probabilities and counts in the same order.

The word model gives a token (a word, or the end of the text) the probability
(c + 1) / (N + V + 1) from its count c among N training tokens, V of them distinct.
Counts are exact and cover the whole training part; only parts of the vocabulary that
occur together in a few megabytes of text are ever brought to one task.

Null and empty texts consist of the end mark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import join_kept, mix, range_keys, slices, split_words, utf8
from barsmith.runtime import ship_package, stored

#: A context, its next byte and a mark fit in one 64-bit number.
DEPTH = 6
LEAST_COUNT = 2
#: Natural logarithm of the factor by which a context's own distribution must be likelier.
LEAST_GAIN = 2.0
_PRIOR = 20.0
_END = 10
_END_KEY = 0
#: Contexts that end in the same so many bytes lie in one group.
_NEAR = 3
_LEAST_GROUPS = 128
_CHUNK = 1 << 20
#: Logarithms are sent as whole numbers of such parts of one: their sums are exact, and their unused bytes take no room.
_UNITS = 2.0**32


def _stream(texts: pa.Array) -> np.ndarray:
    """Bytes of all texts, each with an end mark."""
    words = split_words(texts, lower=True)
    data, offsets = utf8(join_kept(words, np.ones(len(words.row), bool)))
    return np.insert(data, offsets[1:], _END)


def _grams(data: np.ndarray, depth: int = DEPTH) -> Iterator[tuple[slice, np.ndarray]]:
    """Each byte with those before it, some at a time: the nearest one highest, the byte itself in bits 8 to 15.

    End marks stand before a text.
    """
    padded = np.concatenate([np.full(depth, _END, np.uint8), data])
    for at in range(0, len(data), _CHUNK):
        here = padded[at : at + _CHUNK + depth]
        gram = here[depth:].astype(np.uint64) << np.uint64(8)
        near = np.zeros(len(gram), np.uint8)
        for back in range(1, depth + 1):
            near = np.where(near == _END, np.uint8(_END), here[depth - back : len(here) - back])
            gram |= near.astype(np.uint64) << np.uint64(64 - 8 * back)
        yield slice(at, at + len(gram)), gram


def _ranges(grams: list[np.ndarray], count: int = 16) -> Iterator[list[slice]]:
    """Cut arrays of rising grams at the same values, to merge them in little memory."""
    bounds = grams[0][:: len(grams[0]) // count + 1][1:] & ~np.uint64(1)
    cuts = [np.concatenate([[0], np.searchsorted(some, bounds), [len(some)]]) for some in grams]
    for i in range(len(bounds) + 1):
        yield [slice(at[i], at[i + 1]) for at in cuts]


def _gram_counts(data: np.ndarray, train: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams in order, and how often they occur where `train` is true."""
    found = []
    for at, gram in _grams(data, depth):
        marked, n = np.unique(gram | train[at], return_counts=True)
        found.append((marked, (n * (marked & np.uint64(1)).astype(bool)).astype(np.int32)))
    merged = []
    for cuts in _ranges([marked for marked, _ in found]):
        marked, n = (np.concatenate([column[cut] for column, cut in zip(columns, cuts)]) for columns in zip(*found))
        grams, index = np.unique(marked & ~np.uint64(1), return_inverse=True)
        merged.append((grams, np.bincount(index, weights=n, minlength=len(grams)).astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*merged))


def _of_depth(grams: np.ndarray, depth: int) -> np.ndarray:
    """The grams with only the nearest bytes of their contexts."""
    return grams & np.uint64((1 << 64) - (1 << (64 - 8 * depth)) | 0xFF00)


def _level(keys: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each distinct gram of one depth, from those that the next shorter contexts give."""
    context = keys >> np.uint64(16)
    first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    size = np.diff(np.append(first, len(keys)))
    total = np.add.reduceat(n, first)
    own = (n + _PRIOR * shorter) / (np.repeat(total, size) + _PRIOR)
    gain = np.add.reduceat(n * np.log(own / shorter), first)
    return np.where(np.repeat((total >= LEAST_COUNT) & (gain >= LEAST_GAIN), size), own, shorter)


def _probabilities(grams: np.ndarray, n: np.ndarray, near: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Probability of each gram's own byte after the others.

    Without `near`, of grams with contexts shorter than _NEAR; with it, being those grams
    and their probabilities, of whole ones.
    """
    if not len(grams):
        return np.zeros(0)
    levels, keys = [], grams
    for depth in reversed(range(_NEAR, DEPTH + 1) if near else range(_NEAR)):
        keys, index = np.unique(_of_depth(keys, depth), return_inverse=True)
        n = np.bincount(index, weights=n)
        levels.append((keys, n, index))
    p = near[1][np.searchsorted(near[0], _of_depth(keys, _NEAR - 1))] if near else np.full(len(keys), 1 / 256)
    for keys, n, index in reversed(levels):
        p = _level(keys, n, p)[index]
    return p


def _near(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Grams with contexts shorter than _NEAR, of which there are few however long the texts, and their probabilities."""
    rows = counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, n = (rows.column(c).to_numpy() for c in ("gram", "n"))
    order = np.argsort(grams.view(np.uint64))
    grams = grams.view(np.uint64)[order]
    return grams, _probabilities(grams, n[order])


def grow(grams: DataFrame) -> DataFrame:
    """The tree as rows (gram, log): the log10 probability of each gram's lowest byte after the others.

    grams: distinct rows (gram, n), the byte before the lowest one being the nearest;
    n is 0 for one that only texts to be scored have.
    """
    ship_package(grams.sparkSession)

    def turned(column: pa.ChunkedArray) -> np.ndarray:
        swapped = column.to_numpy().astype(np.uint64).byteswap()
        return swapped << np.uint64(8) | swapped >> np.uint64(56) << np.uint64(8)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _of_depth(turned(batch.column("gram")), _NEAR - 1)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("n")], ["gram", "n"])

    near = _near(grams.select("gram", "n").mapInArrow(shortened, "gram long, n long"))

    def grown(rows: pa.Table) -> pa.Table:
        p = _probabilities(turned(rows.column("gram")), rows.column("n").to_numpy(), near)
        return pa.table({"gram": rows.column("gram"), "log": np.log10(p)})

    ending = F.shiftright("gram", 8).bitwiseAND((1 << (8 * _NEAR)) - 1)
    return grams.select("gram", "n").groupBy(ending).applyInArrow(grown, "gram long, log double")


def _packed(values: np.ndarray) -> bytes:
    """Values as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def _blocks(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.array([_packed(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.binary())


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some texts in one row each time, with the counts of their grams of short contexts."""
    import uuid

    for batch in batches:
        for rows in slices(batch, "text", 8):
            data = np.concatenate([_stream(part.column("text")) for part in slices(rows, "text")])
            grams, n = _gram_counts(data, _trained(data, rows.column("held_out").to_numpy(zero_copy_only=False)), _NEAR - 1)
            columns = {"part": uuid.uuid4().int >> 65, "size": len(data), "stream": _packed(data), "grams": grams.view(np.int64), "n": n}
            lists = [pa.array([rows.column(c).to_pylist()], pa.list_(rows.column(c).type)) for c in ("id", "held_out")]
            yield pa.RecordBatch.from_arrays([*(pa.array([v]) for v in columns.values()), *lists], [*columns, "id", "held_out"])


def _trained(data: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a text that is not held out."""
    return np.repeat(~held_out, np.diff(np.flatnonzero(data == _END), prepend=-1))


def _word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key and last position of each word."""
    end = np.flatnonzero((data == 32) | (data == _END))
    start = np.append(0, end[:-1] + 1)
    word = end > start
    return range_keys(data, start[word], end[word]), end[word]


def _groups(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by group, and where each group begins and ends in it."""
    group = (mix(keys) % np.uint64(groups)).astype(np.int32)
    return np.argsort(group, kind="stable"), np.append(0, np.cumsum(np.bincount(group, minlength=groups)))


def _gram_groups(grams: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    return _groups(grams >> np.uint64(64 - 8 * _NEAR), groups)


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by models of the texts that are not held out.

    Columns: the id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (the word model) and score (the suffix tree); both
    scores are log10 probabilities of the text. A null `held_out` counts as held out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.col(f"`{doc_id}`").cast("long").alias("id"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col(f"`{text}`").alias("text"),
    )
    parts = "part long, size long, stream binary, grams array<long>, n array<long>, id array<long>, held_out array<boolean>"
    table = stored(texts.mapInArrow(_text_parts, parts), "texts")
    near = _near(table.select(F.explode(F.arrays_zip("grams", "n")).alias("g")).select("g.grams", "g.n").toDF("gram", "n"))
    groups = max(_LEAST_GROUPS, (table.agg(F.sum("size")).first()[0] or 0) >> 23)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per part and group: the distinct words and grams, and how often texts that are not held out have them."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = _unpacked(row["stream"], np.uint8)
                train = _trained(data, np.array(row["held_out"]))
                grams, n = _gram_counts(data, train)
                order, at = _gram_groups(grams, groups)
                blocks = [_blocks(grams[order], at), _blocks(n[order], at)]
                del grams, n, order
                keys, end = _word_keys(data)
                words, index = np.unique(keys, return_inverse=True)
                counts = np.append(np.bincount(index[train[end]], minlength=len(words)), train[data == _END].sum())
                words = np.append(words, np.uint64(_END_KEY))
                order, at = _groups(words, groups)
                blocks += [_blocks(words[order], at), _blocks(counts[order], at)]
                del keys, end, words, index, counts, order
                names = ["part", "group", "grams", "n", "words", "counts"]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(groups, row["part"])), pa.array(np.arange(groups)), *blocks], names)

    def answered(rows: pa.Table) -> pa.Table:
        """Each part's words with their counts in all parts, and its grams with their logarithms."""
        words, counts, grams, n = (
            [_unpacked(v, kind) for v in rows.column(c).to_pylist()]
            for c, kind in (("words", np.uint64), ("counts", np.int64), ("grams", np.uint64), ("n", np.int64))
        )
        _, first, index = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        total = np.bincount(index, weights=np.concatenate(counts), minlength=len(first)).astype(np.int64)
        new = np.zeros(len(index), np.int64)
        new[first] = total > 0
        p = _probabilities(np.concatenate(grams), np.concatenate(n), near)
        logs = np.round(np.log10(p) * -_UNITS).astype(np.int64)
        word_at, gram_at = (np.cumsum([len(v) for v in column])[:-1] for column in (words, grams))
        return pa.table(
            {
                "part": rows.column("part"),
                "group": rows.column("group"),
                "new": pa.array([int(v.sum()) for v in np.split(new, word_at)], pa.int64()),
                "counts": pa.array([_packed(v) for v in np.split(total[index], word_at)], pa.binary()),
                "logs": pa.array([_packed(v) for v in np.split(logs, gram_at)], pa.binary()),
            }
        )

    def summed(left: pa.Table, right: pa.Table) -> pa.Table:
        """Sums over each text; the number of new words stands in the part's first row."""
        row = left.to_pylist()[0]
        data = _unpacked(row["stream"], np.uint8)
        right = right.sort_by("group")
        counts, logs = (
            np.concatenate([_unpacked(v, np.int64) for v in right.column(c).to_pylist()]) for c in ("counts", "logs")
        )
        found = []
        for _, gram in _grams(data):
            some, index = np.unique(gram, return_inverse=True)
            found.append((some, index.astype(np.int32)))
        distinct = [some for some, _ in found]
        grams = np.concatenate([np.unique(np.concatenate([g[cut] for g, cut in zip(distinct, cuts)])) for cuts in _ranges(distinct)])
        log = np.empty(len(grams), np.int64)
        log[_gram_groups(grams, groups)[0]] = logs
        by_byte = np.concatenate([log[np.searchsorted(grams, some)][index] for some, index in found])
        del found, distinct, grams, log, logs
        ends = np.flatnonzero(data == _END)
        scores = np.add.reduceat(by_byte, np.append(0, ends[:-1] + 1)) / -_UNITS

        keys, end = _word_keys(data)
        words, index = np.unique(keys, return_inverse=True)
        seen = np.empty(len(words) + 1)
        seen[_groups(np.append(words, np.uint64(_END_KEY)), groups)[0]] = counts
        of = np.searchsorted(ends, end)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(of, weights=values[index], minlength=len(ends)) + values[-1]

        return pa.table(
            {
                "id": pa.array(row["id"], pa.int64()),
                "held_out": pa.array(row["held_out"], pa.bool_()),
                "score": pa.array(scores, pa.float64()),
                "n_tokens": total(np.ones(len(seen))).astype(np.int64),
                "n_known": total(seen > 0).astype(np.int64),
                "counted": total(np.log10(seen + 1)),
                "new": np.append(sum(right.column("new").to_pylist()), np.zeros(len(ends) - 1, np.int64)),
            }
        )

    blocks = "part long, group long, grams binary, n binary, words binary, counts binary"
    answers = table.select("part", "stream", "held_out").mapInArrow(asked, blocks).groupBy("group").applyInArrow(
        answered, "part long, group long, new long, counts binary, logs binary"
    )
    result = table.select("part", "stream", "id", "held_out").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        summed, "id long, held_out boolean, score double, n_tokens long, n_known long, counted double, new long"
    )
    result = stored(result, "scores")
    totals = result.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("new")).first()
    tokens, distinct = (int(x or 0) for x in totals)
    base = F.col("counted") - F.col("n_tokens") * math.log10(tokens + distinct + 1)
    return result.select(
        F.col("id").alias(doc_id), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )
