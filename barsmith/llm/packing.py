"""Pack tokenized documents into training sequences with minimum bin slack.

Each document is cut into full windows and a rest. Only the number of rests of each
length matters for packing them, and there are fewer lengths than a window has
tokens, so the plan is made from that small table whatever the size of the corpus.

Each sequence starts with the longest rest left. A subset-sum program over bitsets
finds the multiset of other lengths that comes closest to the space left, and
backtracking gives the count of each. The same filling is used as often as the
counts allow. If no multiset fits exactly, the next rest is cut to close the gap and
its remainder goes back to the others. Only the last sequence can need padding.

Documents are tokenized once; a null text counts as empty and consists of the end
id alone. Rows may repeat; each is packed.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tokens import encoded_slices, share_file
from barsmith.runtime import ship_package, stored

WINDOW = 2048
END_ID = 1


def closest_filling(counts: dict[int, int], space: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to the space without exceeding it."""
    mask, reach, steps = (1 << (space + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= space), reverse=True):
        left, times = min(counts[length], space // length), 1
        while left > 0 and not reach >> space & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << (length * times) & mask
            left -= times
            times *= 2
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] += times
            total -= length * times
    return dict(used)


def plan(counts: dict[int, int], window: int = WINDOW) -> tuple[list[tuple[int, ...]], int]:
    """Where every rest goes, and the number of sequences.

    counts: how many rests there are of each length. Each row (length, first, number,
    start, size, sequence, offset) places the tokens start to start + size of the
    rests number first, first + 1, ... of that length in consecutive sequences.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    runs = {n: deque([(n, 0, c, 0)]) for n, c in left.items()}
    rows: list[tuple[int, ...]] = []
    sequence = 0

    def take(length: int, number: int, size: int, offset: int) -> None:
        done = 0
        while done < number:
            origin, first, count, start = runs[length].popleft()
            n = min(count, number - done)
            rows.append((origin, first, n, start, size, sequence + done, offset))
            if n < count:
                runs[length].appendleft((origin, first + n, count - n, start))
            if size < length:
                runs.setdefault(length - size, deque()).append((origin, first, n, start + size))
                left[length - size] = left.get(length - size, 0) + n
            done += n
        left[length] -= number
        if not left[length]:
            del left[length]

    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        filling = closest_filling({n: c for n, c in others.items() if c}, window - longest)
        filling[longest] = filling.get(longest, 0) + 1
        gap = window - sum(n * c for n, c in filling.items())
        cut = max((n for n, c in left.items() if c > filling.get(n, 0)), default=0) if gap else 0
        times = min(left[n] // (c + (n == cut)) for n, c in filling.items())
        if cut:
            times = min(times, left[cut] // (filling.get(cut, 0) + 1))
        offset = 0
        for length, number in sorted(filling.items(), reverse=True):
            for _ in range(number):
                take(length, times, length, offset)
                offset += length
        if cut:
            take(cut, times, gap, offset)
        sequence += times
    return rows, sequence


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece of a document.

    Columns: the document's id, start (its ids before the piece), length, ids (the
    piece's ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id
    and offset (ids before the piece in its sequence).
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = share_file(spark, tokenizer_file)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, offsets in encoded_slices(batches, name):
            ids = np.insert(ids, offsets[1:], END_ID).astype("<u4")
            offsets = (offsets + np.arange(len(offsets))) * 4
            column = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]
            )
            sizes = pa.array(np.diff(offsets) // 4)
            yield pa.RecordBatch.from_arrays([part.column("id"), column.cast(pa.binary()), sizes], ["id", "ids", "n"])

    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    tokens = stored(
        texts.mapInArrow(tokenized, "id long, ids binary, n long").withColumn("row", F.monotonically_increasing_id()),
        "tokens",
    )
    # A row's upper bits name the part of the table that holds it, so ranks are
    # counted within parts and shifted by the totals of the parts before.
    rows = tokens.select(
        "row",
        F.shiftright("row", 33).alias("part"),
        F.floor(F.col("n") / window).alias("full"),
        (F.col("n") % window).alias("rest"),
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = rows.groupBy("rest", "part").agg(F.count("*").alias("shift"))
    shift = shift.withColumn("shift", F.coalesce(F.sum("shift").over(before.partitionBy("rest")), F.lit(0)))
    lead = rows.groupBy("part").agg(F.sum("full").alias("lead"))
    lead = lead.withColumn("lead", F.coalesce(F.sum("lead").over(before), F.lit(0)))
    counts = {r["rest"]: r["n"] for r in rows.where("rest > 0").groupBy("rest").agg(F.count("*").alias("n")).collect()}
    placed, packed = plan(counts, window)
    ranked = (
        rows.withColumn("rank", F.row_number().over(Window.partitionBy("rest", "part").orderBy("row")) - 1)
        .join(shift, ["rest", "part"])
        .withColumn("rank", F.col("rank") + F.col("shift"))
    )
    # Fewer lengths than tokens in a window bound this table, so it can be broadcast.
    places = spark.createDataFrame(
        placed, "rest long, first long, number long, start long, length long, sequence long, offset long"
    )
    rests = ranked.join(F.broadcast(places), "rest").where("rank >= first AND rank < first + number")
    rests = rests.select(
        "row",
        (F.col("full") * window + F.col("start")).alias("start"),
        "length",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        "offset",
    )
    running = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    whole = (
        rows.where("full > 0")
        .withColumn("seen", F.coalesce(F.sum("full").over(running), F.lit(0)))
        .join(lead, "part")
        .select("row", F.explode(F.sequence(F.lit(0), F.col("full") - 1)).alias("k"), (F.col("lead") + F.col("seen")).alias("at"))
        .select(
            "row",
            (F.col("k") * window).alias("start"),
            F.lit(window).cast("long").alias("length"),
            (F.col("at") + F.col("k") + packed).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )
    pieces = rests.union(whole).groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    cut = tokens.join(pieces, "row").select("id", "ids", "n", F.explode("pieces").alias("p"))
    part = F.substring("ids", (F.col("p.start") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return cut.select(
        F.col("id").alias(doc_id), "p.start", "p.length", part.alias("ids"), F.col("n").alias("doc_tokens"), "p.sequence_id", "p.offset"
    )
