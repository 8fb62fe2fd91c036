"""Sink tables for streams, written from ``foreachBatch`` so restarts never duplicate rows.

Each micro-batch writes its rows into the folder ``batch_id=<n>`` of a table.
A batch replayed after a failure finds its folder complete and writes
nothing, or finds an interrupted attempt and replaces it, so the table is
exactly-once however often Spark retries.

* ``AppendTable`` - every batch adds rows (decoded bars, quarantined messages).
* ``UpsertTable`` - a keyed table: every batch writes the new version of the
  keys it changed and a read keeps, per key, the row of the latest batch
  (merge on read). Every few batches the latest versions are written together,
  so a read opens that copy and the few batches after it, however long the
  stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barsmith.operators.latest import pick_last
from barsmith.sources.tables import folder_names, path_exists, remove_folder

BATCH = "batch_id"


class AppendTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch once.

        A replayed batch covers the same offsets, so a batch folder that is
        already complete is kept as it is; only an interrupted attempt's
        partial output is overwritten.
        """
        folder = f"{self.path}/{BATCH}={batch_id}"
        if path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
            return
        df.write.mode("overwrite").parquet(folder)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        try:
            return spark.read.parquet(self.path).drop(BATCH)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)


class UpsertTable(AppendTable):
    """One row per key: that of the latest batch.

    ``compact_every`` batches, the current rows are written to ``_compacted/upto=<batch>-<id>``.
    A copy counts only once it is complete, so a crash leaves the copy before it in force.
    Files that no read needs any more are removed if this object wrote them; those of
    earlier runs stay for the storage's own retention rule.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 20):
        super().__init__(path)
        self.keys = list(keys)
        self.compact_every = compact_every
        self._own: list[tuple[int, str]] = []

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        super().write_batch(df, batch_id)
        self._own.append((batch_id, f"{self.path}/{BATCH}={batch_id}"))
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(df.sparkSession, batch_id)

    def _copies(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Complete compacted copies with the last batch that each covers, oldest first."""
        found = []
        for name in folder_names(spark, f"{self.path}/_compacted"):
            path = f"{self.path}/_compacted/{name}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                found.append((int(name.removeprefix("upto=").split("-")[0]), path))
        return sorted(found)

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        copies = self._copies(spark)
        upto, copy = copies[-1] if copies else (-1, None)
        later = [n for n in folder_names(spark, self.path) if n.startswith(f"{BATCH}=") and int(n.split("=")[1]) > upto]
        parts = []
        if later:
            parts.append(spark.read.option("basePath", self.path).parquet(*(f"{self.path}/{n}" for n in later)))
        if copy:
            parts.append(spark.read.parquet(copy).withColumn(BATCH, F.lit(upto)))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        before = self._copies(spark)
        if before and before[-1][0] >= batch_id:
            return
        copy = f"{self.path}/_compacted/upto={batch_id}-{uuid.uuid4().hex[:8]}"
        self.read(spark).write.parquet(copy)
        # A read that began before this copy may still use the one before it and all later batches.
        covered = before[-1][0] if before else -1
        for upto, path in [x for x in self._own if x[0] <= covered and x[1] != before[-1][1]]:
            remove_folder(spark, path)
            self._own.remove((upto, path))
        self._own.append((batch_id, copy))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        versions = self._versions(spark)
        if versions is None:
            if schema is None:
                raise FileNotFoundError(f"no batch has been written to {self.path}")
            return spark.createDataFrame([], schema)
        return pick_last(versions, self.keys, [F.col(BATCH)]).drop(BATCH)
