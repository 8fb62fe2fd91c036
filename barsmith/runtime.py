"""Where jobs keep their intermediate and output tables.

Jobs that stage data, write tables or run streams need a folder every
executor can reach. On a cluster that is the folder named by the session
setting ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh temporary folder, which is then registered as the
checkpoint folder so ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for this session, creating one only in local mode."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="barsmith-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new table in the shared folder and return them as read back.

    Later steps then start from files that outlive any executor, and the work
    that made the rows is done once.
    """
    path = f"{run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Jobs with Python stages (pandas UDFs, stateful stream functions) need the
    package on every executor. When it is not installed there, the driver adds a
    zip of it with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_barsmith_shipped", False):
        return
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    # addPyFile uploads from the driver, so the archive needs no shared folder.
    target = f"{tempfile.mkdtemp(prefix='barsmith-code-')}/barsmith.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    sc._barsmith_shipped = True
