"""Reading the input tables with declared schemas, and the stored-table stores.

Input tables are read from a folder of Parquet files (``<folder>/<name>.parquet``)
with the schema declared in ``barsmith.schemas``, so a drifted file fails loudly
instead of being silently re-typed.

A *store* holds the two stored tables the pipelines maintain, ``history`` and
``prediction``. ``ParquetStore`` keeps them as Parquet folders (any path the
cluster shares); ``JdbcStore`` keeps them in a relational database. Both
overwrite a table only from staged data, so a job may rewrite the very table
it read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from barsmith import schemas
from barsmith.functions.time import day_from_numeric


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def load_history(history: DataFrame) -> DataFrame:
    """Stored history with its recovered quote marker and calendar day.

    ``source_rank`` is 1 for an appended quote row (``unix_timestamp`` 0, the
    marker the history table uses) and 0 for a vendor bar; ``day`` is the date
    spelled by ``date_numeric``.
    """
    return history.select(
        *schemas.HISTORY_COLUMNS,
        source_rank().alias("source_rank"),
        day_from_numeric("date_numeric").alias("day"),
    )


def source_rank() -> F.Column:
    """1 for an appended quote row, 0 for a vendor bar."""
    return F.when(F.col("unix_timestamp") == 0, 1).otherwise(0).cast("int")


def load_predictions(slots: DataFrame) -> DataFrame:
    """Stored prediction table with real nulls and numbers, plus its parsed day."""
    return slots.select(
        "date",
        "date_numeric",
        stored_number(F.col("prediction")).alias("prediction"),
        "ticker",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("day"),
    )


def stored_number(text: F.Column) -> F.Column:
    """A stored text as a number when it is a plain decimal; else null, as for the placeholder NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    plain = trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, trimmed.try_cast("double"))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """The schema's columns with its types; text kept where a number belongs is read by ``stored_number``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    given = {f.name: f.dataType for f in df.schema.fields}

    def column(field: StructField) -> F.Column:
        c = F.col(f"`{field.name}`")
        if isinstance(given[field.name], StringType) and isinstance(field.dataType, NumericType):
            c = stored_number(c)
        return c.cast(field.dataType).alias(field.name)

    return df.select(*map(column, schema.fields))


class ParquetStore:
    """Stored tables as Parquet folders under one base path.

    ``names`` maps ``history`` or ``prediction`` to the folder's name where it differs.
    """

    def __init__(self, spark: SparkSession, base: str, names: dict[str, str] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.names = names or {}

    def path(self, name: str) -> str:
        return f"{self.base}/{self.names.get(name, name)}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return conform(self.spark.read.parquet(self.path(name)), schema)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace a table's contents.

        Rows are staged first, since they may come from the table that they
        replace, which a lazy overwrite would delete before reading it.
        """
        df = stage(self.spark, df, f"{self.base}/_staging")
        df.write.mode("overwrite").parquet(self.path(name))


class JdbcStore:
    """Stored tables in a database reached over JDBC.

    ``column_types`` maps a table name to the DDL used when the table is
    created; ``partition`` maps it to ``(column, lower, upper, partitions)`` so
    large tables are read by parallel range queries. ``names`` maps ``history`` or
    ``prediction`` to the database's table where its name differs.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        staging: str,
        column_types: dict[str, str] | None = None,
        partition: dict[str, tuple[str, int, int, int]] | None = None,
        batchsize: int = 10_000,
        names: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.staging = staging.rstrip("/")
        self.column_types = column_types or {
            "history": schemas.HISTORY_JDBC_TYPES,
            "prediction": schemas.PREDICTION_JDBC_TYPES,
        }
        self.partition = partition or {}
        self.batchsize = batchsize
        self.names = names or {}

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return jdbc_scan(self.spark, self.url, self.names.get(name, name), self.properties, schema, self.partition.get(name))

    def overwrite(self, df: DataFrame, name: str) -> None:
        staged = stage(self.spark, df, self.staging)
        jdbc_overwrite(
            staged, self.url, self.names.get(name, name), self.properties, self.column_types.get(name), self.batchsize
        )


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: StructType,
    partition: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Read a whole table; with ``partition`` it is split into parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition:
        column, lower, upper, n = partition
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(n))
        )
    return conform(reader.load(), schema)


def jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    column_types: str | None,
    batchsize: int = 10_000,
) -> None:
    """Replace a table's rows. The table is re-created with declared column types."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .options(**properties)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def stage(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a reader over it.

    This cuts the lineage: the result no longer depends on the tables ``df``
    read, so those tables may be overwritten next.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """A path with its FileSystem, whatever its scheme."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    target, files = _hadoop_path(spark, path)
    return files.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names within a folder; none if it doesn't exist."""
    target, files = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    target, files = _hadoop_path(spark, path)
    files.delete(target, True)
