"""Written tables that readers always find whole: versioned partitions and a snapshot.

A write adds files of a new version and never touches old ones:

    data/version=<id>/part=<partition>/...    rows, every column included
    snapshots/<number>                        which version of each partition counts

Only when all files are there does a new snapshot name them, and readers follow
the last snapshot that was finished. A job that stops anywhere in between leaves
the table as it was. A rerun adds the same rows as one more version, so nothing
is counted twice. Files of older versions stay until a retention job removes them.

One job writes to a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNAPSHOT = "part string, version string"
#: Rows that one task of a merge sorts, on average.
MERGED_ROWS = 250_000


def _snapshots(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of all snapshots, and whether the write of each has ended."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{path}/snapshots")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    entries = [status.getPath() for status in fs.listStatus(folder)]
    return {int(p.getName()): fs.exists(hadoop.Path(p, "_SUCCESS")) for p in entries}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` has ended."""
    return any(_snapshots(spark, path).values())


def _snapshot(spark: SparkSession, path: str) -> DataFrame:
    finished = [number for number, done in _snapshots(spark, path).items() if done]
    if not finished:
        return spark.createDataFrame([], _SNAPSHOT)
    return spark.read.schema(_SNAPSHOT).parquet(f"{path}/snapshots/{max(finished)}")


def _with_part(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    return df.withColumn("part", F.concat_ws("|", F.lit("rows"), *(F.col(c).cast("string") for c in partition_by or [])))


def _live_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the last snapshot with their ``part``."""
    live = _snapshot(spark, path)
    if live.isEmpty():
        return spark.createDataFrame([], schema).withColumn("part", F.lit(""))
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("part", T.StringType())])
    return spark.read.schema(stored).parquet(f"{path}/data").join(F.broadcast(live), ["version", "part"]).drop("version")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the partitions present in ``df``, or the whole table if it has none; others stay."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    rows = _with_part(df, partition_by).withColumn("version", F.lit(version))
    # Few files for each partition, and more for a large one.
    rows.hint("rebalance", "part").write.mode("append").partitionBy("version", "part").parquet(f"{path}/data")
    written = spark.read.schema(_SNAPSHOT).parquet(f"{path}/data").where(F.col("version") == version).distinct()
    live = written.select("part", "version")
    if partition_by:
        live = _snapshot(spark, path).join(live.select("part"), "part", "left_anti").unionByName(live)
    number = max(_snapshots(spark, path), default=-1) + 1
    live.coalesce(1).write.parquet(f"{path}/snapshots/{number}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    return _live_rows(spark, path, schema).select(*schema.fieldNames())


def merge_by_key(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str],
    schema: T.StructType | str,
) -> DataFrame:
    """Upsert ``batch`` into the table at ``path`` by ``keys``.

    Rows of touched partitions whose key is not in the batch stay; every
    batch key takes the batch's row. Running the same batch twice leaves the
    same table. Returns the table as read back.
    """
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    batch = _with_part(batch, partition_by)
    stored = _live_rows(spark, path, schema).join(batch.select("part").distinct(), "part", "left_semi")
    columns = schema.fieldNames()
    both = stored.select(*columns, F.lit(False).alias("__new")).unionByName(batch.select(*columns, F.lit(True).alias("__new")))
    # Parts of a fixed number of rows: merged by their packed size, long tables would give a task millions of rows.
    dealt = both.repartition(1 + both.count() // MERGED_ROWS, *keys)
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("__new"))
    placed = dealt.withColumn("__place", F.row_number().over(newest_first)).withColumn("__sent", F.first("__new").over(newest_first))
    merged = placed.where((F.col("__place") == 1) | ~F.col("__sent")).select(*columns)
    write_table(merged, path, partition_by)
    return read_table(spark, path, schema)
