"""Stored tables that jobs replace in part or whole, and that no stop can damage.

A store is a Parquet folder partitioned by columns derived from the key, so every key always
lands in the same partition.  Nothing in it is ever overwritten:

    data/run=<id>/<partition columns>/...   rows that one write brought
    commits/number=<n>/...                  which run holds each partition, from this write on

A write first puts its rows into a run folder of its own and then a commit beside the earlier
ones.  Until the commit is complete, readers see the table as it was; afterwards they see it
whole.  What a stopped write left behind belongs to no commit and never shows, also when newer
writes follow.  A reader keeps the commit that it started from, so a job may read a store and
write to it at once.  Two writes at the same time can't both take the next number: one fails.

Partitions that newer runs replaced stay on disk until the folder's owner clears them.

Every touched key writes at least one row: keys whose result is empty write a tombstone
(`_live` false) instead, so a partition that loses all its rows is still replaced.  Readers keep
`_live` rows only.  Replaying a batch after a failure writes the same rows again and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

LIVE = "_live"


def symbol_folder(symbol: Column) -> Column:
    """The symbol as a folder name that tells any two texts apart, also blank and empty ones."""
    return F.coalesce(F.concat(F.lit("s."), F.url_encode(symbol)), F.lit("none"))


def month_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on the file system that holds it (cluster-safe)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _commits(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the commits that hold `name`, ascending."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = make(f"{path}/commits/number=*{name}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().toString().split("number=")[1].split("/")[0]) for f in found)


def _holders(spark: SparkSession, path: str, parts: list[T.StructField]) -> DataFrame | None:
    """Partition columns and `run` of the latest complete commit."""
    numbers = _commits(spark, path, "/_SUCCESS")
    if not numbers:
        return None
    schema = T.StructType([*parts, T.StructField("run", T.StringType()), T.StructField("number", T.LongType())])
    rows = spark.read.schema(schema).parquet(f"{path}/commits")
    # Written as a filter, the choice of the commit also lets Spark skip folders of replaced partitions.
    return rows.where(F.col("number") == numbers[-1]).drop("number")


def read_store(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str]) -> DataFrame | None:
    """The stored rows (all, tombstones included), or None before the first write."""
    holders = _holders(spark, path, [schema[c] for c in partition_cols])
    if holders is None:
        return None
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(f"{path}/data")
    return rows.join(holders, ["run", *partition_cols], "left_semi").select(*schema.names)


def upsert(rows: DataFrame, path: str, partition_cols: list[str], whole: bool = False, together: bool = False) -> DataFrame:
    """Replace the partitions present in `rows`, or with `whole` the entire table, by `rows`.

    `together` says that the rows of each partition lie in one task already, so they need no
    further shuffle.  Returns the partition columns of what was written.
    """
    spark = rows.sparkSession
    parts = [rows.schema[c] for c in partition_cols]
    old = None if whole else _holders(spark, path, parts)
    number = max(_commits(spark, path, ""), default=0) + 1
    run = uuid.uuid4().hex
    # Rebalancing gives a partition few files and still splits a large one.
    dealt = rows if together else rows.hint("rebalance", *partition_cols)
    dealt.write.partitionBy(*partition_cols).parquet(f"{path}/data/run={run}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/data/run={run}")
    holders = written.select(*partition_cols).distinct().withColumn("run", F.lit(run))
    if old is not None:
        holders = old.join(holders, partition_cols, "left_anti").unionByName(holders)
    holders.coalesce(1).write.parquet(f"{path}/commits/number={number}")
    return spark.read.schema(T.StructType([*parts, T.StructField("run", T.StringType())])).parquet(
        f"{path}/commits/number={number}"
    ).where(F.col("run") == run).drop("run")


def with_tombstones(result: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """`result` marked live, plus a tombstone per touched key it lacks."""
    live = result.withColumn(LIVE, F.lit(True))
    missing = touched.select(*keys).distinct().join(result.select(*keys).distinct(), keys, "left_anti")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields if f.name not in keys]
    dead = missing.select(*keys, *fill).withColumn(LIVE, F.lit(False))
    return live.unionByName(dead)


def stream_source(spark: SparkSession, table_path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table path (a folder or a single file).

    The path becomes a one-entry glob, which the file source accepts for
    both a folder of part files and a single file.
    """
    glob = table_path[:-1] + "[" + table_path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input files each batch read and which
    batches finished, so a restart resumes after the last finished batch.
    """
    q = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
