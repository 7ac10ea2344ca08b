"""Readers of the file layouts a downloader and a trainer leave behind.

* Monthly bar CSV files named `{symbol}_{interval}_{month}.csv` with a
  header row (timestamp, open, high, low, close, volume): one multi-file
  scan with an explicit schema; symbol, interval and month come from each
  row's file name (`_metadata.file_path`), so no per-file loop runs on the
  driver.
* Per-version metric CSV files `version_{N}/metrics.csv` with a `step`
  column and one column per metric, in any order: one scan over all versions
  (or one) to the long (version, step, metric, value) form.  Each file is read
  by its own header; the version comes from the folder name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_CSV = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.LongType()),
    ]
)

CACHE_NAME = r"([^/]+)_([^_/]+)_([0-9]{4}-[0-9]{2})\.csv$"


def read_bar_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Bars of monthly CSV files as (symbol, ts, close, month, bar_interval,
    open, high, low, volume); close stays text for the bar cleaner."""
    df = (
        spark.read.schema(BAR_CSV)
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(paths)
    )
    # File paths come percent-encoded; a plus sign in them stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.select(
        F.regexp_extract(path, CACHE_NAME, 1).alias("symbol"),
        F.col("timestamp").alias("ts"),
        "close",
        F.regexp_extract(path, CACHE_NAME, 3).alias("month"),
        F.regexp_extract(path, CACHE_NAME, 2).alias("bar_interval"),
        "open", "high", "low", "volume",
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when `df` has no row (an empty download is an error)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows")
    return df


def read_version_metrics(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Long metric rows (version, step, metric, value) of `root`/version_N/metrics.csv.

    All versions by default, or only `version`.  A missing folder gives an
    empty frame.  Every column except `step` is a metric; empty cells are
    dropped, and so are lines without a step and headers that a resumed run
    wrote again.

    The first line of each file names its cells, so trainers may write other
    columns or another order.  Headers are one short row per file and meet the
    lines in a join; the driver only learns how wide the widest is.
    """
    empty = spark.createDataFrame([], "version bigint, step bigint, metric string, value double")
    pattern = os.path.join(root, f"version_{version}" if version is not None else "version_*", "metrics.csv")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(conf).globStatus(p)
    if found is None or len(found) == 0:
        return empty
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    # Within a file's first block, rows keep the order of its lines.
    first = lines.where("block = 0").withColumn("at", F.monotonically_increasing_id())
    headers = first.groupBy("path").agg(F.min_by("line", "at").alias("header"))
    commas = F.length("header") - F.length(F.replace("header", F.lit(","), F.lit("")))
    width = (headers.agg(F.max(commas)).first()[0] or 0) + 1

    def cells(line: str) -> Column:
        parsed = F.from_csv(line, ", ".join(f"c{i} string" for i in range(width)))
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    named = headers.select("path", "header", cells("header").alias("names"))
    rows = lines.join(named, "path").where("line != header").select("path", "names", cells("line").alias("cells"))
    step = F.get("cells", (F.array_position("names", "step") - 1).cast("int"))
    long = rows.select(
        F.regexp_extract("path", r"version_([0-9]+)/", 1).cast("bigint").alias("version"),
        step.try_cast("bigint").alias("step"),
        F.inline(F.arrays_zip(F.col("names").alias("metric"), F.col("cells").alias("text"))),
    )
    value = F.col("text").try_cast("double")
    return long.where("metric != 'step' and step is not null").select("version", "step", "metric", value.alias("value")).where("value is not null")


def latest_version_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest version only."""
    rows = read_version_metrics(spark, root)
    newest = rows.agg(F.max("version").alias("v"))
    return rows.join(newest, rows["version"] == newest["v"], "left_semi")
