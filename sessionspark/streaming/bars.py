"""Continuous and incremental upkeep of the clean bar and session tables.

Both tables live in stores partitioned by (bar_month, symbol_part): the month
of the bar time and the symbol as a folder name.  A bar's key (symbol, ts)
fixes its partition, and so does a session's (symbol, date), because a
session's bars all share its month.

* Arriving bars merge into the clean bar store: the touched partitions are
  re-resolved from their stored winners plus the new deliveries (earliest
  month, then lowest file id, then raw close text), so a winning delivery
  that arrives after a losing one still wins.
* Sessions of the touched partitions are then rebuilt from the merged bars
  and replace their partitions in the session store; a session that is no
  longer complete leaves a tombstone, so late rows can both add and remove
  sessions.

Work per batch is proportional to the touched partitions, never the whole
table.  The streaming jobs keep their progress in a checkpoint; the
incremental refresh records the as-of time it reached only after its writes
commit, and a rerun from that record repeats idempotent upserts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionspark.config import SessionGrid
from sessionspark.operators import bars as B
from sessionspark.operators import sessions as S
from sessionspark.sources.tables import PRICE_BARS, read_table, table_path
from sessionspark.streaming.store import (
    LIVE,
    month_of,
    path_exists,
    read_store,
    run_available,
    stream_source,
    symbol_folder,
    upsert,
)

PARTS = ["bar_month", "symbol_part"]

BAR_STORE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("close_text", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("bar_month", T.StringType()),
        T.StructField("symbol_part", T.StringType()),
    ]
)

SESSION_STORE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("close", T.DoubleType()),
        T.StructField(LIVE, T.BooleanType()),
        T.StructField("bar_month", T.StringType()),
        T.StructField("symbol_part", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("close", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _with_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("bar_month", month_of(F.col("ts"))).withColumn("symbol_part", symbol_folder(F.col("symbol")))


def merge_bars(spark: SparkSession, delivered: DataFrame, bar_store: str) -> DataFrame:
    """Merge delivered bars into the clean bar store; returns the touched
    partitions (bar_month, symbol_part).

    Bars shuffle once, straight to the task that settles and writes their
    partition, and without what their other columns tell again.
    """
    sent = ["symbol", "ts", "close_text", "month", "file_id", *PARTS]
    rows = _with_parts(delivered).select(*sent)
    old = read_store(spark, bar_store, BAR_STORE, PARTS)
    if old is not None:
        months = delivered.select("symbol", F.trunc("ts", "month").alias("ts")).distinct()
        rows = rows.unionByName(old.select(*sent).join(_with_parts(months).select(*PARTS), PARTS, "left_semi"))
    deliveries = Window.partitionBy(*PARTS, "symbol", "ts").orderBy("month", "file_id", "close_text")
    kept = B.spread(rows, *PARTS).withColumn("_place", F.row_number().over(deliveries)).where("_place = 1")
    full = kept.withColumn("date", F.to_date("ts")).withColumn("close", B.parse_decimal_column("close_text"))
    return upsert(full.select(*BAR_STORE.names), bar_store, PARTS, together=True)


def rebuild_sessions(spark: SparkSession, touched: DataFrame, bar_store: str, session_store: str,
                     grid: SessionGrid = SessionGrid()) -> None:
    """Rebuild the sessions of the touched partitions from the stored bars.

    A day without a complete session leaves a tombstone: its one row has no position.
    """
    # Stored bars are the only ones at their time, so what would rank deliveries stays behind.
    bars = read_store(spark, bar_store, BAR_STORE, PARTS).join(touched, PARTS, "left_semi").select(
        *PARTS, "symbol", "date", "ts", "close", F.lit(None).cast("string").alias("close_text"),
        F.lit("").alias("month"), F.lit(0).cast("bigint").alias("file_id"),
    )
    days = S.gather_sessions(B.spread(bars, *PARTS), grid, together=True, within=PARTS)
    complete = S.complete_flag(F.col("first_ts"), F.col("last_ts"), F.col("date"), grid)
    arrays = S.densify(days.select(*PARTS, "symbol", "date", F.when(complete, F.col("gathered")).alias("gathered")), grid.n_units)
    # Sorted while a session is one row, its minutes are in the order in which partitions are written.
    rows = S.explode_sessions(arrays.sortWithinPartitions(*PARTS), grid, keep=PARTS).withColumn(LIVE, F.col("pos").isNotNull())
    dated = rows.withColumn("ts", F.coalesce("ts", F.col("date").cast("timestamp_ntz")))
    upsert(dated.select(*SESSION_STORE.names), session_store, PARTS, together=True)


def _stored(spark: SparkSession, path: str, schema: T.StructType, symbols: list[str] | None) -> DataFrame:
    """All rows of a store or those of `symbols`, for which only their folders are read."""
    rows = read_store(spark, path, schema, PARTS)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    return rows if symbols is None else rows.where(F.col("symbol_part").isin(*[symbol_folder(F.lit(s)) for s in symbols]))


def read_clean_bars(spark: SparkSession, bar_store: str, symbols: list[str] | None = None) -> DataFrame:
    """The clean bar table held in a bar store (empty before the first write), or its rows of `symbols`."""
    return _stored(spark, bar_store, BAR_STORE, symbols).select(*B.CLEAN_BAR_COLUMNS)


def read_sessions(spark: SparkSession, session_store: str, symbols: list[str] | None = None) -> DataFrame:
    """The clean session table held in a session store (empty before the
    first write), or its rows of `symbols`."""
    return _stored(spark, session_store, SESSION_STORE, symbols).where(F.col(LIVE)).select(*S.SESSION_CLEAN_COLUMNS)


def _ingest_batch(spark: SparkSession, batch: DataFrame, bar_files: DataFrame, batch_id: int, store_dir: str):
    delivered = B.delivered_bars(batch, bar_files)
    B.quarantine(batch, bar_files).write.mode("overwrite").parquet(
        os.path.join(store_dir, "quarantine", f"batch_id={batch_id}")
    )
    return merge_bars(spark, delivered, os.path.join(store_dir, "bars"))


def stream_bar_ingest(spark: SparkSession, data_dir: str, store_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream price_bars into the clean bar store; returns the stored table.

    Rows of files that are not `ok`, and rows whose close does not parse,
    are also written to a quarantine folder per batch.
    """
    bar_files = read_table(spark, data_dir, "bar_files")
    source = stream_source(spark, table_path(data_dir, "price_bars"), PRICE_BARS, max_files_per_trigger)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(batch.sparkSession, batch, bar_files, batch_id, store_dir)

    run_available(source, batch_fn, os.path.join(store_dir, "checkpoint"))
    return read_clean_bars(spark, os.path.join(store_dir, "bars"))


def stream_session_close(spark: SparkSession, data_dir: str, store_dir: str,
                         grid: SessionGrid = SessionGrid(), max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream price_bars into clean bars and rebuild the sessions each batch
    touches; returns the stored session table."""
    bar_files = read_table(spark, data_dir, "bar_files")
    source = stream_source(spark, table_path(data_dir, "price_bars"), PRICE_BARS, max_files_per_trigger)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched = _ingest_batch(s, batch, bar_files, batch_id, store_dir)
        if touched.take(1):
            rebuild_sessions(s, touched, os.path.join(store_dir, "bars"), os.path.join(store_dir, "sessions"), grid)

    run_available(source, batch_fn, os.path.join(store_dir, "checkpoint"))
    return read_sessions(spark, os.path.join(store_dir, "sessions"))


def _committed_as_of(spark: SparkSession, store_dir: str) -> str | None:
    """The latest as-of time committed (the marker log only grows)."""
    path = os.path.join(store_dir, "as_of")
    if not path_exists(spark, path):
        return None
    return spark.read.schema("as_of string").parquet(path).agg(F.max("as_of")).first()[0]


def _commit_as_of(spark: SparkSession, store_dir: str, as_of: str) -> None:
    spark.createDataFrame([(as_of,)], "as_of string").coalesce(1).write.mode("append").parquet(
        os.path.join(store_dir, "as_of")
    )


def _files_between(bar_files: DataFrame, after: str | None, upto: str) -> DataFrame:
    t = F.col("fetched_at")
    cond = t <= F.lit(upto).cast("timestamp_ntz")
    if after is not None:
        cond = cond & (t > F.lit(after).cast("timestamp_ntz"))
    return bar_files.where(cond)


def refresh_sessions(spark: SparkSession, data_dir: str, store_dir: str, as_of: str,
                     grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Bring the stored clean session table up to the files fetched by `as_of`.

    Reads only the files fetched after the committed as-of time (all of
    them on the first run) and the touched partitions of the stores.  The
    as-of time is committed after both stores are written; a run that
    stopped earlier is repeated from the last committed time.
    """
    done = _committed_as_of(spark, store_dir)
    if done is not None and done >= as_of:
        return read_sessions(spark, os.path.join(store_dir, "sessions"))
    bar_files = read_table(spark, data_dir, "bar_files")
    files = _files_between(bar_files, done, as_of)
    bars = read_table(spark, data_dir, "price_bars").join(files.select("file_id"), "file_id", "left_semi")
    delivered = B.delivered_bars(bars, files)
    touched = merge_bars(spark, delivered, os.path.join(store_dir, "bars"))
    if touched.take(1):
        rebuild_sessions(spark, touched, os.path.join(store_dir, "bars"), os.path.join(store_dir, "sessions"), grid)
    _commit_as_of(spark, store_dir, as_of)
    return read_sessions(spark, os.path.join(store_dir, "sessions"))
