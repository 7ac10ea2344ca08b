"""Raw delivered bars → one clean bar per (symbol, ts).

A bar counts only when the file that delivered it downloaded with status
`ok`.  The close arrives as text and is parsed here; bad text becomes a NULL
close but the bar is kept, because its timestamp still shapes the session.
When overlapping monthly files deliver the same (symbol, ts), the delivery
from the earliest month text wins, then the lowest file id.

Scale notes: the file catalogue is joined with a left-semi join that Spark
broadcasts only when the catalogue is under `autoBroadcastJoinThreshold`
(its size is measured, not assumed) and shuffles otherwise.  De-duplication
groups on (symbol, date, ts); a day bounds every group, so the index feed of
sub-minute quotes spreads over all dates instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionspark.functions.columns import (
    at_minute,
    minute_of_day,
    parse_decimal,
)
from sessionspark.sources.tables import require_columns

BAR_COLUMNS = ("symbol", "ts", "close", "month", "file_id")
CLEAN_BAR_COLUMNS = ["symbol", "ts", "date", "close", "month", "file_id"]

#: Bars that one task sorts at a time: under 1 GB with all that it keeps of them.
ROWS_A_TASK = 1_000_000


def parse_decimal_column(name: str) -> F.Column:
    """The parsed close of a text column (see `parse_decimal`)."""
    return parse_decimal(F.col(name))


def ok_files(bar_files: DataFrame) -> DataFrame:
    """File ids whose download succeeded."""
    return bar_files.where(F.col("status") == "ok").select("file_id")


def delivered_bars(price_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Bars of successful files with the close parsed; repeats still present.

    Columns: symbol, ts, date, close (double), close_text, month, file_id.
    """
    require_columns(price_bars, BAR_COLUMNS)
    bars = price_bars.select(*BAR_COLUMNS).join(ok_files(bar_files), "file_id", "left_semi")
    return bars.select(
        "symbol",
        "ts",
        F.to_date("ts").alias("date"),
        parse_decimal(F.col("close")).alias("close"),
        F.col("close").alias("close_text"),
        "month",
        "file_id",
    )


def quarantine(price_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Rows set aside with a reason: `file_not_ok` for rows of files that are
    not `ok` (or unknown), `bad_close` for rows whose close does not parse.

    A bad-close row of an ok file is still kept in the clean table with a NULL
    close; the quarantine only records it.
    """
    files = bar_files.select("file_id", F.col("status").alias("_status"))
    rows = price_bars.join(files, "file_id", "left")
    reason = (
        F.when(F.coalesce(F.col("_status"), F.lit("")) != "ok", F.lit("file_not_ok"))
        .when(parse_decimal(F.col("close")).isNull(), F.lit("bad_close"))
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("symbol", "ts", "close", "month", "file_id", "reason")
    )


def deal(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """`rows` partitioned on `keys`, with about `ROWS_A_TASK` of the `n` bars they hold in a task.

    Up to that size the session's number of shuffle partitions is enough, and Spark may
    merge small ones.
    """
    needed = -(-n // ROWS_A_TASK)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(needed, *keys) if needed > usual else rows.repartition(*keys)


def spread(bars: DataFrame, *keys: str) -> DataFrame:
    """`bars` partitioned on `keys`, with about `ROWS_A_TASK` rows in a task however many there are.

    The count reads few columns, and of a plain Parquet table none.
    """
    return deal(bars, bars.count(), *keys)


def _winner_order() -> F.Column:
    """Earliest month text, then lowest file id; the raw close text (NULL
    first) only settles rows that tie on both, so reruns pick the same row."""
    return F.struct("month", "file_id", "close_text")


def dedup_first(bars: DataFrame) -> DataFrame:
    """One row per (symbol, ts): earliest month text, then lowest file id.

    `bars` should be partitioned on (symbol, date), as every session job does
    anyway; then one sort within the partitions settles all repeats.
    """
    deliveries = Window.partitionBy("symbol", "date", "ts").orderBy("month", "file_id", "close_text")
    kept = bars.withColumn("_place", F.row_number().over(deliveries)).where("_place = 1")
    return kept.select("symbol", "ts", "date", "close", "month", "file_id")


def clean_bars(price_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """The clean bar table: one row per (symbol, ts) with the parsed close.

    Idempotent: running it over its own output (all rows treated as from `ok`
    files) returns the same rows.
    """
    return dedup_first(spread(delivered_bars(price_bars, bar_files), "symbol", "date")).select(*CLEAN_BAR_COLUMNS)


def close_coercion(price_bars: DataFrame) -> DataFrame:
    """Profile of close texts: how each distinct raw text parses and how often
    it occurs.  NULL text is its own group."""
    counts = price_bars.groupBy("close").agg(F.count(F.lit(1)).alias("n_rows"))
    value = parse_decimal(F.col("close"))
    return counts.select(
        "close",
        value.alias("close_value"),
        value.isNotNull().alias("parsed"),
        "n_rows",
    )


def duplicate_deliveries(price_bars: DataFrame) -> DataFrame:
    """Timestamps delivered more than once per symbol and which delivery wins.

    The winner is the row from the earliest month text, then the lowest file
    id; `conflict` marks groups whose raw close texts differ (NULL counts as a
    value).  Sets per group stay small: a timestamp repeats once per
    overlapping file, never with the size of the table.
    """
    groups = price_bars.withColumn("close_text", F.col("close")).groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("month")).cast("bigint").alias("n_months"),
        F.min_by(F.struct("month", "file_id", "close"), _winner_order()).alias("w"),
        F.size(F.collect_set(F.struct("close"))).alias("_n_close"),
    )
    return groups.where(F.col("n_rows") > 1).select(
        "symbol",
        "ts",
        "n_rows",
        "n_months",
        F.col("w.month").alias("kept_month"),
        F.col("w.file_id").alias("kept_file_id"),
        F.col("w.close").alias("kept_close"),
        (F.col("_n_close") > 1).alias("conflict"),
    )


def resample(clean: DataFrame, unit_minutes: int = 1) -> DataFrame:
    """Bars on a fixed grid unit: the close of the latest bar in each unit.

    `clean` holds one row per (symbol, ts) (see `clean_bars`).  The unit start
    is ts truncated down to a multiple of `unit_minutes` since midnight.  A
    NULL close of the latest bar stays NULL.  Columns: symbol, date, ts, close, n_quotes.
    """
    if unit_minutes < 1:
        raise ValueError("unit_minutes must be at least 1")
    unit_min = F.floor(minute_of_day(F.col("ts")) / unit_minutes) * unit_minutes
    units = clean.withColumn("unit_ts", at_minute(F.col("date"), unit_min.cast("int")))
    out = units.groupBy("symbol", "date", "unit_ts").agg(
        F.max_by("close", "ts").alias("close"),
        F.count(F.lit(1)).alias("n_quotes"),
    )
    return out.withColumnRenamed("unit_ts", "ts")


def resampled_bars(price_bars: DataFrame, bar_files: DataFrame, unit_minutes: int = 1) -> DataFrame:
    """`resample` over the clean bars, with one shuffle on (symbol, date):
    de-duplication and resampling both group on supersets of it, and the result
    stays partitioned on it."""
    bars = spread(delivered_bars(price_bars, bar_files), "symbol", "date")
    return resample(dedup_first(bars), unit_minutes)


def delivery_audit(price_bars: DataFrame, bar_files: DataFrame) -> DataFrame:
    """One row per file: what the catalogue lists against the bars that arrived from it.

    `whole` is true for an `ok` file with bars whose number the catalogue confirms or leaves
    open; the others are worth fetching again.  A file that isn't listed has NULL for what
    only the catalogue could tell.  Bars are counted per (file, symbol, month) before they
    meet the catalogue, so a file of any size joins as a few rows.
    """
    counts = price_bars.groupBy("file_id", "symbol", F.date_format("ts", "yyyy-MM").alias("ts_month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(parse_decimal(F.col("close")).isNull()).alias("n_bad")
    )
    listed = bar_files.select(
        "file_id", "status", F.col("n_rows").cast("bigint").alias("listed_rows"),
        F.col("symbol").alias("listed_symbol"), F.col("month").alias("listed_month"), F.lit(True).alias("listed"),
    )

    def differing(ours: str, theirs: str) -> F.Column:
        n = F.when(F.col(ours).eqNullSafe(F.col(theirs)), 0).otherwise(F.coalesce("n", F.lit(0)))
        return F.sum(F.when(F.col("listed"), n))

    files = counts.join(listed, "file_id", "full").groupBy("file_id", "status", "listed_rows").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("delivered_rows"),
        F.coalesce(F.sum("n_bad"), F.lit(0)).alias("bad_close"),
        differing("symbol", "listed_symbol").alias("other_symbol"),
        differing("ts_month", "listed_month").alias("other_month"),
    )
    as_listed = F.col("listed_rows").isNull() | (F.col("listed_rows") == F.col("delivered_rows"))
    whole = (F.col("status") == "ok") & (F.col("delivered_rows") > 0) & as_listed
    return files.withColumn("whole", F.coalesce(whole, F.lit(False)))
