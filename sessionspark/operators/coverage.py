"""What became of every market day: a clean session, or the reason why not.

A market day is a date with a bar of any symbol.  Days are counted, not listed: a symbol's month
joins its own few counts and the month's market days, at most 31, so no row per symbol and day is
made for days without bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionspark.config import SessionGrid
from sessionspark.functions.columns import at_minute


def history_coverage(summary: DataFrame, bar_files: DataFrame, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """One row per symbol and month of `bar_files`: its market days, each in the first count that applies.

    clean: a complete session.  Without a bar of the symbol: not_downloaded (no `ok` file of this
    symbol and month), unlisted (before its first or after its last bar anywhere) or no_bars.  With
    bars, but no complete session: extra_hours (some lie outside the grid's hours), late_start or
    early_end.  `summary` comes from `session_summary`.
    """
    early, late = F.col("first_ts") < at_minute(F.col("date"), grid.open_minute), F.col("last_ts") > at_minute(F.col("date"), grid.last_minute)
    kind = (
        F.when(F.col("complete"), "clean")
        .when(early | late, "extra_hours")
        .when(F.col("first_ts") > at_minute(F.col("date"), grid.open_minute), "late_start")
        .otherwise("early_end")
    )
    days = summary.select("symbol", "date", F.date_format("date", "yyyy-MM").alias("month"), kind.alias("kind"))
    counted = days.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("seen"), *[F.count_if(F.col("kind") == k).alias(k) for k in ("clean", "extra_hours", "late_start", "early_end")]
    )
    market = days.groupBy("month").agg(F.collect_set("date").alias("days"))
    spans = days.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    listed = bar_files.groupBy("symbol", "month").agg(F.max(F.col("status") == "ok").alias("delivered"))
    rows = listed.join(counted, ["symbol", "month"], "left").join(market, "month", "left").join(spans, "symbol", "left")

    def count(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("bigint")

    market_days = count(F.array_size("days"))
    missing = market_days - count(F.col("seen"))
    outside = F.array_size(F.filter("days", lambda d: ~F.coalesce(d.between(F.col("first"), F.col("last")), F.lit(False))))
    unlisted = F.when(F.col("delivered"), count(outside)).otherwise(0)
    return rows.select(
        "symbol",
        "month",
        market_days.alias("market_days"),
        count(F.col("clean")).alias("clean"),
        F.when(F.col("delivered"), 0).otherwise(missing).cast("bigint").alias("not_downloaded"),
        unlisted.cast("bigint").alias("unlisted"),
        F.when(F.col("delivered"), missing - unlisted).otherwise(0).cast("bigint").alias("no_bars"),
        *[count(F.col(k)).alias(k) for k in ("extra_hours", "late_start", "early_end")],
    )
