"""The download catalogue: symbol lists, cache file names, freshness and the
backfill worklist of (symbol, month) pairs still to fetch.

The worklist is the universe times the calendar months minus the pairs a
fresh successful file covers.  Months are generated per symbol row with
`explode(sequence(...))`, so there is no cartesian product operator, and the
covered pairs leave by an anti join on (symbol, month) whose strategy
Catalyst picks from the measured size of the file catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def symbol_universe(ticker_lists: DataFrame) -> DataFrame:
    """One row per list entry: list_name, 0-based position, symbol as stored.

    NULL entries stay as NULL symbols; empty or NULL lists give no rows.
    """
    rows = ticker_lists.select("list_name", F.posexplode("symbols").alias("position", "symbol"))
    return rows.select("list_name", F.col("position").cast("int").alias("position"), "symbol")


def cache_file_names(bar_files: DataFrame) -> DataFrame:
    """Expected monthly and combined cache names per file, and whether the
    stored path's file name equals the monthly name."""
    monthly = F.concat(F.col("symbol"), F.lit("_"), F.col("bar_interval"), F.lit("_"), F.col("month"), F.lit(".parquet"))
    combined = F.concat(F.col("symbol"), F.lit("_combined.parquet"))
    base = F.substring_index(F.col("path"), "/", -1)
    return bar_files.select(
        "file_id",
        monthly.alias("monthly_name"),
        combined.alias("combined_name"),
        F.coalesce(base == monthly, F.lit(False)).alias("path_matches"),
    )


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def is_fresh(fetched_at: Column, as_of: str, max_age_days: int) -> Column:
    """fetched_at strictly later than as_of minus `max_age_days` days."""
    return fetched_at > F.timestamp_add("DAY", F.lit(-int(max_age_days)), _as_of(as_of))


def fresh_files(bar_files: DataFrame, as_of: str, max_age_days: int = 10000) -> DataFrame:
    """Files that still count as a valid cache at `as_of`, with their age in
    whole days (floor, negative when fetched after `as_of`)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), _as_of(as_of))
    age = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return bar_files.where(is_fresh(F.col("fetched_at"), as_of, max_age_days)).select(
        "file_id", "symbol", "month", age.cast("bigint").alias("age_days")
    )


def month_texts(first_month: str, last_month: str) -> Column:
    """Array of 'YYYY-MM' texts from `first_month` to `last_month` inclusive."""
    start = F.to_date(F.lit(first_month + "-01"))
    end = F.to_date(F.lit(last_month + "-01"))
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))


def backfill_worklist(
    ticker_lists: DataFrame,
    bar_files: DataFrame,
    as_of: str,
    list_name: str = "symbols",
    first_month: str = "2006-01",
    last_month: str = "2024-12",
    max_age_days: int = 10000,
) -> DataFrame:
    """(symbol, month) pairs of the universe and month range that no fresh,
    successful one-minute file covers."""
    universe = (
        symbol_universe(ticker_lists.where(F.col("list_name") == list_name))
        .where(F.col("symbol").isNotNull())
        .select("symbol")
        .distinct()
    )
    wanted = universe.select("symbol", F.explode(month_texts(first_month, last_month)).alias("month"))
    covered = bar_files.where(
        (F.col("bar_interval") == "1min") & (F.col("status") == "ok") & is_fresh(F.col("fetched_at"), as_of, max_age_days)
    ).select("symbol", "month")
    return wanted.join(covered, ["symbol", "month"], "left_anti")
