"""Catalogue jobs over a folder of input tables.

`AS_OF` is the reference time the registered jobs use, so their results do
not drift with the wall clock; callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionspark.operators import catalog as C
from sessionspark.sources.tables import read_table

AS_OF = "2025-01-01 00:00:00"


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named symbol list exploded to one row per entry, in list order."""
    return C.symbol_universe(read_table(spark, data_dir, "ticker_lists"))


def cache_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected cache names per downloaded file and whether the path agrees."""
    return C.cache_file_names(read_table(spark, data_dir, "bar_files"))


def fresh_files(spark: SparkSession, data_dir: str, as_of: str = AS_OF, max_age_days: int = 10000) -> DataFrame:
    """Files still valid as a cache at `as_of`, with their age in days."""
    return C.fresh_files(read_table(spark, data_dir, "bar_files"), as_of, max_age_days)


def backfill_worklist(spark: SparkSession, data_dir: str, as_of: str = AS_OF, list_name: str = "symbols",
                      first_month: str = "2006-01", last_month: str = "2024-12",
                      max_age_days: int = 10000) -> DataFrame:
    """(symbol, month) pairs that still lack a fresh successful download."""
    return C.backfill_worklist(
        read_table(spark, data_dir, "ticker_lists"), read_table(spark, data_dir, "bar_files"),
        as_of, list_name, first_month, last_month, max_age_days,
    )
