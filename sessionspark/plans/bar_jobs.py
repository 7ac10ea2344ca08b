"""Bar and session jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; writers that persist a result take an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.config import SessionGrid
from sessionspark.operators import bars as B
from sessionspark.operators import comovement, coverage
from sessionspark.operators import sessions as S
from sessionspark.session import materialize
from sessionspark.sources.tables import read_table


def _bars(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "price_bars"), read_table(spark, data_dir, "bar_files")


def bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bar table: bars of ok files, parsed close, one row per (symbol, ts)."""
    return B.clean_bars(*_bars(spark, data_dir))


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept out of (or flagged in) the clean bar table, with a reason."""
    return B.quarantine(*_bars(spark, data_dir))


def close_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct raw close text parses, with its row count."""
    return B.close_coercion(read_table(spark, data_dir, "price_bars"))


def bar_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps delivered more than once per symbol and the winning delivery."""
    return B.duplicate_deliveries(read_table(spark, data_dir, "price_bars"))


def bar_resample(spark: SparkSession, data_dir: str, unit_minutes: int = 1) -> DataFrame:
    """Clean bars resampled to `unit_minutes`: close of the latest bar per unit."""
    return B.resampled_bars(*_bars(spark, data_dir), unit_minutes=unit_minutes).drop("date")


def complete_sessions(spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Every symbol-day with its first/last bar time, bar counts and completeness."""
    return S.session_summary(*_bars(spark, data_dir), grid=grid)


def session_arrays(spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Complete sessions densified and interpolated, one array row each."""
    return S.clean_session_arrays(*_bars(spark, data_dir), grid=grid)


def session_clean(spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """The clean session table: symbol, date, ts, pos, close on the full grid."""
    return S.explode_sessions(session_arrays(spark, data_dir, grid), grid)


def session_counts(spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Sessions seen, complete and dropped (one row)."""
    return S.session_counts(*_bars(spark, data_dir), grid=grid)


def step_diff(spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Per clean-session row: change from the previous minute and cumulative return."""
    return S.step_changes(session_arrays(spark, data_dir, grid), grid)


def resampled_session_arrays(
    spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()
) -> DataFrame:
    """Sessions built from minute bars resampled from sub-minute quotes.

    A resampled bar stands at its unit start and is the only delivery at
    that time, so it enters the session step with a neutral month and file id.
    """
    res = B.resampled_bars(*_bars(spark, data_dir), unit_minutes=grid.unit_minutes)
    bars = res.select(
        "symbol",
        "ts",
        "date",
        "close",
        F.lit(None).cast("string").alias("close_text"),
        F.lit("").alias("month"),
        F.lit(0).cast("bigint").alias("file_id"),
    )
    return S.session_arrays(bars, grid, together=True)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded file against the bars that arrived from it."""
    return B.delivery_audit(*_bars(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Every market day of every listed month, counted by what it became or lacks."""
    return coverage.history_coverage(complete_sessions(spark, data_dir, grid), read_table(spark, data_dir, "bar_files"), grid)


def symbol_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of minute returns for every pair of symbols over the sessions both have."""
    return comovement.comovement(materialize(session_arrays(spark, data_dir)))
