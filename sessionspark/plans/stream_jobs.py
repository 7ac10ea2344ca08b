"""Streaming and incremental jobs over a folder of input tables.

Each registered run keeps its stores and checkpoint in a new folder under
the shared checkpoint folder; callers that want a long-lived store (to
restart a stream or refresh again later) pass their own `store_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionspark.session import work_dir
from sessionspark.streaming import bars as SB
from sessionspark.streaming import metrics as SM

# As-of times of the registered refresh: a first build, then everything.
FIRST_AS_OF = "2024-12-15 00:00:00"
LATEST_AS_OF = "2100-01-01 00:00:00"


def stream_bar_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean bar table maintained by a stream over price_bars."""
    return SB.stream_bar_ingest(spark, data_dir, store_dir or work_dir(spark, "stream_bar_ingest"))


def stream_session_close(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean session table maintained by a stream over price_bars."""
    return SB.stream_session_close(spark, data_dir, store_dir or work_dir(spark, "stream_session_close"))


def stream_early_stop(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Early-stop signals maintained by a stream over the metric log."""
    return SM.stream_early_stop(spark, data_dir, store_dir or work_dir(spark, "stream_early_stop"))


def stream_publish_gate(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish events maintained by a stream over the metric log."""
    return SM.stream_publish_gate(spark, data_dir, store_dir or work_dir(spark, "stream_publish_gate"))


def incremental_session_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                                first_as_of: str = FIRST_AS_OF, as_of: str = LATEST_AS_OF) -> DataFrame:
    """Build the session table as of `first_as_of`, then refresh it to `as_of`."""
    store = store_dir or work_dir(spark, "incremental_session_refresh")
    SB.refresh_sessions(spark, data_dir, store, first_as_of)
    return SB.refresh_sessions(spark, data_dir, store, as_of)
