"""Explicit schemas and readers for the input tables.

Every table is read with a fixed `StructType`, so a scan never infers a
schema and Catalyst can prune columns and push filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("file_id", T.LongType()),
    ]
)

BAR_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

TICKER_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
    ]
)

TRAINING_RUNS = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("params", T.StringType()),
    ]
)

METRIC_LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("session_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "price_bars": PRICE_BARS,
    "bar_files": BAR_FILES,
    "ticker_lists": TICKER_LISTS,
    "training_runs": TRAINING_RUNS,
    "metric_log": METRIC_LOG,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (`<name>.parquet`)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """Fail early, naming every missing column, when `df` lacks a required one."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df
