"""Streaming run decisions over the metric log: early stop and publish gate.

A store keeps the long metric table by run version, with repeated steps resolved by logging time
as in the batch jobs.  Each micro-batch merges its rows into the versions it touched, recomputes
the decision of only those versions from their stored rows, and replaces their results.  Decisions
therefore follow step order whatever the arrival order, no batch reads the log of other runs, and a
restarted stream continues from its checkpoint with the tables it already stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionspark.operators import metrics as M
from sessionspark.session import materialize
from sessionspark.sources.tables import METRIC_LOG, table_path
from sessionspark.streaming.store import LIVE, read_store, run_available, stream_source, upsert, with_tombstones

LONG_STORE = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


def _decide(name: str, decide: Callable[[DataFrame], DataFrame], result_schema: T.StructType):
    def run(spark: SparkSession, data_dir: str, store_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
        long_dir, result_dir = os.path.join(store_dir, "long"), os.path.join(store_dir, name)
        source = stream_source(spark, table_path(data_dir, "metric_log"), METRIC_LOG, max_files_per_trigger)

        def batch_fn(batch: DataFrame, batch_id: int) -> None:
            s = batch.sparkSession
            long = M.metric_long(batch)
            touched = materialize(long.select("version").distinct())
            stored = read_store(s, long_dir, LONG_STORE, ["version"])
            if stored is not None:
                long = M.latest_logged(long.unionByName(stored.join(touched, "version", "left_semi")))
            upsert(long, long_dir, ["version"])
            changed = read_store(s, long_dir, LONG_STORE, ["version"]).join(touched, "version", "left_semi")
            upsert(with_tombstones(decide(changed), touched, ["version"]), result_dir, ["version"])

        run_available(source, batch_fn, os.path.join(store_dir, "checkpoint"))
        stored = read_store(spark, result_dir, result_schema, ["version"])
        if stored is None:
            stored = spark.createDataFrame([], result_schema)
        return stored.where(F.col(LIVE)).drop(LIVE)

    return run


def _early_stop_rows(long: DataFrame, patience: int = 150) -> DataFrame:
    out = M.early_stop(M.val_checks(M.metric_curves(long)), patience)
    return out.where(F.col("stop_step").isNotNull())


def _publish_rows(long: DataFrame, floor: int = 1000, interval: int = 500) -> DataFrame:
    return M.publish_gate(M.val_checks(M.metric_curves(long)), floor, interval)


EARLY_STOP_STORE = T.StructType(
    [
        T.StructField("stop_step", T.LongType()),
        T.StructField("best_step", T.LongType()),
        T.StructField("best_loss", T.DoubleType()),
        T.StructField(LIVE, T.BooleanType()),
        T.StructField("version", T.LongType()),
    ]
)

PUBLISH_STORE = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("best_before", T.DoubleType()),
        T.StructField(LIVE, T.BooleanType()),
        T.StructField("version", T.LongType()),
    ]
)

_early = _decide("early_stop", _early_stop_rows, EARLY_STOP_STORE)
_publish = _decide("publish_gate", _publish_rows, PUBLISH_STORE)


def stream_early_stop(spark: SparkSession, data_dir: str, store_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the metric log and keep each run's early-stop signal (runs
    that stop only): version, stop_step, best_step, best_loss."""
    out = _early(spark, data_dir, store_dir, max_files_per_trigger)
    return out.select("version", "stop_step", "best_step", "best_loss")


def stream_publish_gate(spark: SparkSession, data_dir: str, store_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the metric log and keep every fired publish event."""
    out = _publish(spark, data_dir, store_dir, max_files_per_trigger)
    return out.select("version", "step", "val_loss", "best_before")
