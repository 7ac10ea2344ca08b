"""Jobs that persist their tables.

Clean bars and clean sessions go to stores partitioned by (bar_month,
symbol_part) — the month of the bar time and the symbol as a folder name —
and are upserted: only the partitions a run touches are replaced.  Symbol
text is kept exactly as delivered (case, blanks), which the folder name
encodes.  Samples and their float32 export are stored by split, the long
metric table by run version; a run replaces these tables as a whole.
One-shot reports (quarantine, counts, model, losses) are appended under a
run_id folder of their own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionspark.operators import bars as B
from sessionspark.operators import forecast as FC
from sessionspark.operators import samples as SM
from sessionspark.operators import sessions as S
from sessionspark.plans.bar_jobs import session_arrays
from sessionspark.plans.metric_jobs import metric_log_ingest
from sessionspark.session import materialize
from sessionspark.sources.tables import read_table
from sessionspark.streaming import bars as SB
from sessionspark.streaming.store import read_store, upsert


def write_whole(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Make `df` the whole content of the store at `path`; returns the stored table."""
    upsert(df, path, partition_cols, whole=True)
    return read_store(df.sparkSession, path, df.schema, partition_cols)


def write_report(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Append a one-shot report under `path`/run_id=<run_id> and return it.

    Every run writes a folder of its own, so earlier runs' reports stay
    untouched and a rerun never replaces files it did not write.
    """
    df.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)
    schema = T.StructType(list(df.schema.fields) + [T.StructField("run_id", T.StringType())])
    stored = df.sparkSession.read.schema(schema).parquet(path)
    return stored.where(F.col("run_id") == run_id).drop("run_id")


def new_run_id() -> str:
    return uuid.uuid4().hex


def write_bar_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert the clean bars into `out_dir`/bars and write the quarantine
    to `out_dir`/quarantine; returns the stored clean bar table."""
    price_bars, bar_files = read_table(spark, data_dir, "price_bars"), read_table(spark, data_dir, "bar_files")
    write_report(B.quarantine(price_bars, bar_files), os.path.join(out_dir, "quarantine"), new_run_id())
    SB.merge_bars(spark, B.delivered_bars(price_bars, bar_files), os.path.join(out_dir, "bars"))
    return SB.read_clean_bars(spark, os.path.join(out_dir, "bars"))


def write_session_clean(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert clean bars and rebuild the sessions they touch into
    `out_dir`/sessions; writes the session counts to `out_dir`/session_counts
    and returns the stored session table."""
    price_bars, bar_files = read_table(spark, data_dir, "price_bars"), read_table(spark, data_dir, "bar_files")
    write_report(S.session_counts(price_bars, bar_files), os.path.join(out_dir, "session_counts"), new_run_id())
    touched = SB.merge_bars(spark, B.delivered_bars(price_bars, bar_files), os.path.join(out_dir, "bars"))
    if touched.take(1):
        SB.rebuild_sessions(spark, touched, os.path.join(out_dir, "bars"), os.path.join(out_dir, "sessions"))
    return SB.read_sessions(spark, os.path.join(out_dir, "sessions"))


def write_session_samples(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write samples by split, the count of sessions dropped for a NULL
    input close and the split summary; returns the stored samples."""
    arrays = materialize(session_arrays(spark, data_dir))
    samples = SM.build_samples(arrays)
    stored = write_whole(samples, os.path.join(out_dir, "samples"), ["split"])
    run_id = new_run_id()
    write_report(SM.dropped_for_null_input(arrays), os.path.join(out_dir, "dropped"), run_id)
    write_report(SM.split_summary(stored), os.path.join(out_dir, "split_summary"), run_id)
    return stored.select("symbol", "date", "split", "x", "target")


def write_float32_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the single-precision samples by split; returns them."""
    samples = SM.float32_samples(SM.build_samples(session_arrays(spark, data_dir)))
    return write_whole(samples, out_dir, ["split"]).select("symbol", "date", "split", "x", "target")


def write_metric_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the long metric table by version; returns it."""
    stored = write_whole(metric_log_ingest(spark, data_dir), out_dir, ["version"])
    return stored.select("version", "step", "title", "series", "value", "logged_at")


def write_train_validate(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Fit on train and write the model table, the per-sample validation
    losses and the epoch report (epoch loss per batch, worst sample)."""
    from sessionspark.operators import indexing as IX

    samples = materialize(SM.build_samples(session_arrays(spark, data_dir)))
    model = FC.fit_quantile_model(samples)
    run_id = new_run_id()
    out = {"model": write_report(model.table(), os.path.join(out_dir, "model"), run_id)}
    val = FC.per_sample_loss(FC.with_forecast(samples.where(F.col("split") == "val"), model))
    out["val_losses"] = write_report(val.select("symbol", "date", "target", "loss"), os.path.join(out_dir, "val_losses"), run_id)
    idx = IX.sample_index(samples).where(F.col("split") == "val").select("symbol", "date", "idx")
    indexed = val.join(idx, ["symbol", "date"])
    batches = FC.batch_losses(indexed.withColumn("batch_id", F.floor(F.col("idx") / 50000).cast("bigint")))
    out["epoch"] = write_report(batches, os.path.join(out_dir, "epoch"), run_id)
    out["worst"] = write_report(FC.worst_sample(indexed), os.path.join(out_dir, "worst"), run_id)
    return out
