"""Metric-log jobs over a folder of input tables: the long metric table,
learning curves, run versions and the checkpoint, early-stop and publish
decisions a training run takes from its validation losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.operators import metrics as M
from sessionspark.session import materialize
from sessionspark.sources.files import read_version_metrics
from sessionspark.sources.tables import read_table


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_long(read_table(spark, data_dir, "metric_log"))


def _checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.val_checks(M.metric_curves(_long(spark, data_dir)))


def metric_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (version, step, title, series), resumed steps resolved."""
    return _long(spark, data_dir)


def metric_files_ingest(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """The long metric table of the files `metrics_dir`/version_N/metrics.csv, each read by its own header."""
    rows = read_version_metrics(spark, metrics_dir)
    title, series = M.split_metric_name(F.col("metric"))
    return rows.select("version", "step", title.alias("title"), series.alias("series"), "value")


def metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss by step per run, with log10 values."""
    return M.metric_curves(_long(spark, data_dir))


def metric_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run versions newest first, with the latest marked."""
    return M.metric_versions(read_table(spark, data_dir, "metric_log"))


def best_checkpoints(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k lowest validation losses of each run."""
    return M.best_checkpoints(_checks(spark, data_dir), k)


def early_stop(spark: SparkSession, data_dir: str, patience: int = 150) -> DataFrame:
    """Each run's early-stop step and best loss up to it."""
    return M.early_stop(_checks(spark, data_dir), patience)


def publish_gate(spark: SparkSession, data_dir: str, floor: int = 1000, interval: int = 500) -> DataFrame:
    """Fired publish events with the best published loss before each."""
    return M.publish_gate(_checks(spark, data_dir), floor, interval)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final step and last validation / training loss of each run."""
    return M.run_summary(_long(spark, data_dir))


def training_run_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training run under its own settings: stop, best loss and published models."""
    settings = M.run_settings(read_table(spark, data_dir, "training_runs"))
    return M.review_runs(settings, materialize(_checks(spark, data_dir)))
