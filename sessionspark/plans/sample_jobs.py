"""Sample jobs: splits, quantised samples, features and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionspark.config import SampleSpec, SessionGrid, SplitSpec
from sessionspark.operators import samples as SM
from sessionspark.plans.bar_jobs import resampled_session_arrays, session_arrays


def day_split(spark: SparkSession, data_dir: str, split: SplitSpec = SplitSpec()) -> DataFrame:
    """Chronological day split of clean session dates per symbol."""
    return SM.day_split(session_arrays(spark, data_dir), split)


def session_samples(
    spark: SparkSession,
    data_dir: str,
    grid: SessionGrid = SessionGrid(),
    spec: SampleSpec = SampleSpec(),
    split: SplitSpec = SplitSpec(),
) -> DataFrame:
    """Quantised training samples, one per complete session with a full input."""
    return SM.build_samples(session_arrays(spark, data_dir, grid), grid, spec, split)


def session_samples_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantised samples whose values wrap to a signed byte before the clip."""
    return SM.build_samples(session_arrays(spark, data_dir), wrap=True)


def session_samples_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with the untransformed input closes, for display and scoring."""
    return SM.build_raw_samples(session_arrays(spark, data_dir))


def session_return_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1st/99th percentile of each kept session's input returns."""
    return SM.return_ranges(session_arrays(spark, data_dir))


def resampled_session_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples from sub-minute quotes resampled to minute bars first."""
    return SM.build_samples(resampled_session_arrays(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols and symbol-days per split of the samples."""
    return SM.split_summary(session_samples(spark, data_dir))


def sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std, min and max of every sample's input vector."""
    return SM.sample_features(session_samples(spark, data_dir))


def float32_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples narrowed to single precision."""
    return SM.float32_samples(session_samples(spark, data_dir))
