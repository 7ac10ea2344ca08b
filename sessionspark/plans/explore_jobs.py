"""Feature-exploration jobs over a folder of input tables.

The feature matrix is derived from the raw bars (sessions → samples →
summary features).  Jobs that read it more than once materialise it first in
the shared checkpoint folder, so the bars are not re-read for every pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.operators import explore as X
from sessionspark.operators import indexing as IX
from sessionspark.plans.sample_jobs import sample_features, session_samples
from sessionspark.session import materialize


def _features(spark: SparkSession, data_dir: str, split: str | None = "train") -> DataFrame:
    f = sample_features(spark, data_dir)
    return f if split is None else f.where(F.col("split") == split)


def _stored_features(spark: SparkSession, data_dir: str, split: str | None = "train") -> DataFrame:
    return materialize(_features(spark, data_dir, split))


def feature_corr(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Pearson correlation of every ordered pair of summary features."""
    return X.feature_corr(_features(spark, data_dir, split))


def feature_boxplot(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Exact quartiles, whiskers and outlier counts per feature."""
    return X.feature_boxplot(_stored_features(spark, data_dir, split))


def feature_boxplot_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics from approximate quartiles over all samples."""
    return X.feature_boxplot_approx(_stored_features(spark, data_dir, None))


def target_histogram(spark: SparkSession, data_dir: str, split: str = "train", bins: int = 20) -> DataFrame:
    """Equal-width histogram of the sample targets."""
    return X.target_histogram(_stored_features(spark, data_dir, split), bins)


def target_density(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Gaussian kernel density of the targets on a 200-point grid."""
    return X.target_density(_stored_features(spark, data_dir, split))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or NaN counts per column of the feature matrix (all splits)."""
    return X.null_profile(_features(spark, data_dir, None))


def null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NULL or NaN cell of the feature matrix as (symbol, date, column)."""
    return X.null_cells(_features(spark, data_dir, None))


def feature_target_pairs(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Long (sample, feature, value, target) rows with the sample's index."""
    features = _stored_features(spark, data_dir, split)
    index = IX.sample_index(features.select("split", "symbol", "date"))
    return X.feature_target_pairs(features, index)


def pca_scores(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """First two principal-component scores of the centred features."""
    features = _stored_features(spark, data_dir, split)
    return X.pca_scores(features, X.fit_pca(features))


def kmeans_clusters(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Three clusters of the summary features, best of ten seeded starts."""
    return X.kmeans_clusters(_stored_features(spark, data_dir, split)).assignments


def pca_cluster_map(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """PCA coordinates with the cluster label, joined on the sample key."""
    features = _stored_features(spark, data_dir, split)
    scores = X.pca_scores(features, X.fit_pca(features))
    clusters = X.kmeans_clusters(features).assignments
    return scores.join(clusters, ["symbol", "date"]).select("symbol", "date", "pc1", "pc2", "cluster")


def feature_exploration(spark: SparkSession, data_dir: str, split: str = "train",
                        out_dir: str | None = None) -> DataFrame:
    """The whole exploration report.

    Returns one long table (report, key, value) of the report's summary
    numbers: correlations, box-plot statistics, histogram counts, null
    counts, PCA explained variance and cluster sizes.  With `out_dir`, every
    full output (per-sample scores, clusters, pairs, density curve, null
    cells) is also appended there as Parquet, one folder per output and a
    run_id folder per run.
    """
    features = _stored_features(spark, data_dir, split)
    index = IX.sample_index(features.select("split", "symbol", "date"))
    full = X.exploration_report(spark, features, index)
    report, model, clusters = full.tables, full.pca, full.clusters
    if out_dir is not None:
        from sessionspark.plans.writers import new_run_id, write_report

        run_id = new_run_id()
        for name, df in report.items():
            write_report(df, os.path.join(out_dir, name), run_id)
    corr = report["feature_corr"].select(
        F.lit("feature_corr").alias("report"), F.concat_ws("/", "f1", "f2").alias("key"), F.col("r").alias("value")
    )
    box = report["feature_boxplot"].unpivot(
        ["feature"], ["q1", "median", "q3", "low", "high", "n", "n_outliers"], "stat", "value"
    ).select(F.lit("feature_boxplot").alias("report"), F.concat_ws("/", "feature", "stat").alias("key"),
             F.col("value").cast("double").alias("value"))
    hist = report["target_histogram"].select(
        F.lit("target_histogram").alias("report"), F.col("bin").cast("string").alias("key"),
        F.col("n").cast("double").alias("value"),
    )
    nulls = report["null_profile"].select(
        F.lit("null_profile").alias("report"), F.col("column").alias("key"), F.col("n_null").cast("double").alias("value")
    )
    extra = [("pca_explained_variance", f"pc{i + 1}", float(v)) for i, v in enumerate(model.explained_variance)]
    extra += [("kmeans_cluster_size", str(c), float(n)) for c, n in enumerate(clusters.sizes)]
    extra += [("kmeans_cost", "best", clusters.cost)]
    small = spark.createDataFrame(extra, "report string, key string, value double")
    return corr.unionByName(box).unionByName(hist).unionByName(nulls).unionByName(small)
