"""Exploration jobs: SQL statements where one exists, otherwise brute-force
checks on the collected feature matrix of a small scale."""

import os

import numpy as np
import pytest

from sessionspark.operators import explore as X
from sessionspark.plans import explore_jobs as EJ
from sessionspark.plans import explore_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("feature_corr", EJ.feature_corr, Q.FEATURE_CORR_SQL),
    ("feature_boxplot", EJ.feature_boxplot, Q.FEATURE_BOXPLOT_SQL),
    ("target_histogram", EJ.target_histogram, Q.TARGET_HISTOGRAM_SQL),
    ("target_density", EJ.target_density, Q.TARGET_DENSITY_SQL),
    ("null_profile", EJ.null_profile, Q.NULL_PROFILE_SQL),
    ("null_cells", EJ.null_cells, Q.NULL_CELLS_SQL),
    ("feature_target_pairs", EJ.feature_target_pairs, Q.FEATURE_TARGET_PAIRS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), duck(d), sql)


@pytest.fixture(scope="module")
def train_features(spark, sf001):
    f = EJ._stored_features(spark, sf001, "train")
    rows = f.select("symbol", "date", *X.FEATURES).collect()
    return f, rows


def test_pca_matches_numpy(train_features):
    f, rows = train_features
    m = np.array([[r[c] for c in X.FEATURES] for r in rows])
    centred = m - m.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:2]].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    want = {(r["symbol"], r["date"]): centred[i] @ comps.T for i, r in enumerate(rows)}
    got = X.pca_scores(f, X.fit_pca(f)).collect()
    assert len(got) == len(rows)
    for g in got:
        w = want[(g["symbol"], g["date"])]
        assert abs(g["pc1"] - w[0]) < 1e-6 and abs(g["pc2"] - w[1]) < 1e-6
    assert abs(np.mean([g["pc1"] for g in got])) < 1e-9
    assert abs(np.mean([g["pc2"] for g in got])) < 1e-9


def test_kmeans_assignments_are_nearest_means(train_features):
    f, rows = train_features
    res = X.kmeans_clusters(f)
    lab = {(r["symbol"], r["date"]): r["cluster"] for r in res.assignments.collect()}
    m = np.array([[r[c] for c in X.FEATURES] for r in rows])
    labels = np.array([lab[(r["symbol"], r["date"])] for r in rows])
    means = np.array([m[labels == c].mean(axis=0) for c in range(3)])
    d = ((m[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(m)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    cost = own.sum()
    assert cost <= min(res.costs) * (1 + 1e-6)
    sizes = np.bincount(labels, minlength=3)
    assert list(sizes) == sorted(sizes, reverse=True)


def test_boxplot_approx_ranks_within_one_percent(spark, sf001):
    f = EJ._stored_features(spark, sf001, None)
    got = {r["feature"]: r for r in X.feature_boxplot_approx(f).collect()}
    for name in X.FEATURES:
        v = np.sort(np.array([r[0] for r in f.select(name).collect()], dtype=float))
        n = len(v)
        assert got[name]["n"] == n
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            x = got[name][col]
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert hi > lo, "quartile must be a value of the feature"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "target double")
    got = X.target_histogram(df, bins=4).orderBy("bin").collect()
    assert [(r["bin"], r["n"]) for r in got] == [(0, 2), (1, 0), (2, 0), (3, 0)]


def test_density_needs_two_values(spark):
    df = spark.createDataFrame([(2.0,)], "target double")
    assert X.target_density(df).count() == 0


def test_exploration_report_writes_every_output(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    summary = EJ.feature_exploration(spark, sf001, out_dir=out).collect()
    reports = {r["report"] for r in summary}
    assert {"feature_corr", "feature_boxplot", "target_histogram", "null_profile",
            "pca_explained_variance", "kmeans_cluster_size", "kmeans_cost"} <= reports
    assert sum(1 for r in summary if r["report"] == "feature_corr") == 16
    sizes = [r["value"] for r in summary if r["report"] == "kmeans_cluster_size"]
    n_train = EJ._features(spark, sf001, "train").count()
    assert sum(sizes) == n_train and sizes == sorted(sizes, reverse=True)
    for name in ("pca_scores", "kmeans_clusters", "pca_cluster_map", "target_density", "feature_target_pairs"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0
    assert spark.read.parquet(os.path.join(out, "pca_cluster_map")).count() == n_train


@pytest.mark.parametrize("bins", [2, 16, 4096])
def test_percentiles_of_a_whole_column_equal_numpy(spark, bins):
    from sessionspark.operators.percentiles import exact_percentiles

    dice = np.random.default_rng(2)
    values = np.concatenate([dice.normal(size=400), dice.integers(0, 4, 300), [1e9, -1e9, 5e-324, 0.0]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
    qs = (0.0, 0.1, 0.5, 0.77, 1.0)
    assert exact_percentiles(df, "v", qs, bins=bins, with_count=True) == (list(np.quantile(values, qs)), len(values))
