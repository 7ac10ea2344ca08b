"""Linear quantile fit against a brute-force linear programme, and vector
scoring through the Python path against the same model in numpy."""

import itertools
import os

import numpy as np
import pytest

from sessionspark.operators import linear_quantile as LQ
from sessionspark.plans import forecast_jobs as FJ


def _pinball(y, pred, q):
    e = y - pred
    return np.maximum((q - 1) * e, q * e).mean()


def _exact_min(z, y, q):
    """Exact minimum over vertices: some p residuals are zero at an optimum."""
    n, p = z.shape
    best = np.inf
    for rows in itertools.combinations(range(n), p):
        a = z[list(rows)]
        if abs(np.linalg.det(a)) < 1e-12:
            continue
        beta = np.linalg.solve(a, y[list(rows)])
        best = min(best, _pinball(y, z @ beta, q))
    return best


def test_fit_reaches_exact_minimum(spark):
    rng = np.random.default_rng(7)
    n = 18
    feats = rng.normal(size=(n, 2))
    y = 1.5 * feats[:, 0] - 0.5 * feats[:, 1] + rng.standard_t(3, size=n)
    rows = [(float(a), float(b), 4.0, float(t)) for (a, b), t in zip(feats, y)]
    # A constant column checks the zero-std rule.
    df = spark.createDataFrame(rows, "mean double, std double, min double, target double")
    model = LQ.fit_linear_quantiles(df, names=("mean", "std", "min"), quantiles=(0.1, 0.5, 0.9), max_iter=80)
    z = np.hstack([np.ones((n, 1)), (feats - feats.mean(axis=0)) / feats.std(axis=0)])
    for qi, q in enumerate((0.1, 0.5, 0.9)):
        exact = _exact_min(z, y, q)
        assert model.train_loss[qi] <= exact * (1 + 1e-3) + 1e-12
        assert model.weights[qi, 3] == 0.0
        got = _pinball(y, model.predict(np.column_stack([feats, np.full(n, 4.0)]))[:, qi], q)
        assert abs(got - model.train_loss[qi]) < 1e-9


def test_linear_fit_job_shape(spark, data_root):
    df = FJ.linear_quantile_fit(spark, os.path.join(data_root, "sf0.001"))
    rows = df.collect()
    assert len(rows) == 45
    assert {r["term"] for r in rows} == set(LQ.TERMS)


def test_vector_scoring_equals_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {(r["symbol"], r["date"]): r["pred"] for r in FJ.vector_scoring(spark, d).collect()}
    samples = FJ._samples(spark, d, "x")
    from sessionspark.operators import samples as SM
    from pyspark.sql import functions as F

    features = SM.sample_features(samples).where(F.col("split") == "train")
    model = LQ.fit_linear_quantiles(features)
    rows = samples.collect()
    assert len(got) == len(rows)
    for r in rows:
        want = model.predict(LQ.vector_features(np.array([r["x"]], dtype=float)))[0]
        assert np.allclose(got[(r["symbol"], r["date"])], want, atol=1e-9)


def test_saved_model_ranks_every_sample(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    from pyspark.sql import functions as F
    from sessionspark.plans.sample_jobs import sample_features, session_samples_raw

    features = sample_features(spark, d).checkpoint()
    model = LQ.fit_linear_quantiles(features.where(F.col("split") == "train"))
    model.save(spark, str(tmp_path / "model"))
    last = {(r["symbol"], r["date"]): r["last_price"] for r in session_samples_raw(spark, d).collect()}
    want = []
    for r in features.where(F.col("split") == "val").collect():
        price = last[r["symbol"], r["date"]]
        forecast = model.predict(np.array([[r["mean"], r["std"], r["min"], r["max"]]]))[0] + price
        want.append((-(forecast.min() - price) / max(0.1, price), r["date"], r["symbol"], forecast))
    want.sort(key=lambda w: w[:3])
    got = FJ.trained_forecast_ranking(spark, d, model_path=str(tmp_path / "model")).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["date"], r["symbol"]) for r in got] == [w[1:3] for w in want]
    assert np.allclose([r["forecast"] for r in got], [w[3] for w in want])
    assert np.allclose([r["performance"] for r in got], [-w[0] for w in want])
