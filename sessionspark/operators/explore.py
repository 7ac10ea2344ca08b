"""Exploration of the sample feature matrix: correlation, box plots, target
histogram and density, null profile, feature-target pairs, PCA and k-means.

The matrix has one row per sample (a symbol-day), so it grows with the data.
Every statistic here is a distributed aggregate that returns a handful of
numbers; the driver only ever holds those numbers (a 4x4 covariance matrix,
quartiles, bin counts, three cluster centres), never the rows.  Exact
quartiles use the distributed rank selection of `percentiles`, not Spark's
`percentile`, which would gather a whole feature into one buffer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.operators.percentiles import exact_percentiles

FEATURES = ("mean", "std", "min", "max")
#: Terms of the kernel's series around a cell's centre.
TERMS = 12


def _long(features: DataFrame, names=FEATURES, keys=()) -> DataFrame:
    """Unpivot the feature columns to (keys..., feature, value)."""
    return features.unpivot(list(keys), list(names), "feature", "value")


def feature_corr(features: DataFrame, names=FEATURES) -> DataFrame:
    """Pearson r of every ordered feature pair, from one aggregate.

    Each unordered pair is computed once and emitted both ways, so the
    matrix is symmetric; the diagonal is 1 unless the feature has no
    variance or fewer than two rows (then NULL, as off the diagonal).
    """
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    aggs = [F.corr(a, b).alias(f"{a}\u0001{b}") for a, b in pairs]
    row = features.agg(*aggs)
    cells = []
    for a, b in pairs:
        r = F.col(f"`{a}\u0001{b}`")
        r = F.when(~F.isnan(r), r)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        cells.append(F.struct(F.lit(a).alias("f1"), F.lit(b).alias("f2"), r.alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("f1"), F.lit(a).alias("f2"), r.alias("r")))
    return row.select(F.inline(F.array(*cells)))


@dataclass(frozen=True)
class Quartiles:
    feature: str
    n: int
    q1: float | None
    median: float | None
    q3: float | None


def _fence_stats(features: DataFrame, quartiles: list[Quartiles]) -> DataFrame:
    """Whiskers and outlier counts given each feature's quartiles.

    The quartiles enter as literals of one CASE per feature, so the long
    table is read once with no join.
    """
    long = _long(features.select(*[q.feature for q in quartiles]), [q.feature for q in quartiles])
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    lo_fence = F.lit(None).cast("double")
    hi_fence = F.lit(None).cast("double")
    for q in quartiles:
        if q.q1 is None:
            continue
        iqr = q.q3 - q.q1
        lo_fence = F.when(F.col("feature") == q.feature, F.lit(q.q1 - 1.5 * iqr)).otherwise(lo_fence)
        hi_fence = F.when(F.col("feature") == q.feature, F.lit(q.q3 + 1.5 * iqr)).otherwise(hi_fence)
    v = F.col("value")
    stats = long.withColumn("_lo", lo_fence).withColumn("_hi", hi_fence).groupBy("feature").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    )
    spark = features.sparkSession
    qrows = spark.createDataFrame(
        [(q.feature, q.n, q.q1, q.median, q.q3) for q in quartiles],
        "feature string, n bigint, q1 double, median double, q3 double",
    )
    out = qrows.join(stats, "feature", "left")
    return out.select(
        "feature", "n", "q1", "median", "q3", "low", "high",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def feature_boxplot(features: DataFrame, names=FEATURES) -> DataFrame:
    """Exact box-plot statistics per feature (linear-interpolation quartiles)."""
    quartiles = []
    for name in names:
        vals = features.select(F.col(name).cast("double").alias("v"))
        (q1, med, q3), n = exact_percentiles(vals, "v", (0.25, 0.5, 0.75), with_count=True)
        quartiles.append(Quartiles(name, n, q1, med, q3))
    return _fence_stats(features, quartiles)


def feature_boxplot_approx(features: DataFrame, names=FEATURES, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics from approximate quartiles (one pass per table).

    `percentile_approx` returns values of the column whose rank is within
    n/accuracy of the exact rank; accuracy 10000 keeps that far inside one
    percent of n.  Counts are exact.
    """
    aggs = []
    for name in names:
        v = F.when(~F.isnan(name), F.col(name).cast("double"))
        aggs.append(F.count(v).alias(f"n_{name}"))
        aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"p_{name}"))
    row = features.agg(*aggs).first()
    quartiles = []
    for name in names:
        p = row[f"p_{name}"]
        q1, med, q3 = (p[0], p[1], p[2]) if p else (None, None, None)
        quartiles.append(Quartiles(name, int(row[f"n_{name}"]), q1, med, q3))
    return _fence_stats(features, quartiles)


def target_histogram(targets: DataFrame, bins: int = 20, col: str = "target") -> DataFrame:
    """Equal-width histogram over [min, max], empty bins included.

    The maximum lands in the last bin; when min = max every value is in bin
    0.  Counts are a partial-then-final aggregate on the bin number.
    """
    vals = targets.select(F.col(col).alias("t")).where(F.col("t").isNotNull() & ~F.isnan("t"))
    stats = vals.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    spark = targets.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("t") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    scaffold = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    joined = scaffold.join(F.broadcast(counts), "bin", "left")
    return joined.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def target_density(targets: DataFrame, points: int = 200, col: str = "target") -> DataFrame:
    """Gaussian kernel density of the targets on `points` grid points.

    Bandwidth h = s * n^(-1/5) with the sample standard deviation s; the
    grid spans min - 3h to max + 3h.

    Targets in a cell half a bandwidth wide are summed up by the powers of
    their distances from its centre.  The kernel's Hermite series turns these
    TERMS sums into the cell's share at any grid point, with an error below
    1e-11 of a kernel's peak.  So a target costs a few products and meets no grid point.
    """
    vals = targets.select(F.col(col).alias("t")).where(F.col("t").isNotNull() & ~F.isnan("t"))
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("t").alias("s"), F.min("t").alias("lo"), F.max("t").alias("hi")
    ).first()
    spark = targets.sparkSession
    empty = spark.createDataFrame([], "i int, g double, density double")
    n = stats["n"]
    if n < 2 or stats["s"] is None:
        return empty
    h = float(stats["s"]) * n ** (-1.0 / 5.0)
    if not h > 0:
        return empty
    start, stop = float(stats["lo"]) - 3 * h, float(stats["hi"]) + 3 * h
    step = (stop - start) / (points - 1)
    grid = np.array([start + i * step for i in range(points - 1)] + [stop])
    at = (F.col("t") - F.lit(start)) / F.lit(h)
    placed = vals.select(F.floor(at * 2).alias("cell"), (at - (F.floor(at * 2) + 0.5) / 2).alias("v"))
    powers = [F.sum(F.pow("v", F.lit(k)) / math.factorial(k)).alias(f"m{k}") for k in range(TERMS)]
    cells = placed.groupBy("cell").agg(*powers)

    def shares(frames):
        for frame in frames:
            u = (grid[:, None] - start) / h - (frame["cell"].to_numpy() + 0.5) / 2
            sums = frame[[f"m{k}" for k in range(TERMS)]].to_numpy().T
            series = np.polynomial.hermite_e.hermeval(u, sums[:, None, :], tensor=False)
            yield pd.DataFrame({"i": np.arange(points), "s": (series * np.exp(-u * u / 2)).sum(axis=1)})

    sums = cells.mapInPandas(shares, "i int, s double").groupBy("i").agg(F.sum("s").alias("s"))
    norm = n * h * math.sqrt(2 * math.pi)
    return sums.select("i", F.get(F.array(*map(F.lit, grid.tolist())), F.col("i")).alias("g"), (F.greatest("s", F.lit(0.0)) / norm).alias("density"))


PROFILE_COLUMNS = ("mean", "std", "min", "max", "target")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def null_profile(features: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Rows and NULL-or-NaN cells per column (one aggregate, then unpivoted)."""
    row = features.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(_missing(c)).alias(c) for c in columns])
    long = row.unpivot(["n_rows"], list(columns), "column", "n_null")
    return long.select("column", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"))


def null_cells(features: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Every NULL-or-NaN cell as (symbol, date, column)."""
    flags = F.array(*[F.when(_missing(c), F.lit(c)) for c in columns])
    return features.select("symbol", "date", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column"))


def feature_target_pairs(features: DataFrame, index: DataFrame, names=FEATURES) -> DataFrame:
    """One row per (sample, feature) with the sample's idx and target.

    `index` holds symbol, date, idx of the same split.
    """
    keyed = features.join(index.select("symbol", "date", "idx"), ["symbol", "date"])
    long = _long(keyed.select("idx", "symbol", "date", "target", *names), names, ("idx", "symbol", "date", "target"))
    return long.select("idx", "symbol", "date", "feature", F.col("value").cast("double").alias("value"), "target")


@dataclass(frozen=True)
class PcaModel:
    means: np.ndarray
    components: np.ndarray  # shape (k, d), rows are unit eigenvectors
    explained_variance: np.ndarray


def fit_pca(features: DataFrame, names=FEATURES, k: int = 2) -> PcaModel:
    """Principal axes of the centred features from one covariance aggregate.

    The d x d covariance matrix is the only thing gathered; its eigenvectors
    are signed so that each one's entry of largest magnitude is positive.
    """
    d = len(names)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(names)]
    aggs += [F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j >= i]
    row = features.agg(*aggs).first()
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None or math.isnan(v) else v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T.copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1.0
    return PcaModel(means, comps, vals[order])


def pca_scores(features: DataFrame, model: PcaModel, names=FEATURES) -> DataFrame:
    """pc1..pck of every row: the centred features dotted with each axis."""
    cols = []
    for i, comp in enumerate(model.components):
        expr = F.lit(0.0)
        for c, m, w in zip(names, model.means, comp):
            expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
        cols.append(expr.alias(f"pc{i + 1}"))
    return features.select("symbol", "date", *cols)


@dataclass
class KMeansResult:
    assignments: DataFrame  # symbol, date, cluster
    centres: list[list[float]]  # in relabelled cluster order
    sizes: list[int]
    cost: float
    costs: list[float]  # training cost of every start


def kmeans_clusters(features: DataFrame, names=FEATURES, k: int = 3, seeds=range(42, 52),
                    max_iter: int = 300) -> KMeansResult:
    """k-means on the unscaled features, best of several seeded starts.

    Each start is Spark ML's distributed k-means (k-means|| initialisation,
    Lloyd iterations to a fixed point).  The start with the lowest training
    cost wins; clusters are then relabelled by size (largest is 0), ties by
    the smaller first coordinate of the centre.  A start that has not settled
    after `max_iter` steps runs again with twice as many; a null feature is
    an error.
    """
    vec = VectorAssembler(inputCols=list(names), outputCol="_features", handleInvalid="error")
    data = vec.transform(features.select("symbol", "date", *names)).select("symbol", "date", "_features").persist()
    try:
        best = None
        costs = []
        for seed in seeds:
            km = KMeans(k=k, seed=int(seed), maxIter=max_iter, tol=0.0, featuresCol="_features", predictionCol="_c")
            model = km.fit(data)
            while model.summary.numIter >= km.getMaxIter():  # not settled yet: allow twice the steps
                model = km.setMaxIter(2 * km.getMaxIter()).fit(data)
            cost = float(model.summary.trainingCost)
            costs.append(cost)
            if best is None or cost < best[0]:
                best = (cost, model)
        cost, model = best
        pred = model.transform(data).select("symbol", "date", "_c")
        sizes = {r["_c"]: r["n"] for r in pred.groupBy("_c").agg(F.count(F.lit(1)).alias("n")).collect()}
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        order = sorted(range(len(centres)), key=lambda c: (-sizes.get(c, 0), centres[c][0]))
        relabel = {old: new for new, old in enumerate(order)}
        mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
        out = pred.select("symbol", "date", mapping[F.col("_c")].cast("int").alias("cluster"))
        return KMeansResult(out, [centres[o] for o in order], [sizes.get(o, 0) for o in order], cost, costs)
    finally:
        data.unpersist()


@dataclass
class ExplorationReport:
    tables: dict[str, DataFrame]
    pca: PcaModel
    clusters: KMeansResult


def exploration_report(spark: SparkSession, features: DataFrame, index: DataFrame) -> ExplorationReport:
    """Every exploration output over one feature matrix, by name, with the
    fitted PCA axes and k-means result they came from."""
    model = fit_pca(features)
    scores = pca_scores(features, model)
    clusters = kmeans_clusters(features)
    tables = {
        "feature_corr": feature_corr(features),
        "feature_boxplot": feature_boxplot(features),
        "target_histogram": target_histogram(features),
        "target_density": target_density(features),
        "null_profile": null_profile(features),
        "null_cells": null_cells(features),
        "feature_target_pairs": feature_target_pairs(features, index),
        "pca_scores": scores,
        "kmeans_clusters": clusters.assignments,
        "pca_cluster_map": scores.join(clusters.assignments, ["symbol", "date"]),
    }
    return ExplorationReport(tables, model, clusters)
