"""Linear quantile regression of the target on standardised features, and
scoring of sample vectors with a user-supplied forecaster.

The fit minimises the mean pinball loss of every quantile at once and knows how near the
minimum it is.  The kink of the loss is rounded off over a width.  Where the gradient of the
rounded loss vanishes, its slopes at the training rows solve the dual problem, so they bound the
lowest loss possible from below.  Newton steps reach that point in a few passes; then the width
shrinks tenfold, until the loss found exceeds the bound by no more than the tolerance.

A pass reads the training rows once.  For each of a few candidate steps every Arrow batch yields
partial sums (numpy inside the task): loss, bound, gradient and two curvature matrices.  A JVM
aggregate adds them and the driver solves systems as wide as the features.  It never holds a
row, and the weights travel inside the pass function, so the lineage does not grow.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.config import QUANTILES

TERMS = ("intercept", "mean", "std", "min", "max")


MODEL_SCHEMA = (
    "q double, features array<string>, means array<double>, stds array<double>, weights array<double>, train_loss double, "
    "gap double, n_train bigint"
)


@dataclass
class LinearQuantileModel:
    quantiles: tuple[float, ...]
    features: tuple[str, ...]
    means: np.ndarray
    stds: np.ndarray
    weights: np.ndarray  # (n_quantiles, 1 + n_features), standardised scale
    train_loss: np.ndarray  # (n_quantiles,)
    gap: np.ndarray  # (n_quantiles,), by how much train_loss may exceed the lowest possible
    n_train: int

    def table(self, spark) -> DataFrame:
        rows = []
        for qi, q in enumerate(self.quantiles):
            for ti, term in enumerate(("intercept",) + self.features):
                rows.append((float(q), term, float(self.weights[qi, ti]), float(self.train_loss[qi])))
        return spark.createDataFrame(rows, "q double, term string, weight double, train_loss double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all that scoring needs to `path`, one row per quantile; an existing model is an error."""
        rows = [
            (float(q), list(self.features), self.means.tolist(), self.stds.tolist(), w.tolist(), float(loss), float(gap), self.n_train)
            for q, w, loss, gap in zip(self.quantiles, self.weights, self.train_loss, self.gap)
        ]
        spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearQuantileModel:
        """The model that `save` wrote to `path`."""
        rows = spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("q").collect()
        first = rows[0]
        return cls(
            tuple(r["q"] for r in rows), tuple(first["features"]), np.array(first["means"]), np.array(first["stds"]),
            np.array([r["weights"] for r in rows]), np.array([r["train_loss"] for r in rows]),
            np.array([r["gap"] for r in rows]), first["n_train"],
        )

    def forecast(self) -> Column:
        """The forecasts of a row with the model's feature columns, in quantile order."""
        terms = _design(self.features, self.means, self.stds)
        return F.array(*[sum((x * float(b) for x, b in zip(terms, w)), F.lit(0.0)) for w in self.weights])

    def predict(self, feats: np.ndarray) -> np.ndarray:
        """Forecasts (rows x quantiles) for raw feature rows (rows x d)."""
        safe = np.where(self.stds > 0, self.stds, 1.0)
        z = np.where(self.stds > 0, (feats - self.means) / safe, 0.0)
        design = np.hstack([np.ones((len(feats), 1)), z])
        return design @ self.weights.T


def _design(names, means, stds) -> list[Column]:
    cols = [F.lit(1.0)]
    for c, m, s in zip(names, means, stds):
        cols.append((F.col(c) - F.lit(float(m))) / F.lit(float(s)) if s > 0 else F.lit(0.0))
    return cols


def fit_linear_quantiles(features: DataFrame, names=TERMS[1:], target: str = "target", quantiles=QUANTILES,
                         tolerance: float = 1e-4, max_iter: int | None = None) -> LinearQuantileModel:
    """Fit intercept and weights per quantile on standardised features.

    Each train_loss is at most 1 + `tolerance` times the lowest possible.  Should `max_iter`
    passes or the precision of doubles end the search before that is proven, a warning says so,
    and the model's `gap` tells what is.

    `features` should be materialised: every pass reads it once.
    Features with zero population std get weight 0.
    """
    data = features.where(F.col(target).isNotNull())
    for c in names:
        data = data.where(F.col(c).isNotNull())
    stats = data.agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("m"), F.stddev_pop(target).alias("s"),
        *[F.avg(c).alias(f"m_{c}") for c in names],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in names],
    ).first()
    n = stats["n"]
    d = len(names) + 1
    k = len(quantiles)
    if n == 0:
        nan = np.full(k, np.nan)
        return LinearQuantileModel(tuple(quantiles), tuple(names), np.zeros(d - 1), np.zeros(d - 1), np.zeros((k, d)), nan, nan, 0)
    means = np.array([stats[f"m_{c}"] for c in names], dtype=float)
    stds = np.array([stats[f"s_{c}"] or 0.0 for c in names], dtype=float)
    active = [0] + [j + 1 for j in range(d - 1) if stds[j] > 0]
    x = _design(names, means, stds)
    rows = data.select(*[x[j].alias(f"x{j}") for j in active], F.col(target).alias("y"))

    start = np.array([stats["m"]] + [0.0] * (len(active) - 1))
    searches = [_Search(float(q), start, stats["s"] or 1.0, n, tolerance) for q in quantiles]
    passes = 0
    while (open_ := [s for s in searches if not s.done]) and passes != max_iter:
        for search, sums in zip(open_, _pass(rows, open_)):
            search.step(sums)
        passes += 1
    weights = np.zeros((k, d))
    weights[:, active] = [s.best for s in searches]
    loss, gap = np.array([s.loss for s in searches]) / n, np.array([s.loss - s.bound for s in searches]) / n
    if not all(s.proven for s in searches):
        warnings.warn(f"quantile fit: the training loss may exceed the lowest possible by {gap.max():.3g}", stacklevel=2)
    return LinearQuantileModel(tuple(quantiles), tuple(names), means, stds, weights, loss, gap, n)


#: How much narrower the rounded kink gets each time.
SHRINK = 10
#: A step uses the curvature of the rounded loss with so much of the safe one mixed in.  The first
#: ends the search once the right rows lie on the kink, the last ones lead there from afar.
CAUTION = (0.0, 0.001, 0.01, 0.1, 0.5, 1.0)


class _Search:
    """The search for one quantile's weights: candidates to try next, and the best so far."""

    def __init__(self, q: float, start: np.ndarray, width: float, n: int, tolerance: float):
        self.q, self.width, self.n, self.tolerance = q, width, n, tolerance
        self.least_width = width * 1e-12
        self.best, self.loss, self.bound = start, np.inf, 0.0  # a loss is never below zero
        self.done = False
        self._restart(start)

    @property
    def proven(self) -> bool:
        return self.loss - self.bound <= self.tolerance * self.loss + self.n * self.least_width

    def _restart(self, at: np.ndarray, ahead: np.ndarray | float = 0.0) -> None:
        """Go on at another width, near `at` or `ahead` of it."""
        self.at, self.value = at, np.inf
        self.candidates = at + np.linspace(1, 0, len(CAUTION))[:, None] * ahead

    def step(self, sums: np.ndarray) -> None:
        """Move to the best candidate, given each one's row of `_candidate_sums`."""
        a = len(self.at)
        for beta, row in zip(self.candidates, sums):
            if row[0] < self.loss:
                self.loss, self.best = row[0], beta
        lowest = int(np.argmin(sums[:, 1]))
        _, value, dual = sums[lowest, :3]
        slope, inner = sums[lowest, 3 : 3 + 2 * a].reshape(2, a)
        exact, safe = sums[lowest, 3 + 2 * a :].reshape(2, a, a)
        flat = np.abs(slope).max() <= 1e-9 * self.n
        if flat:
            self.bound = max(self.bound, dual)
        if self.proven:
            self.done = True
        elif flat or value >= self.value:  # nothing left to gain at this width
            self.done = self.width <= self.least_width
            self.width /= SHRINK
            # Rows on the rounded part of the loss stay there if their residuals shrink with the width.
            ahead = np.linalg.lstsq(exact, inner, rcond=None)[0] * (1 - 1 / SHRINK)
            self._restart(self.candidates[lowest], ahead)
        else:
            self.at, self.value = self.candidates[lowest], value
            curves = [exact + caution * (safe - exact) for caution in CAUTION]
            self.candidates = self.at + np.array([np.linalg.lstsq(c, slope, rcond=None)[0] for c in curves])


def _candidate_sums(x: np.ndarray, y: np.ndarray, betas: np.ndarray, q: np.ndarray, width: np.ndarray) -> np.ndarray:
    """A row per candidate: loss, rounded loss, dual value, gradient, its part from the rounded kink, two curvatures.

    The first curvature is that of the rounded loss, the second one is nowhere below it.
    `betas` hold a candidate per row, `q` and `width` its quantile and width as columns.
    """
    rest = y - betas @ x.T
    slope = np.clip(rest / width, q - 1, q)
    dual = (slope * rest).sum(axis=1)
    inner = (slope > q - 1) & (slope < q)
    pairs = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return np.column_stack([
        np.maximum((q - 1) * rest, q * rest).sum(axis=1),
        dual - (width * slope * slope).sum(axis=1) / 2,
        dual,
        slope @ x,
        (slope * inner) @ x,
        inner / width @ pairs,
        1 / np.maximum(width, 2 * np.abs(rest)) @ pairs,
    ])


def _pass(rows: DataFrame, searches: list[_Search]) -> np.ndarray:
    """`_candidate_sums` over all rows, for the candidates of every search."""
    each = len(CAUTION)
    betas = np.concatenate([s.candidates for s in searches])
    q, width = (np.repeat([getattr(s, name) for s in searches], each)[:, None] for name in ("q", "width"))

    def partial(batches):
        for pdf in batches:
            if len(pdf):
                sums = _candidate_sums(pdf.iloc[:, :-1].to_numpy(float), pdf["y"].to_numpy(float), betas, q, width)
                yield pd.DataFrame({"v": [sums.ravel()]})

    parts = rows.mapInPandas(partial, "v array<double>")
    total = parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()
    return np.array([r["s"] for r in total]).reshape(len(searches), each, -1)


def vector_features(x: np.ndarray) -> np.ndarray:
    """Mean, population std, min and max of each row of a 2-D array."""
    return np.stack([x.mean(axis=1), x.std(axis=1), x.min(axis=1), x.max(axis=1)], axis=1)


def score_vectors(samples: DataFrame, forecaster: Callable[[np.ndarray], np.ndarray], width: int,
                  quantiles=QUANTILES, keys=("symbol", "date", "split")) -> DataFrame:
    """Apply `forecaster` to every sample vector, in Arrow batches.

    `forecaster` maps a (rows x width) float array to (rows x quantiles)
    outputs.  It runs inside the tasks through `mapInPandas`, so its
    parameters travel with the function to every executor once and the
    vectors stream through it batch by batch; rows whose vector length is
    not `width` are skipped on the JVM side.  Output: keys and `pred`, the
    outputs in quantile order.
    """
    out_schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in samples.schema.fields if f.name in keys]
        + ["pred array<double>"]
    )
    ok = samples.where(F.size("x") == width).select(*keys, F.transform("x", lambda v: v.cast("double")).alias("x"))

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            mat = np.stack(pdf["x"].to_numpy()).astype(float)
            pred = np.asarray(forecaster(mat), dtype=float).reshape(len(pdf), len(quantiles))
            out = pdf[list(keys)].copy()
            out["pred"] = pd.Series(list(pred), index=pdf.index)
            yield out

    return ok.mapInPandas(run, out_schema)
