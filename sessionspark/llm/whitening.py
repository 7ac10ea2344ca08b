"""Whiten embeddings along principal components that are found by exact arithmetic.

Vectors are put on a grid of whole numbers, so their scatter matrix is a matrix of whole
numbers too and no rounding enters before the components are known:

1. Every task sums the products of its vectors' entries exactly; Spark adds the sums up.
2. The characteristic polynomial of the scatter matrix is taken modulo many primes, each by
   reduction to Hessenberg form.  The primes are dealt over tasks.  Chinese remaindering
   gives the whole coefficients.
3. Each component is a task.  The scatter matrix is symmetric, so its polynomial has real roots
   only, and the sign changes of its coefficients, moved to start at a point, count the roots
   above that point exactly.  Halving encloses the component's root to 30 digits.
4. Inverse iteration with 60 digits finds the vector that the matrix less its root sends to
   nothing.  Components that share a root take orthogonal vectors of that root's space.

The driver only holds matrices as wide as a vector.

Rows without a vector, and those with a null or non-finite entry or one beyond the grid's
range (2**55), take no part.  Should vectors differ in length, only those of the most common
length (of equally common ones the longest) do.  Repeated rows all count and all come back.  A
direction in which the vectors don't vary at all can't be whitened and has no component, so a
table of equal vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import read

COMPONENTS = 32
#: Steps of the grid per unit.
STEPS = 64
LARGEST = float(2**55)
#: Whole numbers are multiplied in digits of this many bits, so that sums of products stay exact in a double.
DIGIT = 15
#: Sums travel in parts of this many bits.
PART, PARTS = 40, 4
ROOT_BITS, DIGITS = 100, 60


@dataclass
class Whitening:
    """A fitted whitening: what a vector on the grid needs to be centred and projected.

    sums: the fit vectors' sum per dimension; weights: a row per component; explained: its
    share of the whole variance.
    """

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]

    def apply(self, grid: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """Of every vector: sum of (n * entry - sum)**2, null beyond a long, and its whitened form."""
        bound = len(self.sums) * (self.n * int(np.abs(grid).max(initial=0)) + max(map(abs, self.sums))) ** 2
        kind = np.int64 if bound < 2**63 else object
        gaps = grid.astype(kind) * self.n - np.array(self.sums, kind)
        deviation = [int(x) if x < 2**63 else None for x in (gaps * gaps).sum(axis=1)]
        return deviation, (gaps / self.n).astype(float) @ self.weights.T


def on_grid(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(float) * STEPS).astype(np.int64)


def exact_products(grid: np.ndarray) -> np.ndarray:
    """The matrix of sums of products between columns, in whole numbers of any size."""
    digits, rest, half = [], grid, 1 << DIGIT - 1
    while rest.any():
        low = (rest + half & 2 * half - 1) - half
        digits.append(low.astype(float))
        rest = rest - low >> DIGIT
    total = np.zeros((grid.shape[1],) * 2, object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << DIGIT * (i + j)
    return total


def scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sum per dimension, and n**2 times their covariance, all exact."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1,) * 2, object)
        for frame in frames:
            if len(frame):
                grid = on_grid(frame["v"])
                total += exact_products(np.hstack([np.ones((len(grid), 1), np.int64), grid]))
        flat = total.ravel()
        parts = {f"p{k}": (flat >> PART * k & (1 << PART) - 1 if k < PARTS - 1 else flat >> PART * k).astype(np.int64) for k in range(PARTS)}
        yield pd.DataFrame({"at": np.arange(len(flat)), **parts})

    names = [f"p{k}" for k in range(PARTS)]
    parts = vectors.mapInPandas(sums, "at int, " + ", ".join(f"{c} long" for c in names))
    flat = np.zeros((width + 1) ** 2, object)
    for row in parts.groupBy("at").agg(*[F.sum(c).alias(c) for c in names]).collect():
        flat[row["at"]] = sum(row[c] << PART * k for k, c in enumerate(names))
    products = flat.reshape(width + 1, width + 1)
    n, total = products[0, 0], products[0, 1:]
    return n, list(total), products[1:, 1:] * n - np.outer(total, total)


def primes_beyond(product: int) -> list[int]:
    """The largest primes under 2**31, as many as it takes for their product to exceed `product`."""
    found, at = [], 2**31 - 1
    while product > 0:
        odd, twos = at - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # Miller and Rabin's test; these three bases settle every number of this size.
        if all(pow(b, odd, at) == 1 or any(pow(b, odd << k, at) == at - 1 for k in range(twos)) for b in (2, 7, 61)):
            found.append(at)
            product //= at
        at -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial modulo the prime `p`, constant term first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        share = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - share[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * share % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from the smaller ones.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    chain = np.zeros(0, np.int64)  # products of the entries below the diagonal, down to this column
    for k in range(d):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        column = np.append(h[:k, k] * chain % p, h[k, k])
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (column[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[d]


def spread(spark: SparkSession, count: int) -> DataFrame:
    """Numbers from 0, dealt over the cluster's tasks."""
    return spark.range(0, count, 1, min(count, spark.sparkContext.defaultParallelism))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The whole coefficients of a positive semi-definite matrix's polynomial, the leading one first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The coefficients' sizes add up to the product of 1 + root, at most (1 + trace/d)**d.
    primes = primes_beyond(2 * (2 + trace // d) ** d)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "rest": [polynomial_modulo(matrix, primes[i]) for i in frame["id"]]})

    whole = np.prod(np.array(primes, object))
    coefficients = np.zeros(d + 1, object)
    for row in spread(spark, len(primes)).mapInPandas(reduce, "id long, rest array<long>").collect():
        p = primes[row["id"]]
        others = whole // p
        coefficients += np.array(row["rest"], object) * (others * pow(others, -1, p))
    coefficients %= whole
    return [int(c - whole if c > whole // 2 else c) for c in coefficients[::-1]]


def sign_changes(coefficients: list[int]) -> int:
    signs = [c > 0 for c in coefficients if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def roots_above(polynomial: list[int], point: int, shift: int) -> int:
    """How many roots lie above point / 2**shift, repeated ones counted each time."""
    c = [a << shift * k for k, a in enumerate(polynomial)]
    for last in range(len(c) - 1, 0, -1):
        for k in range(1, last + 1):
            c[k] += c[k - 1] * point
    return sign_changes(c)


def sign_at(polynomial: list[int], point: int, shift: int) -> int:
    """1, 0 or -1: the polynomial's sign at point / 2**shift."""
    value = 0
    for k, a in enumerate(polynomial):
        value = value * point + (a << shift * k)
    return (value > 0) - (value < 0)


def enclose_root(polynomial: list[int], rank: int) -> tuple[Fraction, int, int]:
    """The root that `rank` others exceed, to ROOT_BITS bits; how often it occurs, and how many exceed it."""
    low, width, shift = 0, 1 << (-polynomial[1]).bit_length(), 0
    over, under = 0, sign_changes(polynomial)  # roots above low + width, and above low
    while low >> ROOT_BITS < width:
        if width == 1:
            low, width, shift = 2 * low, 2, shift + 1
        width //= 2
        middle = low + width
        if under - over > 1:
            above = roots_above(polynomial, middle, shift)
        else:  # one root is left, and the sign turns there
            above = under if sign_at(polynomial, middle, shift) == (-1) ** under else over
        if above > rank:
            low, under = middle, above
        else:
            over = above
    return Fraction(2 * low + width, 2 << shift), under - over, over


def solve(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """Gauss's elimination; a pivot of nothing counts as `least`."""
    d = len(matrix)
    rows = np.hstack([matrix, right])
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        if abs(rows[k, k]) < least:
            rows[k, k] = least
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
    for k in range(d - 1, -1, -1):
        rows[k, d:] = (rows[k, d:] - rows[k, k + 1 : d] @ rows[k + 1 :, d:]) / rows[k, k]
    return rows[:, d:]


def null_vector(matrix: np.ndarray, root: Fraction, times: int, which: int) -> np.ndarray:
    """Unit eigenvector number `which` of a root that occurs `times` times."""
    with localcontext() as context:
        context.prec = DIGITS
        decimal = np.vectorize(Decimal, otypes=[object])
        less = decimal(matrix)
        size = max(np.abs(less).max(), 1)
        less[np.diag_indices(len(less))] -= Decimal(root.numerator) / Decimal(root.denominator)
        space = decimal(np.random.default_rng(0).integers(1, 1000, (len(matrix), times)).astype(object))
        for _ in range(2):
            space = solve(less, space, size.scaleb(-DIGITS))
            for k in range(times):
                for earlier in range(k):
                    space[:, k] -= space[:, earlier] * (space[:, earlier] @ space[:, k])
                space[:, k] /= (space[:, k] @ space[:, k]).sqrt()
        vector = space[:, which].astype(float)
    return vector * np.sign(vector[np.argmax(np.abs(vector))])


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them fit the grid."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))


def fit_whitening(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit the first `components` components to all usable vectors."""
    vectors = embeddings.select(F.col(column).alias("v")).where(usable(F.col("v")))
    common = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return Whitening(1, [0], np.zeros((0, 1)), [])
    spark, width = embeddings.sparkSession, common["width"]
    n, sums, matrix = scatter(vectors.where(F.size("v") == width), width)
    trace = int(np.trace(matrix))
    if not trace:
        return Whitening(n, sums, np.zeros((0, width)), [])
    polynomial = characteristic_polynomial(spark, matrix)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rank in frame["id"]:
                root, times, over = enclose_root(polynomial, rank)
                vector = null_vector(matrix, root, times, rank - over)
                spread_of = float(root / n**2) ** 0.5
                yield pd.DataFrame({"id": [rank], "weights": [vector / spread_of], "explained": [float(root / trace)]})

    count = min(components, sign_changes(polynomial))
    found = sorted(spread(spark, count).mapInPandas(find, "id long, weights array<double>, explained double").collect())
    return Whitening(n, sums, np.array([r["weights"] for r in found]), [r["explained"] for r in found])


def whiten(embeddings: DataFrame, model: Whitening, key: str, column: str = "embedding") -> DataFrame:
    """`key`, deviation and whitened (array, a number per component) of every vector that can take part."""
    width = len(model.sums)
    vectors = embeddings.select(key, F.col(column).alias("_v")).where(usable(F.col("_v")) & (F.size("_v") == width))

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                deviation, whitened = model.apply(on_grid(frame["_v"]))
                yield pd.DataFrame({key: frame[key].array, "deviation": pd.array(deviation, "Int64"), "whitened": list(whitened)})

    return vectors.mapInPandas(project, f"{key} {embeddings.schema[key].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """The largest entry by which the covariance of whitened vectors differs from the identity."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((components + 1,) * 2)
        for frame in frames:
            if len(frame):
                rows = np.hstack([np.ones((len(frame), 1)), np.stack(frame["whitened"].to_numpy())])
                total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(total.size), "x": total.ravel()})

    total = np.zeros((components + 1) ** 2)
    for row in whitened.select("whitened").mapInPandas(products, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).collect():
        total[row["at"]] = row["x"]
    total = total.reshape(components + 1, -1) / n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(components)).max(initial=0.0))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the leading 32 components, one row per component."""
    embeddings = read(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings)
    rows = whiten(embeddings, model, "vec_id")
    error = identity_error(rows, model.n, len(model.explained))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_k", "whitened")).select(
        "vec_id",
        (F.col("_k") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
