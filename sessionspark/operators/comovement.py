"""Which symbols move together: correlations of minute returns between all pairs of symbols.

Symbols are dealt into blocks, and every session goes to each pair of blocks that its own block is
part of.  There, a day's returns of two blocks are two matrices, and matrix products add up what
every pair of their symbols needs.  A task sums over its days before it gives pairs back, so the
minutes of two symbols never meet as rows, and memory is bounded by the size of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols per block, about.
BLOCK_SYMBOLS = 256
SUMS = ("n_days", "n", "sa", "sb", "saa", "sbb", "sab")


def minute_returns(closes: pd.Series) -> np.ndarray:
    """Return of every minute but the first, NaN where a close is missing or the one before is 0."""
    prices = np.stack([np.asarray(c, float) for c in closes])
    before = np.where(prices[:, :-1] == 0, np.nan, prices[:, :-1])
    return (prices[:, 1:] - before) / before


def whole_days(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each pair of blocks and date, which follow each other but may span two frames."""
    rest = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if rest is None else pd.concat([rest, frame])
        groups = [rows for _, rows in frame.groupby(["low", "high", "date"], sort=False)]
        rest = groups.pop()
        yield from groups
    if rest is not None:
        yield rest


def _pair_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums per pair of symbols over all days of a task, one pair of blocks after the other."""
    at, places, total = None, ({}, {}), None
    for rows in whole_days(frames):
        blocks = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        if blocks != at:
            yield from _pairs(places, total)
            at, places, total = blocks, ({}, {}), np.zeros((len(SUMS), 0, 0))
        sides = [rows[rows["block"] == block] for block in blocks]
        spots = [np.array([place.setdefault(s, len(place)) for s in side["symbol"]], int) for place, side in zip(places, sides)]
        grown = [max(0, len(place) - size) for place, size in zip(places, total.shape[1:])]
        total = np.pad(total, [(0, 0), (0, grown[0]), (0, grown[1])])
        if len(sides[0]) and len(sides[1]):
            a, b = (minute_returns(side["closes"]) for side in sides)
            known_a, known_b = (~np.isnan(x) * 1.0 for x in (a, b))
            a, b = np.nan_to_num(a, posinf=0, neginf=0), np.nan_to_num(b, posinf=0, neginf=0)
            n = known_a @ known_b.T
            sums = [(n > 0) * 1.0, n, a @ known_b.T, known_a @ b.T, a * a @ known_b.T, known_a @ (b * b).T, a @ b.T]
            total[:, spots[0][:, None], spots[1]] += np.array(sums)
    yield from _pairs(places, total)


def _pairs(places: tuple[dict, dict], total: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """The sums as rows, with the two symbols in order."""
    if total is None:
        return
    i, j = np.nonzero(total[1])
    a, b = (np.array(list(place), object)[k] for place, k in zip(places, (i, j)))
    out = pd.DataFrame({"symbol_a": a, "symbol_b": b, **dict(zip(SUMS, total[:, i, j]))})
    swapped = out["symbol_a"] > out["symbol_b"]
    turned = out[swapped].rename(columns={"symbol_a": "symbol_b", "symbol_b": "symbol_a", "sa": "sb", "sb": "sa", "saa": "sbb", "sbb": "saa"})
    # Within one block each pair of symbols comes up in either order.
    yield pd.concat([out[out["symbol_a"] < out["symbol_b"]], turned])[["symbol_a", "symbol_b", *SUMS]].drop_duplicates(["symbol_a", "symbol_b"])


def comovement(sessions: DataFrame, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Per pair of symbols: days and minutes in which both have a return, and the correlation r of these.

    `sessions` hold symbol, date and closes, one row per symbol and date.  r is NULL when the
    returns of either symbol don't vary.
    """
    blocks = sessions.select("symbol").distinct().count() // block_symbols + 1
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    placed = sessions.select("symbol", "date", "closes", block.alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = placed.select("*", other.alias("other")).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    keys = ["low", "high", "date"]
    schema = "symbol_a string, symbol_b string, " + ", ".join(f"{s} double" for s in SUMS)
    parts = paired.drop("other").repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_pair_sums, schema)
    t = parts.groupBy("symbol_a", "symbol_b").agg(*[F.sum(s).alias(s) for s in SUMS])
    spread = lambda squares, total: F.col("n") * F.col(squares) - F.col(total) * F.col(total)
    varies = lambda squares, total: spread(squares, total) > F.col("n") * F.col(squares) * 1e-12
    r = (F.col("n") * F.col("sab") - F.col("sa") * F.col("sb")) / F.sqrt(spread("saa", "sa")) / F.sqrt(spread("sbb", "sb"))
    return t.select(
        "symbol_a", "symbol_b", F.col("n_days").cast("bigint").alias("n_days"), F.col("n").cast("bigint").alias("n"),
        F.when((F.col("n") > 1) & varies("saa", "sa") & varies("sbb", "sb"), r).alias("r"),
    )
