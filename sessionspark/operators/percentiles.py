"""Exact percentiles of a whole column without gathering it in one task.

Spark's `percentile` aggregate keeps every distinct value of a group in one
buffer, which is right for bounded groups (a symbol's sessions) but not for
a whole table.  `exact_percentiles` instead narrows down the order
statistics it needs: a pass counts rows per bucket of the ranges that hold
wanted ranks, with each bucket's lowest and highest value, and the buckets
that these ranks fall into are the next pass's ranges.  All ranges share one
job and `bins` buckets, which is all that the driver ever sees.

The ends of a range fall into different buckets, so every pass splits it, and
a range of one value is resolved; a few passes narrow any range of doubles.
Positions and interpolation follow NumPy's linear method, so results agree
with it bit for bit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionspark.functions.columns import lerp_value


def select_ranks(values: DataFrame, col: str, ranks: list[int], lo: float, hi: float, bins: int = 4096) -> dict[int, float]:
    """Values at the given 0-based ranks of the ascending non-null column, whose ends are `lo` and `hi`."""
    found: dict[int, float] = {}
    v = F.col(col)
    ranges = [(lo, hi, 0, sorted(set(ranks)))]  # ends, rows before it, ranks inside
    while ranges:
        found |= {rank: a for a, b, _, wanted in ranges if a == b for rank in wanted}
        ranges = [r for r in ranges if r[0] < r[1]]
        if not ranges:
            break
        parts = max(2, bins // len(ranges))
        cell = F.lit(None).cast("int")
        for i, (a, b, _, _) in enumerate(ranges):
            part = F.floor((v - F.lit(a)) / F.lit(b - a) * parts).cast("int")
            cell = F.when(v.between(a, b), F.lit(i * parts) + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1)))).otherwise(cell)
        counts = (
            values.select(cell.alias("cell"), v.alias("v")).where("cell is not null")
            .groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("cell").collect()
        )
        narrower = []
        for i, (_, _, before, wanted) in enumerate(ranges):
            for row in counts:
                if row["cell"] // parts == i:
                    inside = [rank for rank in wanted if before <= rank < before + row["n"]]
                    if inside:
                        narrower.append((row["lo"], row["hi"], before, inside))
                    before += row["n"]
        ranges = narrower
    return found


def exact_percentiles(df: DataFrame, col: str, qs, bins: int = 4096, with_count: bool = False):
    """Percentiles `qs` (fractions) of the non-null values of `col`, NumPy's
    linear interpolation at position q*(n-1).  None for an empty column.
    With `with_count`, returns (percentiles, number of values)."""
    values = df.select(F.col(col).cast("double").alias(col)).where(F.col(col).isNotNull() & ~F.isnan(col))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    n = stats["n"]
    if n == 0:
        empty = [None for _ in qs]
        return (empty, 0) if with_count else empty
    plan = []
    ranks = set()
    for q in qs:
        pos = float(q) * (n - 1)
        k = int(math.floor(pos))
        k1 = min(k + 1, n - 1)
        plan.append((k, k1, pos - k))
        ranks.update((k, k1))
    at = select_ranks(values, col, sorted(ranks), stats["lo"], stats["hi"], bins)
    out = [lerp_value(at[k], at[k1], g) for k, k1, g in plan]
    return (out, n) if with_count else out
