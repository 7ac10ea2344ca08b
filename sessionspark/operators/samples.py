"""Clean sessions → one training sample per session.

A sample is the quantised input part of a session (its cumulative returns
scaled by the spread between their 1st and 99th percentile) and a target,
the largest close of the target window minus the last input close.  Days
split chronologically per symbol.

Everything per sample is computed inside the session row with array
functions; the only shuffle after the session aggregate is the per-symbol
date ranking of the split, whose window partitions hold one row per trading
day of one symbol, so a heavy symbol cannot build a large partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionspark.config import SampleSpec, SessionGrid, SplitSpec
from sessionspark.functions.columns import fixed_percentile, zip_each

SPLITS = ("train", "val", "test")


def split_label(rank: F.Column, n: F.Column, split: SplitSpec) -> F.Column:
    """'train' when rank <= floor(n*train), 'val' when rank <= floor(n*val_end),
    else 'test'.  The fractions are binary doubles."""
    return (
        F.when(rank <= F.floor(n * F.lit(float(split.train))), F.lit("train"))
        .when(rank <= F.floor(n * F.lit(float(split.val_end))), F.lit("val"))
        .otherwise(F.lit("test"))
    )


def with_day_split(sessions: DataFrame, split: SplitSpec = SplitSpec()) -> DataFrame:
    """Add day_rank, n_days and split to rows keyed by (symbol, date).

    `sessions` must hold one row per (symbol, date).
    """
    by_symbol = Window.partitionBy("symbol")
    ordered = by_symbol.orderBy("date")
    ranked = sessions.withColumn("day_rank", F.row_number().over(ordered)).withColumn(
        "n_days", F.count(F.lit(1)).over(by_symbol).cast("int")
    )
    return ranked.withColumn("split", split_label(F.col("day_rank"), F.col("n_days"), split))


def day_split(arrays: DataFrame, split: SplitSpec = SplitSpec()) -> DataFrame:
    """Per symbol, clean session dates ranked ascending and labelled by split."""
    return with_day_split(arrays.select("symbol", "date"), split).select(
        "symbol", "date", F.col("day_rank").cast("int").alias("day_rank"), "n_days", "split"
    )


def input_returns(closes: F.Column, input_len: int) -> F.Column:
    """Cumulative returns of the first `input_len` closes against the first:
    (c - c0)/c0, or c - c0 when c0 = 0."""
    inp = F.slice(closes, 1, input_len)
    return zip_each(inp, F.get(closes, 0), lambda c, c0: F.when(c0 == 0, c - c0).otherwise((c - c0) / c0))


def return_range(sorted_cr: F.Column, n: int, spec: SampleSpec):
    """(p_low, p_high) of ascending returns, linear interpolation at q*(n-1)."""
    return fixed_percentile(sorted_cr, spec.low_pct, n), fixed_percentile(sorted_cr, spec.high_pct, n)


def quantise(cr: F.Column, lo: F.Column, hi: F.Column, n: int, spec: SampleSpec, wrap: bool = False) -> F.Column:
    """scale*cr/(hi-lo) truncated toward zero and clipped to ±clip, as tinyint.

    With `wrap`, the truncated value first wraps into a signed byte
    (((t + 128) mod 256) - 128) and is clipped afterwards, reproducing a
    narrowing cast before the clip.  All zeros when hi = lo.
    """
    c = float(spec.clip)

    def one(v, spread):
        scaled = F.lit(float(spec.scale)) * v / spread
        if wrap:
            t = scaled - scaled % F.lit(1.0)
            scaled = F.pmod(t + 128.0, F.lit(256.0)) - 128.0
        return F.greatest(F.lit(-c), F.least(F.lit(c), scaled)).cast("tinyint")

    zeros = F.array_repeat(F.lit(0).cast("tinyint"), n)
    return F.when(hi == lo, zeros).otherwise(zip_each(cr, hi - lo, one))


def sample_columns(
    arrays: DataFrame,
    grid: SessionGrid = SessionGrid(),
    spec: SampleSpec = SampleSpec(),
) -> DataFrame:
    """Per session row: input returns, their range and the target.

    Adds: inp (raw input closes), cr, p1, p99, last_price, target and
    input_ok (no NULL close among the inputs).
    """
    n = grid.n_units
    m = spec.input_len(n)
    t0 = spec.target_start(n)
    closes = F.col("closes")
    inp = F.slice(closes, 1, m)
    cr = input_returns(closes, m)
    out = arrays.select(
        "*",
        inp.alias("inp"),
        F.element_at(closes, m).alias("last_price"),
        (F.array_max(F.slice(closes, t0 + 1, n - t0)) - F.element_at(closes, m)).alias("target"),
        (~F.exists(inp, lambda c: c.isNull())).alias("input_ok"),
    ).withColumn("cr", F.when(F.col("input_ok"), cr))
    out = out.withColumn("_sorted", F.sort_array("cr"))
    p1, p99 = return_range(F.col("_sorted"), m, spec)
    return out.withColumn("p1", p1).withColumn("p99", p99).drop("_sorted")


def build_samples(
    arrays: DataFrame,
    grid: SessionGrid = SessionGrid(),
    spec: SampleSpec = SampleSpec(),
    split: SplitSpec = SplitSpec(),
    wrap: bool = False,
) -> DataFrame:
    """Quantised samples: symbol, date, split, x array<tinyint>, target.

    The split ranks every clean session; sessions with a NULL input close
    are dropped afterwards, so dropping never shifts another session's split.
    """
    m = spec.input_len(grid.n_units)
    cols = sample_columns(with_day_split(arrays, split), grid, spec).where("input_ok")
    x = quantise(F.col("cr"), F.col("p1"), F.col("p99"), m, spec, wrap)
    return cols.select("symbol", "date", "split", x.alias("x"), "target")


def build_raw_samples(
    arrays: DataFrame,
    grid: SessionGrid = SessionGrid(),
    spec: SampleSpec = SampleSpec(),
    split: SplitSpec = SplitSpec(),
) -> DataFrame:
    """Display samples: the untransformed input closes, last input close and target."""
    cols = sample_columns(with_day_split(arrays, split), grid, spec).where("input_ok")
    return cols.select("symbol", "date", "split", F.col("inp").alias("x"), "last_price", "target")


def return_ranges(arrays: DataFrame, grid: SessionGrid = SessionGrid(), spec: SampleSpec = SampleSpec()) -> DataFrame:
    """p1, p99 and flatness of the input returns of every kept session."""
    cols = sample_columns(arrays, grid, spec).where("input_ok")
    return cols.select("symbol", "date", "p1", "p99", (F.col("p99") == F.col("p1")).alias("flat"))


def dropped_for_null_input(arrays: DataFrame, grid: SessionGrid = SessionGrid(), spec: SampleSpec = SampleSpec()) -> DataFrame:
    """Count of clean sessions dropped because an input close is NULL (one row)."""
    m = spec.input_len(grid.n_units)
    bad = F.exists(F.slice(F.col("closes"), 1, m), lambda c: c.isNull())
    return arrays.agg(F.count_if(bad).alias("n_dropped_null_input"))


def split_summary(samples: DataFrame) -> DataFrame:
    """Symbols and symbol-days per split; all three splits, zero counts kept.

    Samples hold one row per (symbol, date), so symbol-days are a plain count
    and symbols a distinct count per split.
    """
    counts = samples.groupBy("split").agg(
        F.count_distinct("symbol").alias("n_symbols"),
        F.count(F.lit(1)).alias("n_symbol_days"),
    )
    spark = samples.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    joined = names.join(F.broadcast(counts), "split", "left")
    return joined.select(
        "split",
        F.coalesce("n_symbols", F.lit(0)).cast("bigint").alias("n_symbols"),
        F.coalesce("n_symbol_days", F.lit(0)).cast("bigint").alias("n_symbol_days"),
    )


def sample_features(samples: DataFrame, keep: tuple[str, ...] = ("split",)) -> DataFrame:
    """Mean, population std, min and max of each sample's x as doubles.

    `keep` names columns that go along between the sample's key and its features.
    """
    xd = samples.withColumn("_xd", F.transform("x", lambda v: v.cast("double")))
    n = F.size("_xd").cast("double")
    with_mean = xd.withColumn("mean", F.aggregate("_xd", F.lit(0.0), lambda a, v: a + v) / n)
    dev2 = zip_each(F.col("_xd"), F.col("mean"), lambda v, mu: (v - mu) * (v - mu))
    var = F.aggregate(dev2, F.lit(0.0), lambda a, v: a + v) / F.size("_xd").cast("double")
    return with_mean.select(
        "symbol",
        "date",
        *keep,
        "mean",
        F.sqrt(var).alias("std"),
        F.array_min("_xd").alias("min"),
        F.array_max("_xd").alias("max"),
        "target",
    )


def float32_samples(samples: DataFrame) -> DataFrame:
    """Samples narrowed to single precision for a training host."""
    return samples.select(
        "symbol",
        "date",
        "split",
        F.transform("x", lambda v: v.cast("float")).alias("x"),
        F.col("target").cast("float").alias("target"),
    )
