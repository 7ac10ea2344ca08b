"""Dense positions, batches and look-ups over the samples.

A global position needs a total order, but a window without a partition
runs in one task.  Here rows are cut into ordered blocks — a symbol, or a
range of a hash — whose sizes are counted first; each block's offset is the
running total of the blocks before it (a small table of one row per block),
and a row's position is its block's offset plus its rank inside the block.
Block windows are bounded: a symbol holds one sample per trading day, and a
hash block holds an even share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(
    df: DataFrame,
    part_cols: list[str],
    block: Column,
    order_cols: list[Column | str],
    out: str = "idx",
) -> DataFrame:
    """Add `out`, the 0-based position of each row within `part_cols` when
    rows are ordered by `block`, then by `order_cols`.

    `block` must be monotone with the wanted order: every row of a smaller
    block sorts before every row of a larger one.
    """
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(*part_cols, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part_cols, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*part_cols, "_block").orderBy(*order_cols)
    ranked = blocked.withColumn("_rank", F.row_number().over(inner) - 1)
    joined = ranked.join(offsets, [*part_cols, "_block"], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_rank")).cast("bigint")).drop("_block", "_rank", "_offset")


def sample_index(samples: DataFrame) -> DataFrame:
    """idx within each split, samples ordered by symbol (byte order) then date.

    Columns: split, idx, symbol, date.
    """
    indexed = dense_index(samples.select("split", "symbol", "date"), ["split"], F.col("symbol"), ["date"])
    return indexed.select("split", "idx", "symbol", "date")


def shuffle_key(seed: int) -> Column:
    """A seeded pseudo-random 64-bit key per sample."""
    return F.xxhash64(F.col("symbol"), F.col("date"), F.lit(int(seed)))


def batch_assignment(samples: DataFrame, batch_size: int = 50000, seed: int = 0, hash_bits: int = 12) -> DataFrame:
    """Cut samples into batches: validation (and test) in index order,
    training in a seeded random order.

    The training order sorts by a seeded hash (ties by symbol, date); its
    top `hash_bits` bits form the blocks of the dense position, so every
    block holds about 1/2**hash_bits of the training rows.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    idx = sample_index(samples)
    ordered = idx.where(F.col("split") != "train").select(
        "split", "symbol", "date", F.floor(F.col("idx") / batch_size).cast("bigint").alias("batch_id")
    )
    train = samples.where(F.col("split") == "train").select("split", "symbol", "date")
    train = train.withColumn("_h", shuffle_key(seed))
    placed = dense_index(train, ["split"], F.shiftright("_h", 64 - hash_bits), ["_h", "symbol", "date"], out="_position")
    shuffled = placed.select(
        "split", "symbol", "date", F.floor(F.col("_position") / batch_size).cast("bigint").alias("batch_id")
    )
    return ordered.unionByName(shuffled)


def normalise_symbol(symbol: Column) -> Column:
    """Look-up symbols are matched trimmed and upper-cased."""
    return F.upper(F.trim(symbol))


def require_all_found(answers: DataFrame) -> DataFrame:
    """Strict mode of a look-up: fail, naming how many, when any request
    found no sample (the lenient mode keeps those rows with NULLs)."""
    missing = answers.where(F.col("idx").isNull()).count()
    if missing:
        raise LookupError(f"{missing} look-up request(s) match no sample")
    return answers


def request_lookup(requests: DataFrame, indexed: DataFrame) -> DataFrame:
    """Answer each look-up request with a sample's idx, symbol and target.

    `indexed` holds one split's samples with idx, symbol, date, target.
    With a symbol the request matches (symbol, date); without one it takes
    the sample of that date with the smallest idx.  Unmatched requests keep
    their row with NULLs.
    """
    req = requests.select(
        "request_id", normalise_symbol(F.col("symbol")).alias("_sym"), F.col("session_date").alias("_date")
    )
    by_key = indexed.select(
        F.col("symbol").alias("_sym"), F.col("date").alias("_date"), "idx", F.col("symbol").alias("symbol_found"), "target"
    )
    first_of_day = indexed.groupBy(F.col("date").alias("_date")).agg(
        F.min_by(F.struct("idx", "symbol", "target"), F.col("idx")).alias("_first")
    ).select(
        "_date",
        F.col("_first.idx").alias("_d_idx"),
        F.col("_first.symbol").alias("_d_symbol"),
        F.col("_first.target").alias("_d_target"),
    )
    with_symbol = req.where(F.col("_sym").isNotNull()).join(by_key, ["_sym", "_date"], "left")
    without = req.where(F.col("_sym").isNull()).join(first_of_day, "_date", "left")
    a = with_symbol.select("request_id", "idx", "symbol_found", "target")
    b = without.select(
        "request_id",
        F.col("_d_idx").alias("idx"),
        F.col("_d_symbol").alias("symbol_found"),
        F.col("_d_target").alias("target"),
    )
    return a.unionByName(b)
