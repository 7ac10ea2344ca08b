"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

Rows are numbered in the order of their keys; a Feistel network over the row
numbers, walked on until it lands inside the table, sends each number to its
place in the shuffled order.  Place p lies in shard `p % shards` at slot
`p // shards`, so a row's place can be computed from its number alone, shard
sizes differ by one row at most and slots have no gaps.

Null texts count as empty, null keys come first, identical rows are
interchangeable, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionspark.llm.text import read, whole_text
from sessionspark.session import materialize

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = x.astype(np.uint64) + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Where a seeded permutation of 0..size-1 sends `numbers`.

    The network works on pairs (left, right) below (a, b) with a * b just over
    `size`; a number that leaves the table goes through it again, which stays a
    permutation because the walk follows the number's own cycle.
    """
    a = np.uint64(int(np.ceil(np.sqrt(size))) or 1)
    b = np.uint64(-(-size // int(a)) or 1)
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] // b, out[walking] % b
        for i, key in enumerate(keys):
            if i % 2:
                right = (right + _mix(left, key) % b) % b
            else:
                left = (left + _mix(right, key) % a) % a
        out[walking] = left * b + right
        walking = out >= size
    return out.astype(np.int64)


def number_rows(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """`rows` with gapless numbers from 0 in the order of `order`.

    A range sort deals the rows out, each partition numbers its own, and the
    partitions' sizes (one small row each) give the offsets.  The sorted rows are
    checkpointed first, so a lost executor cannot renumber them.
    """
    ties = F.monotonically_increasing_id()  # spreads identical rows, which are interchangeable
    dealt = rows.withColumn("_tie", ties).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    placed = materialize(dealt.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", before.alias("_before"))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_before", "_at")
    )


def assign_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """`rows` with `row_number`, `shard` (int) and `slot` (long)."""
    numbered = number_rows(rows, order)
    size = numbered.count()

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), size, seed))

    return (
        numbered.withColumn("_place", place("row_number"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long"))
        .drop("_place")
    )


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, by the law of equal row counts."""
    text = whole_text()
    sizes = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(sizes, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )
