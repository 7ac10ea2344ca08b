"""Exact top-k search over blocks of vectors.

Vectors are packed into blocks and every block of queries meets every block of
candidates once, in memory: blocks are stored singly, never as pairs.  One matrix product
scores a pair.  A task keeps the k best candidates of each query so far, and only scores
that reach the k-th of them are looked at; the k best of all tasks, ties by the smaller id,
are the result.

Components are quantised to `floor(scale * x)`, so scores are whole numbers and
the result does not depend on the order of additions.  Vectors that are null, or hold a null or a
non-finite component, take no part, nor do rows without an id; a shorter vector counts
as padded with zeros.  Rows that repeat an id count as one, with the largest vector.
A table with fewer than k candidates returns them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionspark.llm.text import read
from sessionspark.session import materialize

BLOCK = 2048
#: Blocks of candidates that one task compares with its queries.
BLOCKS_A_TASK = 16
#: Below every score, and a double holds it exactly.
LOWEST = -(2**62)


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """`vec_id` and `x`, the whole-number components of every usable vector."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).groupBy("vec_id").agg(F.max(whole).alias("x"))


def _packed(vectors: DataFrame, blocks: int, width: int, prefix: str) -> DataFrame:
    """One row per block: its number, ids in order and the matrix as bytes of doubles."""
    block, ids, data = (f"{prefix}_{n}" for n in ("block", "ids", "data"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        matrix = np.zeros((len(rows), width))
        for i, x in enumerate(rows["x"]):
            matrix[i, : len(x)] = x
        return pd.DataFrame({block: rows["block"].iloc[:1], ids: [rows["vec_id"].to_numpy()], data: [matrix.tobytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("block").applyInPandas(pack, f"{block} int, {ids} array<long>, {data} binary")


def exact_products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, kept exact: where doubles would round, `q` is multiplied in parts."""
    bits = 53 - int(q.shape[1] * np.abs(c).max()).bit_length()
    if np.abs(q).max() < 2.0**bits:
        return q @ c.T
    total, place = np.zeros((len(q), len(c)), np.int64), 0
    while q.any():
        part = np.fmod(q, 2.0**bits)
        total += (part @ c.T).astype(np.int64) << place
        q, place = (q - part) / 2.0**bits, place + bits
    return total


class _Best:
    """The k best candidates of each query of a block, so far."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.row, self.vec_id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.reach = np.full(len(query_ids), LOWEST)  # the k-th best score, once there are k

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of further candidates, whose `ids` ascend."""
        at = np.minimum(np.searchsorted(ids, self.query_ids), len(ids) - 1)
        own = np.flatnonzero(ids[at] == self.query_ids)
        scores[own, at[own]] = LOWEST
        reach = self.reach
        if len(ids) > self.k and (reach == LOWEST).any():
            reach = np.maximum(reach, np.partition(scores, -self.k, axis=1)[:, -self.k].astype(np.int64))
        row, column = np.nonzero(scores >= reach[:, None])
        score = scores[row, column].astype(np.int64)
        other = score > LOWEST
        row = np.concatenate([self.row, row[other]])
        vec_id = np.concatenate([self.vec_id, ids[column[other]]])
        score = np.concatenate([self.score, score[other]])
        order = np.lexsort((vec_id, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < self.k
        self.row, self.vec_id, self.score = row[kept], vec_id[order][kept], score[order][kept]
        last = place[kept] == self.k - 1
        self.reach[self.row[last]] = self.score[last]

    def table(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.query_ids[self.row], "vec_id": self.vec_id, "score": self.score})


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k highest inner products of every query with all other rows.

    Returns query_id, rank (from 1), vec_id and score.
    """
    usable = materialize(quantised(vectors, scale))
    size, width, peak = usable.agg(F.count("*"), F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
    width = max(width or 0, 1)
    if width * int(peak or 0) ** 2 >= 2**61:
        raise ValueError("scores would not fit a long: use a smaller scale")
    queries = usable.filter(is_query)
    c_blocks, q_blocks = -(-size // BLOCK) or 1, -(-queries.count() // BLOCK) or 1
    # Few blocks spread over single tasks; of many, each task takes several, so that fewer scores leave it.
    c_tasks = min(c_blocks, max(BLOCKS_A_TASK, -(-c_blocks // BLOCKS_A_TASK)))
    q = materialize(_packed(queries, q_blocks, width, "q").repartition(q_blocks))
    c = materialize(_packed(usable, c_blocks, width, "c").repartition(c_tasks))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, _Best] = {}
        for frame in frames:
            for row in frame.itertuples():
                found = best.setdefault(row.q_block, _Best(np.asarray(row.q_ids), k))
                scores = exact_products(*(np.frombuffer(data).reshape(-1, width) for data in (row.q_data, row.c_data)))
                found.add(scores, np.asarray(row.c_ids))
        for found in best.values():
            yield found.table()

    # This join hands each task a few blocks of either side and needs neither side whole.
    pairs = c.crossJoin(q.hint("shuffle_replicate_nl"))
    hits = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
