"""Mix sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order.  A document's virtual finish
time is the words its source has handed out by its end, divided by the source's
weight; serving all documents by finish time gives every source its share at any
moment.  The mix is the start of that global order up to the word budget.  A
source that runs dry starts over, up to `epochs` times.

The cut in the order is found from one row per source: the virtual time T at which
`sum(min(epochs * size, weight * T))` meets the budget.  The document that T falls
into is taken in part, so each source hands out its target to the word.

Null sources form a source of their own, null and empty texts have no words and are
never taken, repeated rows count each, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionspark.llm.text import read, whole_text, word_count
from sessionspark.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """One row per source: its size, weight, target words and the common cut time.

    `sizes` has `_source` and `_words`; weights repeat over the sources in the
    order of their names.  For any set of sources taken as dry, the time at which
    the rest fill the budget is at most the true cut, so the cut is the largest
    of these times.
    """
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every.orderBy("_source")) - 1) % len(weights) + 1)
    known = sizes.groupBy("_source").agg(F.sum("_words").alias("source_size")).withColumn("weight", weight)
    known = known.withColumn("_limit", F.col("source_size") * epochs).withColumn("_budget", F.sum("source_size").over(every) * share)
    by_end = every.orderBy(F.col("_limit") / F.col("weight"), "_source")
    dry = F.coalesce(F.sum("_limit").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    known = known.withColumn("_time", (F.col("_budget") - dry) / left).withColumn("cut_time", F.max("_time").over(every))
    return known.select("_source", "source_size", "weight", "cut_time", F.least(F.col("_limit"), F.col("weight") * F.col("cut_time")).cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    words: Column,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """The queue of `docs` (doc_id, source) in the order of first finish times.

    Adds `size`, `source_size`, `target`, `finish_time` and `copies`, the words
    taken in each epoch.  `share` is the budget as a part of all words.

    Running sums need no source in one task: a source's queue is cut into about
    sqrt(rows) stretches of the shuffled order, summed first by stretch and then
    inside each.
    """
    source = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"))
    rows = materialize(docs.select("doc_id", "source", source.alias("_source"), order.alias("_order"), words.alias("_words")))
    stretches = max(1, round(rows.count() ** 0.5))
    rows = rows.withColumn("_stretch", F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * stretches))
    queue = Window.partitionBy("_source", "_stretch").orderBy("_order", "doc_id", "_words")
    inside = F.sum("_words").over(queue.rowsBetween(Window.unboundedPreceding, 0))
    sums = rows.groupBy("_source", "_stretch").agg(F.sum("_words").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_source", "_stretch", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    sums = sums.join(source_targets(rows, weights, share, epochs), "_source")
    start = F.col("_before") + F.col("_inside") - F.col("_words")
    reach = F.col("weight") * F.col("cut_time")
    taken = [F.floor(F.least(F.greatest(reach - e * F.col("source_size") - start, F.lit(0.0)), F.col("_words"))) for e in range(epochs)]
    return (
        rows.withColumn("_inside", inside)
        .join(sums, ["_source", "_stretch"])
        .select(
            "doc_id",
            "source",
            F.col("_words").alias("size"),
            "source_size",
            "target",
            ((start + F.col("_words")) / F.col("weight")).alias("finish_time"),
            F.array(*taken).alias("copies"),
        )
        .orderBy("finish_time", "doc_id")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for every copy of which at least half is taken.

    Returns the columns of `docs`; documents are never cut.
    """
    words = word_count(whole_text())
    key = F.struct(F.col("doc_id"), F.col("source"), words.alias("size"))
    plan = mix_sources(docs, words)
    plan = plan.select(F.struct("doc_id", "source", "size").alias("_key"), F.size(F.filter("copies", lambda n: (n > 0) & (2 * n >= F.col("size")))).alias("_copies"))
    plan = plan.groupBy("_key").agg(F.max("_copies").alias("_copies")).filter("_copies > 0")
    chosen = docs.select(key.alias("_key"), F.struct("*").alias("_row")).join(plan, "_key")
    return chosen.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the production mix takes from every document."""
    mixed = mix_sources(read(spark, data_dir, "documents"), word_count(whole_text()))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda a, x: a + x)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "finish_time")
