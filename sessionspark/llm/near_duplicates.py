"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

A document is its set of word shingles.  Documents with equal sets form one class and
go on as one.  MinHash samples of a class serve twice: in bands they bring together
classes that may be alike, and folded into a parity bitmap (an odd sketch) they tell from
the population count of two sketches' XOR how alike they are, sharply so at high
similarities.  A second bitmap folds in the shingles themselves: its XOR never counts more
than the shingles two sets differ in, so it rules out pairs without a doubt.  What the
sketches cannot rule out is compared on the full sets.

No bucket is expanded into all its pairs.  In each round a few leaders per shared bucket
are compared with its members, sketch against sketch, and leave it; members that are already connected
need no more comparisons, so a group of any number of near copies is settled by its
first leader.  Rounds go on, with more leaders each, until every bucket holds a single
component.  Components are labelled with their smallest doc_id.

Letters A-Z are read in lower case.  A text shorter than a shingle is one shingle; null and
empty texts have none and are linked with nothing, as are rows without a doc_id.  Rows that
repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import read, stage, whole_text

#: MinHash samples per band, and the chance that no band brings a pair at the threshold together.
ROWS = 7
MISS = 1e-6
SKETCH_BITS = 1024
#: Standard deviations by which a sketch may fall short of the threshold and still be checked;
#: a pair at the threshold exceeds them less often than it misses every band.
DOUBT = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    words = [t.encode().lower().split() for t in texts]
    flat = np.array([w for ws in words for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.zeros(0, np.uint64)
    sets, at = [], 0
    for ws in words:
        h = hashes[at : at + len(ws)]
        at += len(ws)
        span = min(width, len(ws))
        x = np.zeros(len(ws) - span + 1 if span else 0, np.uint64)
        for i in range(span):
            x = _mix(x * ODD + h[i : i + len(x)])
        sets.append(np.unique(x))
    return sets


def parities(hashes: np.ndarray) -> np.ndarray:
    """A bit is set if an odd number of `hashes` fall on it; packed into longs."""
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class Signer:
    """MinHash samples, band keys and odd sketches for one threshold."""

    def __init__(self, threshold: float):
        self.bands = ceil(log(MISS) / log(1 - threshold**ROWS))
        draw = np.random.default_rng(7)
        self.factors = draw.integers(0, 2**63, self.bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.number = np.arange(self.bands * ROWS, dtype=np.uint64)

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(shingles), 2048):
            np.minimum(low, (shingles[i : i + 2048, None] * self.factors).min(0), out=low)
        return _mix(low + self.number * ODD)  # a sample counts with its number

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        key = np.arange(self.bands, dtype=np.uint64)
        for column in samples.reshape(self.bands, ROWS).T:
            key = _mix(key * ODD + column)
        return key.astype(np.int64)

    def most_bits(self, threshold: float) -> int:
        """The most differing bits at which a pair may still reach the threshold."""
        k = len(self.factors)
        equal = (1 - 2 / SKETCH_BITS) ** (2 * k * (1 - threshold))
        expected = SKETCH_BITS / 2 * (1 - equal)
        # Samples agree by chance, and differing ones may fall on one bit.
        spread = 4 * k * threshold * (1 - threshold) * equal**2 + expected / 2
        return ceil(expected + DOUBT * spread**0.5)


def signatures(docs: DataFrame, width: int, signer: Signer) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, its band keys and its sketch.

    The sketch holds the parities of the MinHash samples, then those of the shingles.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for s in shingle_sets(list(frame["text"]), width):
                samples = signer.samples(s) if len(s) else None
                sums = np.array([_mix(s).sum(), _mix(s ^ ODD).sum()], np.uint64).view(np.int64)
                rows.append((len(s), sums[0], sums[1], signer.band_keys(samples) if len(s) else [], np.append(parities(samples), parities(s)) if len(s) else []))
            out = pd.DataFrame(rows, columns=["n_shingles", "key_a", "key_b", "bands", "sketch"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    schema = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, sketch array<long>"
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(sign, schema)


def connected(links: DataFrame) -> DataFrame:
    """`id` and `label`, the smallest id reachable, for every id in `links` (a, b)."""
    edges = stage(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = stage(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("label").alias("further"))
        step = stage(lower.join(jump, "low").select("id", F.least("low", "further").alias("label"), (F.least("low", "further") < F.col("label")).alias("moved")), "labels")
        labels = step.select("id", "label")
        if step.filter("moved").isEmpty():
            return labels


def similar_classes(docs: DataFrame, classes: DataFrame, width: int, threshold: float, signer: Signer) -> DataFrame:
    """`id` and `label` for every class that has a link; `classes` has id, n, bands and sketch."""
    whole = round(threshold * 100)
    entries = classes.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("id").alias("crowd")).filter("crowd > 1")
    members = stage(entries.join(shared, "bucket"), "near-duplicate-buckets")
    # The original of many near copies meets each of them more often than they meet each other.
    met = members.groupBy("id").agg(F.sum("crowd").alias("met"))
    wanted = stage(classes.select("id", F.col("n_shingles").alias("n"), "sketch").join(met, "id"), "near-duplicate-sketches")

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "shingles": [s.astype(np.int64) for s in shingle_sets(list(frame["text"]), width)]})

    texts = docs.select(F.col("doc_id").alias("id"), whole_text().alias("text")).join(wanted, "id", "left_semi")
    # Rows that repeat a doc_id count as one document, so one of their sets is enough.
    full = stage(texts.mapInPandas(sets, "id long, shingles array<long>").dropDuplicates(["id"]), "near-duplicate-sets")
    side = lambda name: full.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    longs = SKETCH_BITS // 64
    differing = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("lead.sketch")[i])) for i in range(2 * longs)]
    sized = F.least("n", "lead.n") * 100 >= F.greatest("n", "lead.n") * whole
    # Each bit that the shingles' parities differ in stands for a shingle that only one set has.
    close = sum(differing[longs:], F.lit(0)) * (100 + whole) <= (F.col("n") + F.col("lead.n")) * (100 - whole)
    likely = (F.col("label") != F.col("lead.label")) & sized & close & (sum(differing[:longs], F.lit(0)) <= signer.most_bits(threshold))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    alike = common * 100 >= (F.size("a_shingles") + F.size("b_shingles") - common) * whole

    links = labels = classes.select("id", F.col("id").alias("label")).limit(0)
    links = links.toDF("a", "b")
    members = members.drop("crowd").join(wanted, "id").withColumn("label", F.col("id"))
    leaders = 1
    while True:
        split = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("bucket")
        members = stage(members.join(split, "bucket"), "near-duplicate-members")
        if members.isEmpty():
            return labels
        turn = F.pmod(F.xxhash64("id", F.lit(leaders)), F.lit(leaders))
        chosen = members.groupBy("bucket", turn.alias("turn")).agg(F.max(F.struct("met", "id", "label", "n", "sketch")).alias("lead")).drop("turn")
        pairs = members.join(chosen, (members["bucket"] == chosen["bucket"]) & likely).select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()
        found = stage(pairs.join(side("a"), "a").join(side("b"), "b").filter(alike).select("a", "b"), "near-duplicate-links")
        members = members.join(chosen.select("bucket", "lead.id"), ["bucket", "id"], "left_anti")
        if not found.isEmpty():
            links = links.union(found)
            labels = connected(links)
            members = members.drop("label").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        leaders *= 8


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, true for the smallest doc_id of each group."""
    signer = Signer(threshold)
    signed = stage(signatures(docs, width, signer), "near-duplicate-signatures")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    keys = ["key_a", "key_b", "n_shingles"]
    classes = stage(usable.groupBy(*keys).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "near-duplicate-classes")
    labels = similar_classes(docs, classes, width, threshold, signer)
    of_class = classes.select(*keys, "id").join(labels, "id", "left").select(*keys, F.coalesce("label", "id").alias("label"))
    component = F.when(F.col("n_shingles") > 0, F.col("label"))
    return (
        signed.select("doc_id", *keys)
        .join(of_class, keys, "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of `docs` that are not a near copy of a document with a smaller doc_id.

    Of rows that repeat a doc_id and its text one stays.  Rows without a doc_id go by their text: one
    of each stays, unless a row with a doc_id has the same.
    """
    gone = near_duplicates(docs, width, threshold).filter("not kept").select("doc_id")
    same = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias("same")
    rows = docs.select("doc_id", same, F.struct("*").alias("row"))
    named, unnamed = rows.filter("doc_id is not null"), rows.filter("doc_id is null")
    others = unnamed.dropDuplicates(["same"]).join(named.select("same"), "same", "left_anti")
    # Repeats are combined before the shuffle.
    return named.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "same"]).select("row.*").union(others.select("row.*"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), 3, 0.85)
