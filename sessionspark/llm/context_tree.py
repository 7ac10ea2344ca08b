"""Score texts with a context-tree weighted byte model learned from the corpus.

A byte is eight binary decisions, each with a tree of contexts: the bytes before it, up
to DEPTH of them.  Every context estimates the decision by the Krichevsky-Trofimov rule
from its counts, and the tree weighs, context by context, its own estimate against
those of its longer contexts by how well each explained the training texts.  The
weighted product over a text is its probability; an end symbol closes every text.

A context with its byte is a whole number, its gram.  Counts per gram hold the
whole model.  They travel as packed arrays, one per part of the model, and stay so.  The trees
are weighed in three steps, so that no group outgrows a task, whatever the size of the corpus.
First the contexts that end in the same three bytes stay together in a part.  Each such tree
hands on one row per decision; those that end in the same two bytes stay together next, at most
2**16.  What is left to the two shortest levels is one row per last byte and decision, 65,280 at
most.  Weights then go the same way back, from the short contexts to the long ones.

Scoring deals texts into blocks and asks once per block for each distinct gram and word.  Each
part of the model answers where its last weights arrive, so no task and no broadcast holds the
model, and it is never written out gram by gram.  A unigram model of words with add-one smoothing
is scored alongside as the baseline.

Letters A-Z are read in lower case.  A null text counts as empty and has only its end.
Words meet by a 63-bit hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import read, stage, whole_text

DEPTH = 6
#: Bytes that the contexts of one group share: in the first step, and in the second.
DEEP, NEAR = 3, 2
#: Bytes of text per block when a corpus is large, and the least number of blocks.
BLOCK_BYTES = 24 << 20
BLOCKS = 12
SLICE = 1 << 20
#: Bytes of text per part of the model when a corpus is large, and the least number of parts.
PART_BYTES = 4 << 20
PARTS = 24
END = b"\n"  # no word holds it
#: Odd multiplier of the hashes; a random number per byte value, 0 for white space.
MIX = 0x9E3779B97F4A7C15
BYTES = pd.util.hash_array(np.arange(1, 257, dtype=np.uint64))
BYTES[list(b" \t\n\v\f\r")] = 0
LOG2 = np.log(2.0)


def gram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A gram for every byte and end of the texts, and where each text's grams start.

    It holds the context, the last byte first, and then the byte itself.
    """
    pad = b"\0" * DEPTH
    data = b"\0" + b"".join([pad + t + b"\0" for t in texts])
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()  # each byte after the seven before it
    grams = (eight << 8 >> 8 * (8 - DEPTH) << 8 | eight >> 56).view(np.int64)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    inside = np.ones(len(grams) + DEPTH, bool)
    for i in range(DEPTH):
        inside[begins + sizes + i] = False
    return grams[inside[: len(grams)]], np.cumsum(sizes) - sizes


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A negative number for every word and end of the texts, and where each text's start.

    A word's hash is the sum of its bytes' numbers, each times a power of MIX by its place in the word.
    """
    data = np.frombuffer(b"".join([t + END for t in texts]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    values = BYTES[data]
    begin = values > 0
    begin[1:] &= values[:-1] == 0
    begin[ends] = True
    at = np.flatnonzero(begin)
    values *= powers(MIX, len(data))
    hashes = np.add.reduceat(values, at) * powers(pow(MIX, -1, 1 << 64), len(data))[at]
    return -(hashes >> np.uint64(1)).astype(np.int64) - 1, np.append(0, np.searchsorted(at, ends[:-1]) + 1)


def powers(x: int, n: int) -> np.ndarray:
    """The first n powers of x, modulo 2**64."""
    return np.cumprod(np.full(n, x, np.uint64))


def slices(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The rows in runs of about SLICE characters, with their texts as lower-case bytes."""
    for frame in frames:
        run = np.cumsum([len(t) for t in frame["text"]]) // SLICE
        for _, at in pd.Series(range(len(frame))).groupby(run):
            rows = frame.iloc[at.iloc[0] : at.iloc[-1] + 1]
            yield rows, [t.encode().lower() for t in rows["text"]]


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers of eight bytes, all first bytes before all second ones, which compresses well."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def restored(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def packed(keys: np.ndarray) -> bytes:
    """Ascending keys as their steps."""
    return squeezed(np.diff(keys, prepend=np.int64(0)))


def unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(restored(steps))


def begins(places: np.ndarray) -> np.ndarray:
    """Where each run of equal places begins."""
    return np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])


def distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[begins(keys)]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ascending keys and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")  # quick on runs in order
    keys = keys[order]
    first = begins(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of the model that ascending keys touch, and where its keys stand.

    Contexts that end in the same DEEP bytes are in one part.
    """
    shared = np.where(keys < 0, keys, keys >> 8 * (DEPTH + 1 - DEEP)).astype(np.uint64)
    part = (shared * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))
    for i, at in enumerate(np.split(order, ends[:-1])):
        if len(at):
            yield i, at


def tally(frames: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Counts of grams and words in the training rows; keys of other rows count 0."""

    def rows(keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        found = [(i, packed(keys[at]), squeezed(counts[at])) for i, at in by_part(keys, parts)]
        return pd.DataFrame(found, columns=["part", "keys", "counts"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for frame, texts in slices(frames):
        learn = frame["learn"].to_numpy(bool)
        for keys, starts in (gram_keys(texts), word_keys(texts)):
            counted = np.repeat(learn, np.diff(np.append(starts, len(keys))))
            waiting.append(np.unique(keys[counted], return_counts=True))
            others = distinct(keys[~counted])
            waiting.append((others, np.zeros(len(others), np.int64)))
        if sum(len(keys) for keys, _ in waiting[1:]) > 1_000_000:
            waiting = [summed(*map(np.concatenate, zip(*waiting)))]
            if len(waiting[0][0]) > 3_000_000:
                yield rows(*waiting.pop())
    if waiting:
        yield rows(*summed(*map(np.concatenate, zip(*waiting))))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x > 0 by Stirling's series, moved up by eight."""
    rise = np.zeros_like(x)
    for i in range(8):
        rise += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - rise


#: ln(gamma(n + shift)) of the small counts, which nearly all contexts have.
SMALL = {shift: log_gamma(np.arange(4096) + shift) for shift in (0.5, 1.0)}


def log_gamma_of(counts: np.ndarray, shift: float) -> np.ndarray:
    table = SMALL[shift]
    values = table[np.minimum(counts, len(table) - 1).astype(np.int64)]
    large = counts >= len(table)
    values[large] = log_gamma(counts[large] + shift)
    return values


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a binary sequence by the Krichevsky-Trofimov rule."""
    return log_gamma_of(zeros, 0.5) + log_gamma_of(ones, 0.5) - log_gamma_of(zeros + ones, 1.0) - np.log(np.pi)


def weigh(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a context's tree, and the weight of its own estimate."""
    both = np.logaddexp(own, longer) - LOG2
    return both, np.exp(own - LOG2 - both)


class Trees:
    """The trees of many contexts, each for one decision.

    A place is a decision's node followed by the context's bytes, the last one first, so
    the place without its last byte is that of the next shorter context.  Built from the
    sorted places of the longest contexts, `levels` shorter ones are added.
    """

    def __init__(self, places: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_all: np.ndarray, levels: int):
        self.longest = zeros, ones
        self.levels = []  # from long to short: counts, weight of the own estimate, first longer context
        for _ in range(levels):
            first = begins(places >> 8)
            places = places[first] >> 8
            zeros, ones, longer = (np.add.reduceat(x, first) for x in (zeros, ones, log_all))
            log_all, stop = weigh(log_kt(zeros, ones), longer)
            self.levels.append((zeros, ones, stop, first))
        self.places, self.zeros, self.ones, self.log_all = places, zeros, ones, log_all

    def hand_down(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixing terms of the longest contexts, from those of the shortest.

        The full estimate of a zero is a + b * the estimate of the context's tree.  A context
        that never led to a decision has nothing to say on it and leaves it to the next
        shorter one; its b is 0.
        """
        longer = [self.longest] + [level[:2] for level in self.levels[:-1]]
        for (zeros, ones, stop, first), (more_zeros, more_ones) in zip(reversed(self.levels), reversed(longer)):
            own = b * (zeros + 0.5) / (zeros + ones + 1)
            at = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(more_zeros))))
            seen = more_zeros + more_ones > 0
            a, b = np.where(seen, (a + stop * own)[at], (a + own)[at]), np.where(seen, (b * (1 - stop))[at], 0.0)
        return a, b


def deep_trees(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[Trees, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of a byte's eight decisions the trees of all contexts of DEEP bytes and more.

    With them come the ascending grams' order by place, the bit of each and its longest context's number.
    """
    contexts, symbol = grams >> 8, grams & 255
    for k in range(8):
        node = 1 << k | symbol >> 8 - k
        order = np.argsort(node.astype(np.uint8), kind="stable")
        places, bit, n = (node << 8 * DEPTH | contexts)[order], (symbol >> 7 - k & 1)[order], counts[order]
        first = begins(places)
        ones = np.add.reduceat(n * bit, first)
        zeros = np.add.reduceat(n, first) - ones
        trees = Trees(places[first], zeros, ones, log_kt(zeros, ones), DEPTH - DEEP)
        yield trees, order, bit, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(places))))


def top_levels(rows: pd.DataFrame) -> np.ndarray:
    """Mixing terms of the two shortest levels for every last byte, node and bit.

    Entry [byte, node * 2 + bit] is (a, b, c): the full estimate is a + b * the estimate
    from longer contexts, or c where these have none.
    """
    zeros, ones, longer = (np.zeros((256, 256)) for _ in range(3))
    at = rows["last"].to_numpy(), rows["node"].to_numpy()
    zeros[at], ones[at], longer[at] = rows["zeros"], rows["ones"], rows["log_all"]
    log_all, stop = weigh(log_kt(zeros, ones), longer)
    all_zeros, all_ones = zeros.sum(0), ones.sum(0)
    _, stop_root = weigh(log_kt(all_zeros, all_ones), log_all.sum(0))
    terms = np.empty((256, 512, 3))
    for bit, (n, n_all) in enumerate(((zeros, all_zeros), (ones, all_ones))):
        kt, kt_root = (n + 0.5) / (zeros + ones + 1), (n_all + 0.5) / (all_zeros + all_ones + 1)
        terms[:, bit::2, 0] = stop_root * kt_root + (1 - stop_root) * stop * kt
        terms[:, bit::2, 1] = (1 - stop_root) * (1 - stop)
        terms[:, bit::2, 2] = np.where(zeros + ones > 0, stop_root * kt_root + (1 - stop_root) * kt, kt_root)
    return terms


def count_parts(texts: DataFrame, parts: int) -> DataFrame:
    """One row per part of the model: its keys and counts, and the roots of its trees.

    `total` and `kinds` count the part's training words and the distinct ones.
    """

    def merge(part: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(np.concatenate([unpacked(k) for k in frame["keys"]]), np.concatenate([restored(c) for c in frame["counts"]]))
        words = np.searchsorted(keys, 0)
        trees = [t for t, *_ in deep_trees(keys[words:], counts[words:])] if words < len(keys) else []
        roots = {c: [np.concatenate([getattr(t, c) for t in trees]) if trees else []] for c in ("places", "zeros", "ones", "log_all")}
        sums = {"total": counts[:words].sum(), "kinds": np.count_nonzero(counts[:words])}
        return pd.DataFrame({"part": part[0], "keys": [packed(keys)], "counts": [squeezed(counts)]} | sums | roots)

    tallied = texts.select("learn", "text").mapInPandas(lambda frames: tally(frames, parts), "part long, keys binary, counts binary")
    roots = "places array<long>, zeros array<long>, ones array<long>, log_all array<double>"
    merged = tallied.groupBy("part").applyInPandas(merge, f"part long, keys binary, counts binary, total long, kinds long, {roots}")
    return stage(merged, "context-tree-parts")


def short_contexts(model: DataFrame) -> DataFrame:
    """Per part of the model the mixing terms `a` and `b` of its trees' roots at `places`."""
    columns = ["places", "zeros", "ones", "log_all"]
    handed_on = model.select("part", F.inline(F.arrays_zip(*columns)))
    last_near = F.shiftright("places", 8 * (DEEP - NEAR)).bitwiseAND(F.lit((1 << 8 * NEAR) - 1))
    near = handed_on.groupBy(last_near.alias("near"))

    def near_trees(frame: pd.DataFrame) -> tuple[pd.DataFrame, Trees, np.ndarray, np.ndarray]:
        frame = frame.sort_values("places")
        trees = Trees(*[frame[c].to_numpy() for c in columns], DEEP - NEAR)
        return frame, trees, trees.places >> 8 * (NEAR - 1) & 255, trees.places >> 8 * NEAR

    def near_roots(frame: pd.DataFrame) -> pd.DataFrame:
        _, trees, last, node = near_trees(frame)
        return pd.DataFrame({"last": last, "node": node, "zeros": trees.zeros, "ones": trees.ones, "log_all": trees.log_all})

    sums = near.applyInPandas(near_roots, "last long, node long, zeros double, ones double, log_all double").groupBy("last", "node")
    top = top_levels(sums.agg(*[F.sum(c).alias(c) for c in columns[1:]]).toPandas())  # 65,280 rows at most
    shared = model.sparkSession.sparkContext.broadcast(top)

    def mix(frame: pd.DataFrame) -> pd.DataFrame:
        frame, trees, last, node = near_trees(frame)
        terms, seen = shared.value[last, node * 2], trees.zeros + trees.ones > 0
        a, b = trees.hand_down(np.where(seen, terms[:, 0], terms[:, 2]), np.where(seen, terms[:, 1], 0.0))
        return pd.DataFrame({"part": frame["part"].to_numpy(), "places": frame["places"].to_numpy(), "a": a, "b": b})

    terms = near.applyInPandas(mix, "part long, places long, a double, b double")
    return terms.groupBy("part").agg(*[F.collect_list(c).alias(c) for c in ("places", "a", "b")])


def key_values(keys: np.ndarray, counts: np.ndarray, places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For a word log10(count + 1), for a gram the log10 probability of its byte after its context."""
    words = np.searchsorted(keys, 0)
    values = np.append(np.log10(counts[:words] + 1), np.zeros(len(keys) - words))
    if words == len(keys):
        return values
    order = np.argsort(places)
    places, a, b = places[order], a[order], b[order]
    for trees, order, bit, longest in deep_trees(keys[words:], counts[words:]):
        at = np.searchsorted(places, trees.places)
        base, share = trees.hand_down(a[at], b[at])
        zeros, ones = trees.longest
        zero = (base + share * (zeros + 0.5) / (zeros + ones + 1))[longest]
        values[words + order] += np.log10(np.where(bit, 1 - zero, zero))
    return values


class Values:
    """The values of distinct keys, found by hash; only these keys may be looked up.

    Of the keys that share a slot one stays, and the others go on to the next, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            table = np.zeros(1 << len(keys).bit_length(), [("key", np.int64), ("value", np.float64)])
            slots = self.slots(keys, len(self.tables), len(table))
            table["key"][slots], table["value"][slots] = keys, values
            self.tables.append(table)
            left = table["key"][slots] != keys
            keys, values = keys[left], values[left]

    @staticmethod
    def slots(keys: np.ndarray, turn: int, size: int) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(MIX + (turn << 33))
        return (hashes >> np.uint64(65 - size.bit_length())).view(np.int64)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        values, at = np.empty(len(wanted)), np.arange(len(wanted))
        for turn, table in enumerate(self.tables):
            found = table[self.slots(wanted, turn, len(table))]
            values[at] = found["value"]
            left = found["key"] != wanted
            at, wanted = at[left], wanted[left]
        return values


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Code every text of `docs` with the model of the rows where `learn` holds.

    Returns doc_id, learn, n_bytes (ends included), score and, for the word model,
    n_tokens, n_known, train_tokens and base_score; scores are log10 probabilities.
    """
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = max(BLOCKS, size // BLOCK_BYTES), max(PARTS, size // PART_BYTES)
    model = count_parts(texts, parts)
    total, kinds = model.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "kinds")]).first()
    unseen = float(-np.log10(total + kinds + 1))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")).repartition(blocks, "block")

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked: dict[int, list[np.ndarray]] = {}
        for frame in frames:
            for block, rows in frame.groupby("block"):
                found = asked.setdefault(block, [])
                for _, row_texts in slices(iter([rows])):
                    found += [distinct(keys(row_texts)[0]) for keys in (gram_keys, word_keys)]
                    if sum(map(len, found[1:])) > 2_000_000:
                        found[:] = [distinct(np.concatenate(found))]
        for block, found in asked.items():
            keys = distinct(np.concatenate(found))
            wanted = [(block, i, packed(keys[at])) for i, at in by_part(keys, parts)]
            yield pd.DataFrame(wanted, columns=["block", "part", "keys"])

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        part = known.iloc[0]
        keys = unpacked(part["keys"])
        terms = [np.zeros(0) if part[c] is None else np.asarray(part[c]) for c in ("places", "a", "b")]
        values = key_values(keys, restored(part["counts"]), *terms)
        found = [squeezed(values[np.searchsorted(keys, unpacked(k))]) for k in asked["keys"]]
        return pd.DataFrame({"block": asked["block"], "keys": asked["keys"], "answers": found})

    asked = dealt.mapInPandas(ask, "block int, part long, keys binary")
    known = model.select("part", "keys", "counts").join(short_contexts(model), "part", "left")
    answers = asked.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(answer, "block int, keys binary, answers binary")

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        values = Values(np.concatenate([unpacked(k) for k in known["keys"]]), np.concatenate([restored(v, np.float64) for v in known["answers"]]))
        out = []
        for part, part_texts in slices(iter([rows])):
            grams, gram_starts = gram_keys(part_texts)
            tokens, token_starts = word_keys(part_texts)
            of_tokens = values.of(tokens)
            out.append(
                pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].array,
                        "learn": part["learn"].array,
                        "n_bytes": np.diff(np.append(gram_starts, len(grams))),
                        "score": np.add.reduceat(values.of(grams), gram_starts),
                        "n_tokens": np.diff(np.append(token_starts, len(tokens))),
                        "n_known": np.add.reduceat((of_tokens > 0).astype(np.int64), token_starts),
                        "base_score": np.add.reduceat(of_tokens + unseen, token_starts),
                    }
                )
            )
        return pd.concat(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, learn boolean, n_bytes long, score double, n_tokens long, n_known long, base_score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code length of every document by a model of six sevenths of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, ~F.coalesce(held_out, F.lit(False)))
    return scored.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", (-F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte")
    )
