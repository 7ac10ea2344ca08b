"""Find stretches of words that repeat with a short period, and keep one period of each.

A run is a stretch of consecutive words in which words `period` apart are the same, that no
neighbouring word extends, and that is long enough: `min_length` words and `min_periods`
periods at least.  Its period is the smallest one it has.

The words feed a suffix automaton.  Its suffix links form a tree in which the way from a
prefix's state to the root passes through all suffixes of that prefix, longest first.  Each
state remembers where its words last ended.  When the next prefix ends at `end`, its whole way
to the root takes that colour; a link-cut tree keeps ways of one colour together, so the old
colours come as a few segments and a word costs logarithmic time on average.  A segment that
ended at `last` with at most `length` words says that the last `length` words stood `end - last`
words earlier too.  If that distance is at most `length`, they are a repetition of that period,
and its first word is as far left as can be.  Repetitions with the same first word and period
belong to one run, which ends where the last of them does.

Most text doesn't repeat itself and needs no automaton: in a run, many words in a row occur
again one period later, so only stretches covered by windows that occur twice can hold one.

A null text counts as empty and has no run.  Every row of a repeated document is judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionspark.llm.text import whole_text

MIN_LENGTH = 24
MIN_PERIODS = 3
#: Characters of text given back to Spark at once.
FRAME = 4 << 20


class SuffixAutomaton:
    """The suffixes of a list of words: the longest length and the suffix link of each state."""

    def __init__(self, words: list[int]):
        self.lengths, self.links, follow = [0], [-1], [{}]
        self.prefixes = []  # the state of each prefix
        last = 0
        for word in words:
            new = self._state(self.lengths[last] + 1, 0, {}, follow)
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = self.links[at]
            if at >= 0:
                self.links[new] = self._split(at, word, follow)
            self.prefixes.append(new)
            last = new

    def _state(self, length: int, link: int, following: dict, follow: list[dict]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        follow.append(following)
        return len(follow) - 1

    def _split(self, at: int, word: int, follow: list[dict]) -> int:
        """The state of the words of `at` followed by `word`, set apart from longer ones."""
        whole = follow[at][word]
        if self.lengths[whole] == self.lengths[at] + 1:
            return whole
        short = self._state(self.lengths[at] + 1, self.links[whole], follow[whole].copy(), follow)
        self.links[whole] = short
        while at >= 0 and follow[at].get(word) == whole:
            follow[at][word] = short
            at = self.links[at]
        return short


class LastEnds:
    """A link-cut tree over suffix links whose ways of one colour hold where their words last ended.

    Each way is a splay tree ordered from the root down; its top node carries the colour.
    """

    def __init__(self, links: list[int]):
        self.up = list(links)
        self.above, self.below = [-1] * len(links), [-1] * len(links)
        self.ended = [0] * len(links)

    def _rotate(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[node]
        grand = up[parent]
        if above[parent] == node:
            moved = above[parent] = below[node]
            below[node] = parent
        else:
            moved = below[parent] = above[node]
            above[node] = parent
        if moved >= 0:
            up[moved] = parent
        if grand >= 0:
            if above[grand] == parent:
                above[grand] = node
            elif below[grand] == parent:
                below[grand] = node
        up[parent], up[node] = node, grand

    def _top(self, node: int) -> bool:
        parent = self.up[node]
        return parent < 0 or (self.above[parent] != node and self.below[parent] != node)

    def _splay(self, node: int) -> None:
        top = node
        while not self._top(top):
            top = self.up[top]
        ended = self.ended[top]
        while not self._top(node):
            parent = self.up[node]
            if not self._top(parent):
                straight = (self.above[parent] == node) == (self.above[self.up[parent]] == parent)
                self._rotate(parent if straight else node)
            self._rotate(node)
        self.ended[node] = ended

    def access(self, node: int, end: int) -> Iterator[tuple[int, int]]:
        """Colour the way from `node` to the root with `end`.

        Yields the lowest node of every segment on it and where its words ended before.
        """
        start, lower = node, -1
        while node >= 0:
            self._splay(node)
            if self.ended[node]:
                yield node, self.ended[node]
            if self.below[node] >= 0:
                self.ended[self.below[node]] = self.ended[node]
            self.below[node] = lower
            lower, node = node, self.up[node]
        self._splay(start)
        self.ended[start] = end


def repetitions(words: list[int]) -> dict[tuple[int, int], int]:
    """The end of every maximal repetition of two periods and more, by first word and period."""
    automaton = SuffixAutomaton(words)
    lengths, ends, found = automaton.lengths, LastEnds(automaton.links), {}
    for end, state in enumerate(automaton.prefixes, 1):
        for node, last in ends.access(state, end):
            period = end - last
            if period <= lengths[node]:
                found[end - period - lengths[node], period] = end
    return found


def repeated_stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Begin and end of the stretches covered by windows of `width` words that occur twice.

    `width` is a power of two.  Windows meet by a hash, which can only add stretches.
    """
    hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    size = 1
    while size < width:
        hashes = hashes[:-size] * np.uint64(0xBF58476D1CE4E5B9) + hashes[size:]
        hashes ^= hashes >> np.uint64(31)
        size *= 2
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    at = np.unique(np.concatenate([order[same], order[same + 1]]))
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) > width) + 1
    return [(int(part[0]), int(part[-1]) + width) for part in np.split(at, cuts)]


def find_runs(words: list[bytes], min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """First word, length and period of every run, in this order."""
    if len(words) < min_length:
        return []
    # Without its last period, a run has at least this many words, and they all occur again.
    again = min_length - min_length // min_periods
    codes = pd.factorize(np.array(words, object))[0]
    runs = []
    for begin, end in repeated_stretches(codes, 1 << int(math.log2(again))):
        for (start, period), stop in repetitions(codes[begin:end].tolist()).items():
            if stop - start >= max(min_length, min_periods * period):
                runs.append((begin + start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those after the first period of a run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join([words[i] for i in np.flatnonzero(~dropped)])


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """doc_id, the runs of every text and the text without their repeats.

    Returns doc_id, runs (array of start, length and period) and collapsed.
    """
    if min_periods < 2 or min_length < min_periods:
        raise ValueError("a run has two periods at least, and a word for each")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            part = np.cumsum(frame["text"].str.len()) // FRAME
            for _, rows in frame.groupby(part, sort=False):
                runs, collapsed = [], []
                for text in rows["text"]:
                    words = text.encode().split()
                    found = find_runs(words, min_length, min_periods)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    collapsed.append(collapse(words, found).decode())
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "runs": runs, "collapsed": collapsed})

    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(judge, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of what stays.

    Of runs with equally many periods the first one counts, then the one with the shorter period.
    """
    found = collapse_runs(docs)
    # length / period, compared exactly: a/b > c/d when a * d > c * b.
    most = F.aggregate(
        "runs",
        F.get("runs", 0),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most.alias("_most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        F.col("_most.start").alias("start"),
        F.col("_most.length").alias("length"),
        F.col("_most.period").alias("period"),
        F.expr("_most.length * 1000 div _most.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
