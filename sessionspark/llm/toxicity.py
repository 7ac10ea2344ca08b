"""Toxicity by a learned lexicon, fuzzy matching and context windows.

The lexicon is learned from labelled documents: word beginnings that occur in toxic
documents far more often than chance allows.  It forms a trie.  A word is read by the
intersection of that trie with a Levenshtein automaton, built state by state as words
ask for it, so a misspelt term is found in one pass over its letters and most words end
after a few.  A misspelling is one letter too many, missing or replaced, or two neighbours
swapped; the first and the last letter are right.  Digits and signs that stand for letters, and letters drawn out, are read as what they
stand for.  What clean training texts hold is a word of its own and no misspelling, and so is
every word of a public vocabulary, when one is given.

A found term counts by how surely it marked toxic documents, less when it is misspelt.
The window of words around it decides whether it is used or quoted: inside quotation
marks, or after a word of saying, it counts for less than half.

Null and empty texts have no terms and get the score of a text without any.  Without
labelled rows the lexicon is empty and every text gets that score.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionspark.llm.text import bind, read, whole_text
from sessionspark.session import materialize

#: Labelled documents that the lexicon is learned from, at most, drawn by a hash of their id.
SAMPLE = 20_000
#: Lengths of word beginnings.
SHORTEST, LONGEST = 4, 12
#: Length from which a term may be misspelt.
FUZZY = 5
#: Evidence (log-likelihood ratio) and share of toxic documents that make a term.
EVIDENCE, SURE = 16.0, 0.8
WINDOW = 8
#: Digits and signs written for letters, and three or more of a letter in a row.
DISGUISE = str.maketrans("013457@$", "oieastas")
DRAWN_OUT = re.compile(r"(.)\1\1+")
DISGUISED = re.compile(r"[013457@$]|(.)\1\1")
QUOTED, MISSPELT, NONE = 0.4, 0.8, 0.02
MARKS = "\"'“”„«»‘’`()[]<>*_.,;:!?-"
QUOTES = ("\"", "“", "”", "„", "«", "»")
SAYING = frozenset("said says wrote writes called quoted quote term word sagte schrieb nannte wort dit écrit mot dijo escribió palabra".split())


def beginnings(text: str) -> set[str]:
    """The beginnings of a text's words, from SHORTEST letters to one more than LONGEST, for a misspelt term."""
    words = {w.strip(MARKS) for w in text.lower().split()}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST + 1) + 1)}


def _sample(text: Column, seed: int) -> Column:
    """A MinHash sample of the pairs of neighbouring words."""
    return bind(F.split(text, " "), lambda ws: F.array_min(F.transform(ws, lambda w, i: F.xxhash64(F.lit(seed), w, F.get(ws, i + 1)))))


def vocabulary_words(path: str) -> list[str]:
    """The whole words of a tokenizer file whose tokens mark word ends by `</w>`."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    return [t.removesuffix("</w>") for t in tokens if t.endswith("</w>") and t[0].isalpha()]


def lexicon(texts: DataFrame, words: list[str] = ()) -> tuple[dict[str, float], frozenset[str]]:
    """Terms and how surely each marks a toxic text; `texts` has text and toxic (0 or 1).

    With them come the beginnings of words in clean texts and in `words` that look like misspelt terms.

    Copies of a text share its rare words, which then look like marks of toxicity.  So
    texts that share a MinHash sample of their word pairs share one vote.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic, vote in zip(frame["text"], frame["toxic"], frame["vote"]):
                counts = found[int(toxic)]
                for term in beginnings(text):
                    counts[term] += vote
        for toxic, counts in found.items():
            yield pd.DataFrame({"term": pd.Series(list(counts), dtype=object), "toxic": toxic, "n": pd.Series(list(counts.values()), dtype=float)})

    samples = [_sample(F.col("text"), seed) for seed in (1, 2)]
    alike = F.greatest(*[F.count("*").over(Window.partitionBy(sample, "toxic")) for sample in samples])
    voting = materialize(texts.withColumn("vote", 1.0 / alike))
    bad, votes = voting.agg(F.sum(F.col("toxic") * F.col("vote")), F.sum("vote")).first()
    if not 0 < (bad or 0) < (votes or 0):
        return {}, frozenset()
    rate = bad / votes
    counts = materialize(voting.mapInPandas(count, "term string, toxic int, n double").groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("hits"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("others")))
    sure = F.col("hits") / (F.col("hits") + F.col("others"))
    evidence = F.col("hits") * F.log(sure / rate) + F.when(F.col("others") > 0, F.col("others") * F.log((1 - sure) / (1 - rate))).otherwise(0.0)
    rows = counts.withColumn("evidence", evidence).filter(F.length("term") <= LONGEST).filter((sure >= SURE) & (evidence >= EVIDENCE)).collect()  # a few hundred from a bounded sample
    weight = {r["term"]: r["evidence"] for r in rows}
    sureness = {r["term"]: (r["hits"] + rate) / (r["hits"] + r["others"] + 1) for r in rows}
    terms: dict[str, float] = {}
    for start in (t for t in weight if t[:-1] not in weight):
        term = start  # the longest beginning that still has nearly all of the evidence
        while longer := [t for t in weight if len(t) == len(term) + 1 and t.startswith(term) and weight[t] >= 0.98 * weight[term]]:
            term = max(longer, key=weight.get)
        terms[term] = sureness[term]

    def look_alikes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(terms)
        for frame in frames:
            yield frame[[finder.is_misspelt(t) for t in frame["term"]]]

    clean = counts.filter("others > 0").select("term").mapInPandas(look_alikes, "term string").collect()  # one edit from a term each
    finder = TermFinder(terms)
    common = {t for t in beginnings(" ".join(words)) if finder.is_misspelt(t)}
    return terms, frozenset(common.union(r["term"] for r in clean))


class TermFinder:
    """The lexicon's trie under a Levenshtein automaton, with its states made on demand.

    A place is a node of the trie and the edits left, or the letter that must come next
    after its neighbour came first.  Beginnings in `clean` are no misspelt terms.
    """

    def __init__(self, terms: dict[str, float], clean: frozenset[str] = frozenset()):
        self.clean = clean
        self.children: list[dict[str, int]] = [{}]
        self.letter = [""]
        self.weight, self.fuzzy = {}, [False]
        for term, weight in terms.items():
            node = 0
            fuzzy = len(term) >= FUZZY
            for c in term:
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.fuzzy.append(False)
                    self.letter.append(c)
                self.fuzzy[node] |= fuzzy
            self.weight[node] = weight, weight * MISSPELT if fuzzy else 0.0
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.value: list[tuple[float, dict[str, float]]] = []  # of terms as they are, and misspelt by last letter
        self.moves: list[dict[str, int]] = []
        self.dead = self.state(frozenset())
        self.start = self.state(self.closed({(0, 1)}))

    def closed(self, places: set[tuple[int, int | str]]) -> frozenset:
        """With the places reached by leaving out a letter of the term; the first letter must be there."""
        left_out = {(child, 0) for node, edits in places if edits == 1 and node for child in self.children[node].values() if self.fuzzy[child]}
        return frozenset(places | left_out)

    def state(self, places: frozenset) -> int:
        if places not in self.states:
            self.states[places] = len(self.members)
            self.members.append(places)
            self.moves.append({})
            ends = [(n, edits) for n, edits in places if n in self.weight]
            misspelt: dict[str, float] = {}
            for n, edits in ends:
                if edits == 0:
                    misspelt[self.letter[n]] = max(self.weight[n][1], misspelt.get(self.letter[n], 0.0))
            self.value.append((max((self.weight[n][0] for n, edits in ends if edits == 1), default=0.0), misspelt))
        return self.states[places]

    def move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            if isinstance(edits, str):
                if letter == edits:
                    places.add((node, 0))
                continue
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if edits and node:  # one letter too many, or another letter
                if self.fuzzy[node]:
                    places.add((node, 0))
                places.update((child, 0) for child in self.children[node].values() if self.fuzzy[child])
                for late, child in self.children[node].items():
                    swapped = self.children[child].get(letter)
                    if swapped is not None and self.fuzzy[swapped]:
                        places.add((swapped, late))
        to = self.moves[state][letter] = self.state(self.closed(places))
        return to

    def read(self, word: str) -> Iterator[int]:
        """The state after each letter, as long as a term is possible."""
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self.move(state, letter) if to is None else to
            if state == self.dead:
                return
            yield state

    def is_misspelt(self, word: str) -> bool:
        """Whether the whole word is a misspelt term."""
        states = list(self.read(word))
        return len(states) == len(word) > 0 and self.value[states[-1]][1].get(word[-1], 0.0) > 0

    def find(self, word: str) -> float:
        """The weight of the surest term that the word begins with, or 0."""
        best = 0.0
        for n, state in enumerate(self.read(word), 1):
            exact, misspelt = self.value[state]
            if exact > best:
                best = exact
            if misspelt and misspelt.get(word[n - 1], 0.0) > best and word[:n] not in self.clean:
                best = misspelt[word[n - 1]]
        return best

    def exact(self, word: str) -> float:
        """The weight of the surest term that the word begins with as it is written, or 0."""
        return max((self.value[state][0] for state in self.read(word)), default=0.0)

    def judge(self, word: str) -> float:
        """`find`, or what the word stands for when it is disguised."""
        weight = self.find(word)
        if not weight and DISGUISED.search(word) and not word.isdigit():
            weight = MISSPELT * self.exact(DRAWN_OUT.sub(r"\1", word.translate(DISGUISE)))
        return weight

    def score(self, text: str) -> tuple[float, int]:
        """The text's toxicity from 0 to 1 and its number of terms."""
        words = text.lower().split()
        found = {}
        for word in set(words):
            weight = self.judge(word.strip(MARKS))
            if weight:
                found[word] = weight
        if not found:
            return NONE, 0
        used, quoted, n = 0.0, 0.0, 0
        for i, word in enumerate(words):
            if word in found:
                n += 1
                before, after = words[max(0, i - WINDOW) : i], words[i + 1 : i + 1 + WINDOW]
                opened = any(w.startswith(QUOTES) and not w.rstrip(MARKS[11:]).endswith(QUOTES) for w in before) or word.startswith(QUOTES)
                closes = any(w.rstrip(".,;:!?").endswith(QUOTES) for w in after) or word.rstrip(".,;:!?").endswith(QUOTES)
                if opened and closes or not SAYING.isdisjoint(before[-2:]):
                    quoted = max(quoted, found[word])
                else:
                    used = max(used, found[word])
        return max(used, quoted * QUOTED, NONE), n


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE, words: list[str] = ()) -> DataFrame:
    """doc_id, score and n_terms of every text.

    `labels` has doc_id and toxic; its rows where `learn` holds teach the lexicon, up to
    `sample` of them.  `words` are no misspelt terms.  Repeated rows are scored alike.
    """
    known = labels.filter(learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    teaching = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # at most `sample` short rows
    terms, clean = lexicon(teaching, words)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(terms, clean)
        for frame in frames:
            scores = pd.DataFrame([finder.score(t) for t in frame["text"]], columns=["score", "n_terms"])
            scores.insert(0, "doc_id", frame["doc_id"].array)
            yield scores

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(score, f"doc_id {kind}, score double, n_terms long")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a lexicon learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    words = vocabulary_words(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    scored = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out, words=words)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms")
