"""Tell the language of texts with a small convolutional network over their bytes.

Filters of two to four bytes slide over a window of text.  Each keeps its highest response in
the window, and a softmax over these tells the languages apart.  A text is cut into windows of
equal length, the last one padded, and its prediction is the mean over all of them, weighed by
the text they hold.

The network is trained in numpy on pieces of labelled texts: about SAMPLE texts shared evenly
between the languages, chosen by a hash of their ids, with one piece of each length in PIECES
from anywhere in the text.  The sample's bound is fixed, so the driver's work doesn't grow with
the corpus.  Prediction runs over all rows in batches.

Letters A-Z are read in lower case.  Texts that are null or hold no letter are `und`, with a
score of 0, and so are all texts when no labelled text holds a letter.  A null language isn't
learned.  Repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.llm.text import read, whole_text

WIDTHS = (2, 3, 4)
FILTERS = 24
WINDOW = 128
#: Labelled texts to learn from, and the lengths of the pieces that each gives.
SAMPLE = 8000
PIECES = (128, 64, 32, 16)
STEPS, BATCH, RATE = 600, 128, 0.01
#: Characters of text turned into windows at once.
SLICE = 1 << 20
UNKNOWN = "und"


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in rows of WINDOW, how many of each row are text, and every text's first row.

    An empty text has one row of padding.
    """
    coded = [t.encode().lower() for t in texts]
    sizes = np.array([len(t) for t in coded])
    rows = np.maximum(-(-sizes // WINDOW), 1)
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(coded, rows))
    first = np.cumsum(rows) - rows
    filled = np.full(rows.sum(), WINDOW)
    filled[first + rows - 1] = sizes - (rows - 1) * WINDOW
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), filled, first


class ByteNetwork:
    """Filters over bytes, the highest response of each, and a softmax over the languages."""

    def __init__(self, languages: list[str]):
        dice = np.random.default_rng(0)
        shape = lambda *sizes: (dice.normal(size=sizes) * 0.1).astype(np.float32)
        self.languages = languages
        self.filters = [shape(width, 256, FILTERS) for width in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.mix, self.prior = shape(len(self.bias), len(languages)), np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the response of every filter at every place."""
        for filters in self.filters:
            places = windows.shape[1] - len(filters) + 1
            total = np.take(filters[0], windows[:, :places], axis=0)
            for k in range(1, len(filters)):
                total += np.take(filters[k], windows[:, k : k + places], axis=0)
            yield total

    def languages_of(self, highest: np.ndarray) -> np.ndarray:
        scores = np.maximum(highest + self.bias, 0) @ self.mix + self.prior
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for every window."""
        parts = [windows[i : i + BATCH] for i in range(0, len(windows), BATCH)]
        return np.concatenate([self.languages_of(np.hstack([r.max(axis=1) for r in self.responses(p)])) for p in parts])

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss changes with every parameter, in the order of `parameters`."""
        rows, of_filters = np.arange(len(windows))[:, None], []
        found = list(self.responses(windows))
        places = [r.argmax(axis=1) for r in found]
        highest = np.hstack([r[rows, at, np.arange(FILTERS)] for r, at in zip(found, places)])
        miss = self.languages_of(highest)
        miss[rows[:, 0], wanted] -= 1
        miss /= len(windows)
        pooled = np.maximum(highest + self.bias, 0)
        back = miss @ self.mix.T * (pooled > 0)
        for i, (at, width) in enumerate(zip(places, WIDTHS)):
            share = back[:, i * FILTERS : (i + 1) * FILTERS].ravel()
            cells = [(windows[rows, at + k].astype(int) * FILTERS + np.arange(FILTERS)).ravel() for k in range(width)]
            of_filters.append(np.stack([np.bincount(c, share, 256 * FILTERS).reshape(256, FILTERS) for c in cells]))
        return [*of_filters, back.sum(axis=0), pooled.T @ miss, miss.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.mix, self.prior]

    def train(self, windows: np.ndarray, wanted: np.ndarray) -> None:
        """Follow the gradients of random batches by Adam's rule, in ever smaller steps."""
        dice, parameters = np.random.default_rng(1), self.parameters()
        mean, square = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, STEPS + 1):
            batch = dice.integers(0, len(windows), BATCH)
            rate = RATE * (1 - (step - 1) / STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, m, s, g in zip(parameters, mean, square, self.gradients(windows[batch], wanted[batch])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * m / (np.sqrt(s) + 1e-8)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def labelled_pieces(docs: DataFrame, learn: Column, sample: int = SAMPLE) -> pd.DataFrame:
    """`lang` and `piece` of about `sample` texts where `learn` holds, as many of each language."""
    rows = docs.where(learn & F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "piece": []})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / len(counts) / n)])
    draw = lambda salt, size: F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(salt)), size)
    chosen = rows.where(draw(-1, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    begin = lambda size: draw(size, F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    pieces = chosen.select("lang", F.explode(F.array(*[F.substring("text", begin(n), F.lit(n)) for n in PIECES])).alias("piece"))
    return pieces.toPandas().sort_values(["lang", "piece"], ignore_index=True)


def fit_languages(docs: DataFrame, learn: Column, sample: int = SAMPLE) -> ByteNetwork:
    """A network trained on the languages of the rows where `learn` holds."""
    pieces = labelled_pieces(docs, learn, sample)
    wanted, languages = pd.factorize(pieces["lang"])
    network = ByteNetwork(list(languages))
    if len(languages) > 1:
        windows, _, first = windows_of(list(pieces["piece"]))
        network.train(windows[first], wanted)
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score of every text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", has_letter(F.col("text")).alias("known"), whole_text().alias("text"))
    if not network.languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array(network.languages, object)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            part = np.cumsum(frame["text"].str.len()) // SLICE
            for _, rows in frame.groupby(part, sort=False):
                windows, filled, first = windows_of(list(rows["text"].where(rows["known"], "")))
                of_texts = np.add.reduceat(network.predict(windows) * filled[:, None], first)
                known = rows["known"].to_numpy(bool)
                score = of_texts.max(axis=1) / np.maximum(np.add.reduceat(filled, first), 1)
                best = np.where(known, names[of_texts.argmax(axis=1)], UNKNOWN)
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "lang_pred": best, "score": np.where(known, np.minimum(score, 1.0), 0.0)})

    return texts.mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = predict_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
