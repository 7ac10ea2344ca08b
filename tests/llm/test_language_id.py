"""The byte network: its gradients, and what it predicts on rows it hasn't seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionspark.llm import language_id

# Invented languages, made up for the test.
SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "olt", "ünd"], "cc": ["да", "не", "ко", "лу"]}


def sentence(lang, seed):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(SOUNDS[lang], k=3)) for _ in range(dice.randrange(2, 60)))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(lang, i), lang) for i in range(240) for lang in [list(SOUNDS)[i % 3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_rows_are_told_apart(docs):
    network = language_id.fit_languages(docs, F.col("doc_id") < 120)
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs, network).collect()}
    right = [found[i]["lang_pred"] == list(SOUNDS)[i % 3] for i in range(120, 240)]
    assert np.mean(right) > 0.98 and all(0.3 < r["score"] <= 1 for r in found.values())


def test_odd_rows_have_a_defined_language(spark, docs):
    network = language_id.fit_languages(docs, F.lit(True))
    long = sentence("bb", 1) * 3000
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 %$ 3\n", None), (4, long, "x"), (4, long, "x"), (None, "КОЛУ", "x")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score string")  # the last name clashes with a result
    out = [tuple(r) for r in language_id.predict_languages(odd, network).collect()]
    assert out[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert out[3] == out[4] and out[3][1] == "bb" and out[5][0] is None and out[5][1] == "cc"
    assert language_id.predict_languages(odd.limit(0), network).count() == 0


def test_without_labels_nothing_is_known(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    found = language_id.predict_languages(docs, language_id.fit_languages(unlabelled, F.lit(True)))
    assert found.select("lang_pred", "score").distinct().collect() == [("und", 0.0)]


def test_one_language_is_always_predicted(docs):
    network = language_id.fit_languages(docs, F.col("lang") == "aa")
    assert language_id.predict_languages(docs, network).select("lang_pred", "score").distinct().collect() == [("aa", 1.0)]


def test_sample_is_bounded_and_even(docs):
    pieces = language_id.labelled_pieces(docs, F.lit(True), sample=30)
    counts = pieces["lang"].value_counts() / len(language_id.PIECES)
    assert len(counts) == 3 and counts.sum() < 60


def test_gradients_follow_the_loss():
    texts = [sentence(lang, i)[:90] for i, lang in enumerate(["aa", "bb", "cc"] * 4)]
    windows, wanted = language_id.windows_of(texts)[0], np.array([0, 1, 2] * 4)
    windows = windows[language_id.windows_of(texts)[2]]
    network = language_id.ByteNetwork(["aa", "bb", "cc"])
    for name in ("filters", "bias", "mix", "prior"):  # in doubles, so that small steps show
        value = getattr(network, name)
        setattr(network, name, [f.astype(float) for f in value] if name == "filters" else value.astype(float))
    loss = lambda: -np.log(network.predict(windows)[np.arange(12), wanted]).mean()
    for parameter, gradient in zip(network.parameters(), network.gradients(windows, wanted)):
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        before = loss()
        parameter[at] += 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(gradient[at], rel=1e-3)
        parameter[at] -= 1e-6
