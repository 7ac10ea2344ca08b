"""Runs of repeated words against a search over all stretches."""

import hashlib
import random

import pytest

from sessionspark.llm import periodic_runs


def plain_runs(words, min_length, min_periods):
    """Every period from short to long; a stretch counts for its smallest period only."""
    n, found, seen = len(words), [], set()
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            if words[start] != words[start + period]:
                start += 1
                continue
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            smaller = any(a <= start and stop + period <= b and p < period for a, b, p in seen)
            if length >= 2 * period and not smaller:
                seen.add((start, stop + period, period))
                if length >= max(min_length, min_periods * period):
                    found.append((start, length, period))
            start = stop
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_a_plain_search(letters):
    dice = random.Random(letters)
    for _ in range(300):
        words = [b"%d" % dice.randrange(letters) for _ in range(dice.randrange(1, 40))]
        for begin in range(dice.randrange(3)):
            at, period = dice.randrange(len(words)), dice.randrange(1, 9)
            words[at:at] = words[at : at + period] * dice.randrange(2, 9)
        for limits in ((2, 2), (6, 3), (24, 3)):
            assert periodic_runs.find_runs(words, *limits) == plain_runs(words, *limits)


def test_long_run_takes_no_quadratic_time():
    words = [b"spam"] * 60_000 + [b"ham", b"eggs", b"toast"] * 20_000
    assert periodic_runs.find_runs(words) == [(0, 60_000, 1), (60_000, 60_000, 3)]


def test_report_covers_every_row(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    phrase = "one two\tthree\n"
    rows = [
        (1, "before " + phrase * 10 + "after", "x"),
        (2, None, "x"),
        (3, " \n ", None),
        (4, "plain words only", "x"),
        (4, "plain words only", "x"),
        (None, "é " * 30, "x"),
        (6, "a " * 30 + "b " + "c d " * 30, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = [tuple(r) for r in periodic_runs.run_report(docs).collect()]
    none = (0, None, None, None, None, digest(""))
    assert out[0] == (1, 1, 1, 30, 3, 10_000, digest("1,30,3\n"), digest("before one two three after"))
    assert out[1] == (2, *none, digest("")) and out[2] == (3, *none, digest(""))
    assert out[3] == out[4] == (4, *none, digest("plain words only"))
    assert out[5] == (None, 1, 0, 30, 1, 30_000, digest("0,30,1\n"), digest("é"))
    assert out[6] == (6, 2, 0, 30, 1, 30_000, digest("0,30,1\n31,60,2\n"), digest("a b c d"))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_limits_that_make_no_run_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), 24, 1)
