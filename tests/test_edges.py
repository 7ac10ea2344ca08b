"""Hand-made edge cases of the bar, session and sample rules.

All bars here are made up for the test: one symbol, a few sessions, with
closes chosen so every expected value can be worked out by hand.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionspark.config import SampleSpec, SessionGrid
from sessionspark.operators import bars as B
from sessionspark.operators import samples as SM
from sessionspark.operators import sessions as S

DAY = dt.date(2024, 3, 4)


def _bars(spark, rows):
    """rows: (date, "HH:MM[:SS]", close text, month, file_id)."""
    out = []
    for d, hm, close, month, fid in rows:
        parts = [int(p) for p in hm.split(":")]
        ts = dt.datetime(d.year, d.month, d.day, parts[0], parts[1], parts[2] if len(parts) > 2 else 0)
        out.append(("AAA", ts, None, None, None, close, None, month, fid))
    price_bars = spark.createDataFrame(
        out,
        "symbol string, ts timestamp_ntz, open double, high double, low double, close string, volume bigint, "
        "month string, file_id bigint",
    )
    files = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "error")], "file_id bigint, status string")
    return price_bars, files


def _complete(spark, rows):
    return {r["date"]: r["complete"] for r in S.session_summary(*_bars(spark, rows)).collect()}


def test_session_edges(spark):
    d = [DAY + dt.timedelta(days=i) for i in range(5)]
    rows = [
        (d[0], "09:31", "1", "2024-03", 1), (d[0], "15:59", "1", "2024-03", 1),  # first bar missing
        (d[1], "09:30", "1", "2024-03", 1), (d[1], "15:58", "1", "2024-03", 1),  # last bar missing
        (d[2], "09:30", "1", "2024-03", 1), (d[2], "15:59:30", "1", "2024-03", 1),  # last bar at 15:59:30
        (d[3], "09:30", "1", "2024-03", 1), (d[3], "12:00", "1", "2024-03", 1), (d[3], "15:59", "1", "2024-03", 1),
        (d[4], "09:30", "1", "2024-03", 1), (d[4], "15:59", "1", "2024-03", 1), (d[4], "16:00", "1", "2024-03", 1),
    ]
    assert _complete(spark, rows) == {d[0]: False, d[1]: False, d[2]: False, d[3]: True, d[4]: False}


def test_interpolation_example(spark):
    grid = SessionGrid(open_minute=0, n_units=6)
    rows = [(0, None), (1, 1.0), (2, None), (3, None), (4, 4.0), (5, None)]
    gathered = spark.createDataFrame(
        [("AAA", DAY, [(p, "m", 1, None if c is None else str(c), c) for p, c in rows])],
        "symbol string, date date, gathered array<struct<pos:int,month:string,file_id:bigint,close_text:string,close:double>>",
    )
    got = S.densify(gathered, grid.n_units).first()["closes"]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_earlier_month_wins(spark):
    rows = [
        (DAY, "09:30", "10.01", "2024-03", 2),
        (DAY, "09:30", "10.00", "2024-02", 2),
        (DAY, "09:30", "10.02", "2024-02", 3),  # error file: never delivered
        (DAY, "15:59", "11", "2024-03", 1),
    ]
    clean = {r["ts"].time(): r["close"] for r in B.clean_bars(*_bars(spark, rows)).collect()}
    assert clean[dt.time(9, 30)] == 10.0


def _one_sample(spark, closes, wrap=False):
    arr = spark.createDataFrame([("AAA", DAY, [float(c) for c in closes])], "symbol string, date date, closes array<double>")
    return SM.build_samples(arr, wrap=wrap).first()


def test_quantiser_flat_clip_wrap_and_truncation(spark):
    flat = _one_sample(spark, [5.0] * 390)
    assert flat["x"] == [0] * 273 and flat["target"] == 0.0

    # A slow ramp gives a small spread between p1 and p99; the spike at the
    # last input then scales far past the clip (and past a signed byte).
    base = [100.0 + 0.01 * i for i in range(272)] + [400.0]
    tail = [410.0] * 117
    s = _one_sample(spark, base + tail)
    cr = (np.array(base) - 100.0) / 100.0
    p1, p99 = np.percentile(cr, 1), np.percentile(cr, 99)
    want = [max(-21, min(21, math.trunc(11 * c / (p99 - p1)))) for c in cr]
    assert s["x"] == want and s["x"][-1] == 21
    assert s["target"] == 410.0 - 400.0

    t = math.trunc(11 * cr[-1] / (p99 - p1))
    assert t > 127
    w = _one_sample(spark, base + tail, wrap=True)
    assert w["x"][-1] == max(-21, min(21, ((t + 128) % 256) - 128))
    assert w["x"][:-1] == want[:-1]


def test_zero_first_close(spark):
    closes = [0.0, 1.0, 2.0] + [3.0] * 387
    s = _one_sample(spark, closes)
    cr = np.array(closes[:273]) - 0.0
    p1, p99 = np.percentile(cr, 1), np.percentile(cr, 99)
    want = [max(-21, min(21, math.trunc(11 * c / (p99 - p1)))) for c in cr]
    assert s["x"] == want


@pytest.mark.parametrize("n,expected", [(90, 62), (170, 118), (390, 273)])
def test_input_length_uses_binary_doubles(n, expected):
    assert SampleSpec().input_len(n) == expected == int(n * 0.7)


def test_percentile_and_population_std(spark):
    from sessionspark.functions.columns import array_percentile

    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],)], "v array<double>")
    assert abs(df.select(array_percentile(F.col("v"), 0.99)).first()[0] - 3.97) < 1e-12
    feats = SM.sample_features(
        spark.createDataFrame([("AAA", DAY, "train", [1, 2, 3, 4], 0.0)],
                              "symbol string, date date, split string, x array<tinyint>, target double")
    ).first()
    assert abs(feats["std"] - 1.118034) < 1e-6 and feats["mean"] == 2.5
