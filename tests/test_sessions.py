"""Bar, session and sample jobs against their SQL statements at a small scale."""

import pytest
from pyspark.sql import functions as F

from sessionspark.operators import bars as B
from sessionspark.plans import bar_jobs as BJ
from sessionspark.plans import forecast_jobs as FJ
from sessionspark.plans import session_sql as R
from sessionspark.plans import sample_jobs as SJ
from tests.compare import assert_same, duck

CASES = [
    ("bar_ingest", BJ.bar_ingest, R.CLEAN_BARS_SQL),
    ("close_coercion", BJ.close_coercion, R.CLOSE_PROFILE_SQL),
    ("bar_quarantine", BJ.bar_quarantine, R.QUARANTINE_SQL),
    ("session_counts", BJ.session_counts, R.SESSION_COUNTS_SQL),
    ("bar_dedup_first", BJ.bar_dedup_first, R.DUPLICATE_DELIVERIES_SQL),
    ("delivery_audit", BJ.delivery_audit, R.DELIVERY_AUDIT_SQL),
    ("bar_resample", BJ.bar_resample, R.MINUTE_BARS_SQL),
    ("complete_sessions", BJ.complete_sessions, R.SESSION_SUMMARY_SQL),
    ("history_coverage", BJ.history_coverage, R.HISTORY_COVERAGE_SQL),
    ("symbol_comovement", BJ.symbol_comovement, R.COMOVEMENT_SQL),
    ("session_clean", BJ.session_clean, R.CLEAN_SESSIONS_SQL),
    ("step_diff", BJ.step_diff, R.STEP_CHANGES_SQL),
    ("day_split", SJ.day_split, R.DAY_SPLIT_SQL),
    ("session_samples", SJ.session_samples, R.QUANTISED_SAMPLES_SQL),
    ("session_samples_wrap", SJ.session_samples_wrap, R.WRAPPED_SAMPLES_SQL),
    ("session_samples_raw", SJ.session_samples_raw, R.RAW_SAMPLES_SQL),
    ("session_return_range", SJ.session_return_range, R.RETURN_RANGES_SQL),
    ("split_summary", SJ.split_summary, R.SPLIT_SUMMARY_SQL),
    ("sample_features", SJ.sample_features, R.SAMPLE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    import os

    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("block", [1, 3, 100])
def test_comovement_equals_numpy_over_blocks(spark, block):
    """Made-up prices with gaps, a flat symbol, one that stands at 0 and one alone on its days."""
    import datetime as dt

    import numpy as np

    from sessionspark.operators.comovement import comovement

    dice = np.random.default_rng(3)
    prices = {}
    for s in range(7):
        for day in range(5):
            if (s + day) % 4:
                closes = (100 + dice.normal(size=30).cumsum()).round(2).tolist()
                prices[f"S{s}", dt.date(2024, 3, 4 + day)] = [None] * (s if day == 2 else 0) + closes[s if day == 2 else 0:]
    prices |= {("FLAT", day): [5.0] * 30 for _, day in list(prices)} | {("ZERO", day): [0.0] * 30 for _, day in list(prices)}
    prices["LONE", dt.date(2024, 4, 1)] = [1.0, 2.0] * 15
    rows = spark.createDataFrame([(s, day, c) for (s, day), c in prices.items()], "symbol string, date date, closes array<double>")
    got = {(r["symbol_a"], r["symbol_b"]): (r["n_days"], r["n"], r["r"]) for r in comovement(rows, block).collect()}

    moves = {}
    for (s, day), c in prices.items():
        for i, (a, b) in enumerate(zip(c, c[1:])):
            if a and b is not None:
                moves.setdefault(s, {})[day, i] = (b - a) / a
    want = {}
    for a in moves:
        for b in moves:
            both = sorted(moves[a].keys() & moves[b].keys())
            if a < b and both:
                x, y = ([moves[s][k] for k in both] for s in (a, b))
                r = pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) if len(set(x)) > 1 < len(set(y)) else None
                want[a, b] = (len({day for day, _ in both}), len(both), r)
    assert got == want and not any("ZERO" in pair or "LONE" in pair for pair in got)


def _minute_bars(spark, days=4, minutes=390):
    """Made-up bars of whole sessions, two quotes a minute, as one ok file delivers them."""
    minute = F.expr("timestamp_ntz'2024-03-04 09:30:00'") + F.expr("make_dt_interval(int(id / 780), 0, int(id % 780 / 2), id % 2 * 20)")
    bars = spark.range(days * minutes * 2).select(
        F.expr("concat('A', id div 1560)").alias("symbol"), minute.alias("ts"), F.col("id").cast("string").alias("close"),
        F.lit("2024-03").alias("month"), F.lit(1).cast("bigint").alias("file_id"),
    )
    return bars, spark.createDataFrame([(1, "ok")], "file_id bigint, status string")


def test_resampling_takes_more_tasks_for_more_bars(spark, monkeypatch):
    bars, files = _minute_bars(spark)
    before = B.resampled_bars(bars, files)
    assert before.count() == 4 * 390
    monkeypatch.setattr(B, "ROWS_A_TASK", 100)
    after = B.resampled_bars(bars, files)
    assert after.rdd.getNumPartitions() == 32
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before.collect()))


@pytest.mark.parametrize("job", [SJ.resampled_session_samples, FJ.notebook_prepare_minute])
def test_jobs_on_resampled_bars_take_more_tasks_too(spark, tmp_path, monkeypatch, capsys, job):
    bars, files = _minute_bars(spark)
    bars.write.parquet(str(tmp_path / "price_bars.parquet"))
    files.write.parquet(str(tmp_path / "bar_files.parquet"))
    monkeypatch.setattr(B, "ROWS_A_TASK", 100)
    result = job(spark, str(tmp_path))
    result.explain()
    assert "date#" in (plan := capsys.readouterr().out) and ", 32), REPARTITION_BY_NUM" in plan
    assert result.count() == (4 if job is SJ.resampled_session_samples else 8)
