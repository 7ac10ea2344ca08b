"""Backtests and forecasts for a day in progress: nothing later may change them."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionspark.operators import backtest as BT
from sessionspark.operators.linear_quantile import LinearQuantileModel
from sessionspark.plans import backtest_jobs as BJ
from sessionspark.plans import backtest_sql as Q
from sessionspark.sources.tables import read_table
from tests.compare import assert_same, duck

MONDAY = dt.date(2024, 3, 4)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, tmp_path, scale):
    d = os.path.join(data_root, scale)
    assert_same(BJ.walk_forward_backtest(spark, d, str(tmp_path)), duck(d), Q.WALK_FORWARD_SQL)
    assert_same(BJ.ranking_track_record(spark, d), duck(d), Q.TRACK_RECORD_SQL)
    written = spark.read.parquet(str(tmp_path / "*"))
    assert written.columns == ["symbol", "date", "q", "pred", "target"]


@pytest.fixture(scope="module")
def samples(spark):
    """Five symbols listed one after the other, with many equal targets; made up for the test."""
    dice = np.random.default_rng(5)
    rows = [
        (f"S{s}", MONDAY + dt.timedelta(days=i), float(dice.integers(0, 6)) if i % 2 else float(dice.normal()), 10.0)
        for s in range(5) for i in range(s * 20, 130) if i % 7 < 5
    ]
    return spark.createDataFrame(rows, "symbol string, date date, target double, last_price double")


def test_pooled_history_equals_numpy_over_many_blocks(samples):
    rows = samples.withColumn("week", BT.week_of(F.col("date")))
    weeks = [MONDAY + dt.timedelta(days=7 * i) for i in range(20)]
    got = {r["week"]: r["pooled"] for r in BT.pooled_history(rows, weeks, (0.1, 0.5, 0.9), block_rows=17).collect()}
    history = [(r["date"], r["target"]) for r in rows.collect()]
    assert set(got) == set(weeks[1:])
    for week in weeks[1:]:
        assert got[week] == list(np.percentile([t for day, t in history if day < week], [10, 50, 90]))


def test_later_weeks_change_nothing(samples):
    cut = MONDAY + dt.timedelta(days=63)
    whole = {(r["symbol"], r["date"]): r["pred"] for r in BT.walk_forward(samples).collect()}
    early = {(r["symbol"], r["date"]): r["pred"] for r in BT.walk_forward(samples.where(F.col("date") < cut)).collect()}
    assert early == {key: pred for key, pred in whole.items() if key[1] < cut}
    assert min(key[1] for key in whole) == MONDAY + dt.timedelta(days=7)


def test_coverage_rises_and_small_weeks_agree(samples):
    forecasts = BT.walk_forward(samples)
    for r in BT.track_record(forecasts, top=30).collect():
        assert r["n_picked"] == r["n_scored"] and r["picked_move"] == pytest.approx(r["all_move"], rel=1e-12)
    assert all(r["n_picked"] == 3 for r in BT.track_record(forecasts, top=3).collect())
    long = forecasts.select("date", "target", F.posexplode("pred").alias("i", "pred")).withColumn("q", (F.col("i") + 1) / 10)
    cover = {(r["week"], round(r["q"], 1)): r["coverage"] for r in BT.weekly_report(long).collect()}
    assert all(cover[week, q] <= cover[week, round(q + 0.1, 1)] for week, q in cover if q < 0.9)


def test_no_samples_give_no_forecasts(samples):
    assert BT.walk_forward(samples.limit(0)).count() == 0


def test_open_sessions_ignore_what_comes_later(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    bars = read_table(spark, source, "price_bars")
    days = [r["d"] for r in bars.select(F.to_date("ts").alias("d")).distinct().orderBy("d").collect()]
    day = days[-3]
    cut = dt.datetime.combine(day, dt.time(14, 2))
    folder = str(tmp_path / "cut")
    bars.where(F.col("ts") <= F.lit(cut).cast("timestamp_ntz")).write.parquet(f"{folder}/price_bars.parquet")
    read_table(spark, source, "bar_files").write.parquet(f"{folder}/bar_files.parquet")
    now = BJ.open_session_forecast(spark, folder, model_path=str(tmp_path / "model")).orderBy("rank").collect()
    later = BJ.open_session_forecast(spark, source, day).orderBy("rank").collect()
    assert now == later and [r["rank"] for r in now] == list(range(1, len(now) + 1)) and {r["date"] for r in now} == {day}
    model = LinearQuantileModel.load(spark, str(tmp_path / "model"))
    assert model.n_train > 0 and (model.gap <= 1e-4 * model.train_loss + 1e-9).all()

    # A plain count of the symbols that qualify: bars from 09:30:00 to 14:02:00 exactly.
    ok = {r["file_id"] for r in read_table(spark, source, "bar_files").where("status = 'ok'").collect()}
    times = {}
    for r in spark.read.parquet(f"{folder}/price_bars.parquet").where(F.to_date("ts") == F.lit(day)).collect():
        if r["file_id"] in ok:
            times.setdefault(r["symbol"], []).append(r["ts"])
    whole = {s for s, t in times.items() if min(t).time() == dt.time(9, 30) and max(t) == cut}
    assert {r["symbol"] for r in now} <= whole and len(now) >= 0.9 * len(whole) > 0


def test_first_day_has_no_forecast(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = read_table(spark, d, "price_bars").agg(F.to_date(F.min("ts"))).first()[0]
    assert BJ.open_session_forecast(spark, d, first).count() == 0


def test_cut_search_equals_numpy(spark, data_root, tmp_path):
    from sessionspark.plans import bar_jobs, forecast_jobs, sample_jobs

    d = os.path.join(data_root, "sf0.001")
    found = {r["k"]: r for r in BJ.forecast_cut_search(spark, d, str(tmp_path / "models")).collect()}
    assert sorted(found) == list(BJ.CUTS) and found[39]["cut"] == "10:08" and found[273]["cut"] == "14:02"
    whole = forecast_jobs.pinball_mean(spark, d).first()
    assert (found[273]["n"], found[273]["plain_loss"]) == (whole["n"], pytest.approx(whole["loss"]))

    splits = {(r["symbol"], r["date"]): r["split"] for r in sample_jobs.day_split(spark, d).collect()}
    targets = {"train": {}, "val": {}}
    for r in bar_jobs.session_arrays(spark, d).collect():
        if None not in r["closes"][:39]:
            targets[splits[r["symbol"], r["date"]]].setdefault(r["symbol"], []).append(max(r["closes"][292:]) - r["closes"][38])
    every = [t for ts in targets["train"].values() for t in ts]
    qs = np.arange(1, 10) / 10
    losses = [
        np.maximum((qs - 1) * miss, qs * miss).mean()
        for symbol, ts in targets["val"].items() for t in ts for miss in [t - np.quantile(targets["train"].get(symbol, every), qs)]
    ]
    assert (found[39]["n"], found[39]["plain_loss"]) == (len(losses), pytest.approx(np.mean(losses)))
    best = max(found.values(), key=lambda r: r["skill"])
    assert os.listdir(tmp_path / "models") == [f"cut={best['k']}"]
    assert LinearQuantileModel.load(spark, f"{tmp_path}/models/cut={best['k']}").n_train > 0
