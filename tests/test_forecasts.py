"""Forecast jobs against their SQL statements."""

import os
from collections import Counter

import pytest

from sessionspark.plans import forecast_jobs as FJ
from sessionspark.plans import forecast_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("sample_index", FJ.sample_index, Q.SAMPLE_INDEX_SQL),
    ("quantile_model", FJ.quantile_model, Q.QUANTILE_MODEL_SQL),
    ("quantile_forecast", FJ.quantile_forecast, Q.QUANTILE_FORECAST_SQL),
    ("pinball_raw", FJ.pinball_raw, Q.PINBALL_RAW_SQL),
    ("pinball_per_sample", FJ.pinball_per_sample, Q.PINBALL_PER_SAMPLE_SQL),
    ("pinball_mean", FJ.pinball_mean, Q.PINBALL_MEAN_SQL),
    ("quantile_train_validate", FJ.quantile_train_validate, Q.TRAIN_VALIDATE_SQL),
    ("request_lookup", FJ.request_lookup, Q.REQUEST_LOOKUP_SQL),
    ("batch_epoch_loss", FJ.batch_epoch_loss, Q.BATCH_EPOCH_LOSS_SQL),
    ("worst_sample", FJ.worst_sample, Q.WORST_SAMPLE_SQL),
    ("ood_weight", FJ.ood_weight, Q.OOD_WEIGHT_SQL),
    ("forecast_detail", FJ.forecast_detail, Q.FORECAST_DETAIL_SQL),
    ("forecast_ranking", FJ.forecast_ranking, Q.FORECAST_RANKING_SQL),
    ("forecast_overlay", FJ.forecast_overlay, Q.FORECAST_OVERLAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), duck(d), sql)


NOTEBOOK_CASES = [
    ("notebook_prepare", FJ.notebook_prepare, Q.NOTEBOOK_PREPARE_SQL),
    ("notebook_prepare_minute", FJ.notebook_prepare_minute, Q.NOTEBOOK_MINUTE_SQL),
    ("median_forecast", FJ.median_forecast, Q.MEDIAN_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", NOTEBOOK_CASES, ids=[c[0] for c in NOTEBOOK_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_notebook_matches_sql(spark, data_root, name, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), duck(d), sql)


def test_model_table_round_trip(spark, data_root, tmp_path):
    from sessionspark.operators import forecast as FC

    d = os.path.join(data_root, "sf0.001")
    samples = FJ._samples(spark, d)
    model = FC.fit_quantile_model(samples)
    path = str(tmp_path / "model")
    model.table().write.parquet(path)
    loaded = FC.load_quantile_model(spark.read.parquet(path))
    a = {(r["symbol"], r["date"]): r["pred"] for r in FC.with_forecast(samples, model).collect()}
    b = {(r["symbol"], r["date"]): r["pred"] for r in FC.with_forecast(samples, loaded).collect()}
    assert a == b and loaded.n_global == model.n_global


def test_labels_and_strict_lookup(spark, data_root):
    import pytest as _pytest
    from sessionspark.operators import indexing as IX

    d = os.path.join(data_root, "sf0.01")
    labels = FJ.forecast_labels(spark, d).collect()
    detail = FJ.forecast_detail(spark, d).count()
    assert len(labels) == detail > 0
    r = labels[0]
    assert r["label"].startswith(f"{r['symbol']} on {r['date']:%Y-%m-%d} (downside ")
    assert r["quantile_names"][0] == "P10" and len(r["price_texts"]) == 9
    answers = FJ.request_lookup(spark, d)
    with _pytest.raises(LookupError):
        IX.require_all_found(answers)


def test_batches_cut_every_split_and_average_its_losses(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = FJ.batch_assignment(spark, d, batch_size=100, seed=3).collect()
    index = {(r["split"], r["symbol"], r["date"]): r["idx"] for r in FJ.sample_index(spark, d).collect()}
    assert {(r["split"], r["symbol"], r["date"]) for r in rows} == set(index) and len(rows) == len(index)
    assert all(r["batch_id"] == index[tuple(r)[:3]] // 100 for r in rows if r["split"] == "val")
    train = [(r["symbol"], r["date"], r["batch_id"]) for r in rows if r["split"] == "train"]
    sizes = Counter(batch for *_, batch in train)
    assert sorted(sizes) == list(range(-(-len(train) // 100))) and sorted(sizes.values())[1:] == [100] * (len(sizes) - 1)
    assert sorted(train) != sorted(train, key=lambda r: (r[2], *r[:2]))  # not in order of symbols

    model = {(r["symbol"], r["q"]): r["value"] for r in FJ.quantile_model(spark, d).collect()}
    targets = {(r["symbol"], r["date"]): r["target"] for r in FJ._samples(spark, d).where("split = 'train'").collect()}
    losses = {}
    for symbol, date, batch in train:
        misses = [(q / 10, targets[symbol, date] - next(v for (s, x), v in model.items() if s == symbol and round(x * 10) == q)) for q in range(1, 10)]
        losses.setdefault(batch, []).append(sum(max((q - 1) * e, q * e) for q, e in misses) / 9)
    got = {r["batch_id"]: (r["n"], r["batch_loss"]) for r in FJ.batch_train_loss(spark, d, 100, 3).collect()}
    assert got == {b: (len(x), pytest.approx(sum(x) / len(x))) for b, x in losses.items()}


def test_ranking_skips_no_sample_of_full_length(spark, data_root):
    from pyspark.sql import functions as F
    from sessionspark.operators.forecast import skipped_for_length

    assert FJ.forecast_ranking_skipped(spark, os.path.join(data_root, "sf0.001")).first()[0] == 0
    short = spark.range(5).select(F.array_repeat(F.lit(0), (F.col("id") + 271).cast("int")).alias("x"))
    assert skipped_for_length(short).first()[0] == 4


def test_samples_from_quotes_use_the_last_quote_of_a_minute(spark, data_root, tmp_path):
    """Every minute of a session is quoted twice; made-up prices, the later quote counts."""
    import datetime as dt

    from sessionspark.plans.sample_jobs import resampled_session_samples, session_samples

    minutes = [dt.datetime(2024, 3, 4, 9, 30) + dt.timedelta(minutes=i) for i in range(390)]
    price = lambda i: str(100 + i % 17)
    plain = [("AAA", t, price(i)) for i, t in enumerate(minutes)]
    quotes = [("AAA", t + dt.timedelta(seconds=s), p) for (_, t, _), i in zip(plain, range(390)) for s, p in ((5, "1"), (50, price(i)))]
    for name, rows in (("plain", plain), ("quotes", quotes)):
        bars = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close string")
        bars.selectExpr("*", "'2024-03' as month", "1L as file_id").write.parquet(f"{tmp_path}/{name}/price_bars.parquet")
        spark.sql("select 1L as file_id, 'ok' as status").write.parquet(f"{tmp_path}/{name}/bar_files.parquet")
    got = resampled_session_samples(spark, f"{tmp_path}/quotes").collect()
    assert len(got) == 1 and got == session_samples(spark, f"{tmp_path}/plain").collect()
