"""Written tables read back equal to the jobs that compute them."""

import math
import os

from sessionspark.plans import bar_jobs as BJ
from sessionspark.plans import forecast_jobs as FJ
from sessionspark.plans import metric_jobs as MJ
from sessionspark.plans import sample_jobs as SJ
from sessionspark.plans import writers as W


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def test_bars_and_sessions_round_trip(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    out = str(tmp_path / "clean")
    assert _rows(W.write_bar_ingest(spark, d, out)) == _rows(BJ.bar_ingest(spark, d))
    sessions = _rows(W.write_session_clean(spark, d, out))
    assert sessions == _rows(BJ.session_clean(spark, d))
    # A second run touches the same partitions and changes nothing.
    assert _rows(W.write_session_clean(spark, d, out)) == sessions
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {"file_not_ok", "bad_close"}


def test_samples_metrics_and_model_round_trip(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    assert _rows(W.write_session_samples(spark, d, str(tmp_path / "s"))) == _rows(SJ.session_samples(spark, d))
    assert _rows(W.write_float32_export(spark, d, str(tmp_path / "f"))) == _rows(SJ.float32_export(spark, d))
    assert _rows(W.write_metric_log(spark, d, str(tmp_path / "m"))) == _rows(MJ.metric_log_ingest(spark, d))
    report = W.write_train_validate(spark, d, str(tmp_path / "q"))
    assert _rows(report["val_losses"]) == _rows(FJ.quantile_train_validate(spark, d))
    assert _rows(report["model"]) == _rows(FJ.quantile_model(spark, d))
