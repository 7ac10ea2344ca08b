"""Metric-log jobs against their SQL statements, and hand-made edge cases."""

import math
import os

import numpy as np
import pytest

from sessionspark.operators import metrics as M
from sessionspark.plans import metric_jobs as MJ
from sessionspark.plans import metric_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("metric_log_ingest", MJ.metric_log_ingest, Q.METRIC_LONG_SQL),
    ("metric_curves", MJ.metric_curves, Q.METRIC_CURVES_SQL),
    ("metric_versions", MJ.metric_versions, Q.METRIC_VERSIONS_SQL),
    ("best_checkpoints", MJ.best_checkpoints, Q.BEST_CHECKPOINTS_SQL),
    ("early_stop", MJ.early_stop, Q.EARLY_STOP_SQL),
    ("publish_gate", MJ.publish_gate, Q.PUBLISH_GATE_SQL),
    ("run_summary", MJ.run_summary, Q.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), duck(d), sql)


def test_metric_name_split(spark):
    df = spark.createDataFrame([("loss/val",), ("learning_rate",), ("a/b/c",), ("/x",)], "metric string")
    t, s = M.split_metric_name(df["metric"])
    got = {r[0]: (r[1], r[2]) for r in df.select("metric", t, s).collect()}
    assert got == {
        "loss/val": ("loss", "val"),
        "learning_rate": ("learning_rate", "learning_rate"),
        "a/b/c": ("a", "b/c"),
        "/x": ("", "x"),
    }


def test_repeats_are_resolved_on_the_split_name(spark):
    rows = [(1, 0, "x", 1.0, 1), (1, 0, "x/x", 2.0, 2), (1, 0, "x", None, 3), (1, 0, "y", None, 1)]
    log = spark.createDataFrame(rows, "version bigint, step bigint, metric string, value double, logged_at int")
    assert [tuple(r) for r in M.metric_long(log).collect()] == [(1, 0, "x", "x", 2.0, 2)]


def test_publish_gate_small_improvement_keeps_best():
    steps = np.array([1001, 1002, 1003, 1500])
    losses = np.array([1.0, 0.97, 0.90, 0.99])
    fired, before = M.publish_fold(steps, losses, 500)
    # 1001 fires from +inf; 0.97 is under 5 % better, so best stays 1.0;
    # 0.90 beats it by more than 5 %; 1500 fires on the interval.
    assert fired.tolist() == [True, False, True, True]
    assert before.tolist() == [math.inf, 1.0, 1.0, 0.90]


def test_early_stop_patience_edge(spark):
    rows = [(1, s, v) for s, v in enumerate([5.0, 4.0, 4.0, 4.5, 3.0, 3.0, 3.0])]
    checks = spark.createDataFrame(rows, "version bigint, step bigint, val_loss double")
    got = M.early_stop(checks, patience=2).collect()[0]
    # 4.0 at step 1 improves; steps 2 and 3 do not, so wait reaches 2 at step 3.
    assert (got["stop_step"], got["best_step"], got["best_loss"]) == (3, 1, 4.0)
    never = M.early_stop(checks, patience=5).collect()[0]
    assert (never["stop_step"], never["best_step"], never["best_loss"]) == (None, 4, 3.0)


def test_review_follows_each_runs_own_settings(spark):
    runs = [
        (1, '{"patience": 2, "upload_interval": 3}'),
        (2, '{"patience": "2", "upload_interval": 0}'),
        (3, "not json"),
        (4, '{"Patience": 2, "upload_interval": 1.5}'),
    ]
    settings = M.run_settings(spark.createDataFrame(runs, "version bigint, params string"))
    assert sorted(tuple(r) for r in settings.collect()) == [(1, 2, 3), (2, 150, 500), (3, 150, 500), (4, 150, 500)]
    losses = [(1001, 1.0), (1002, 0.99), (1003, 2.0), (1004, 2.0), (1005, 0.5)]
    rows = [(v, s, x) for v in (1, 2, 9) for s, x in losses]
    checks = spark.createDataFrame(rows, "version bigint, step bigint, val_loss double")
    got = {r["version"]: tuple(r)[3:] for r in M.review_runs(settings, checks).collect()}
    # Run 1 publishes at 1001 (first), 1002 (a multiple of 3) and 1005 (better and a multiple); it stops at 1004.
    assert got == {
        1: (1005, 1004, 1002, 0.99, 3, 1005, 0.5),
        2: (1005, None, 1005, 0.5, 2, 1005, 0.5),
        3: (None, None, None, None, 0, None, None),
        4: (None, None, None, None, 0, None, None),
    }


def test_review_equals_the_single_decisions(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    review = MJ.training_run_review(spark, d).where("patience = 150").collect()
    stops = {r["version"]: (r["stop_step"], r["best_step"], r["best_loss"]) for r in MJ.early_stop(spark, d).collect()}
    for r in review:
        assert (r["stop_step"], r["best_step"], r["best_loss"]) == stops.get(r["version"], (None, None, None))


@pytest.mark.parametrize("piece", [1, 7, 1000])
def test_early_stop_is_the_same_in_pieces_of_any_length(spark, piece):
    dice = np.random.default_rng(4)
    runs = {v: [(int(s), float(x)) for s, x in zip(np.cumsum(dice.integers(1, 4, 60)), dice.integers(0, 30 - v, 60))] for v in range(12)}
    runs[12] = [(s, 50.0 - s) for s in range(40)]  # never stops
    checks = spark.createDataFrame([(v, s, x) for v, rows in runs.items() for s, x in rows], "version bigint, step bigint, val_loss double")
    want = {}
    for v, rows in runs.items():
        best, wait, stop = (math.inf, None), 0, None
        for step, loss in rows:
            best, wait = ((loss, step), 0) if loss < best[0] else (best, wait + 1)
            if wait == 9:
                stop = step
                break
        want[v] = (stop, best[1], best[0])
    got = {r["version"]: tuple(r)[1:] for r in M.early_stop(checks, 9, piece_steps=piece).collect()}
    assert got == want and len({stop is None for stop, *_ in want.values()}) == 2
