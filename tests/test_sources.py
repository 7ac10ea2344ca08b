"""File-layout readers: bar CSV files and per-version metric CSV folders,
built from small hand-made files."""

import os

import pandas as pd

from sessionspark.operators import bars as B
from sessionspark.sources import files as FS


def test_bar_csv_names_and_cleaning(spark, tmp_path):
    rows = pd.DataFrame(
        {
            "timestamp": ["2024-01-02 09:31:00", "2024-01-02 09:30:00", "2024-01-02 09:32:00"],
            "open": [1.0, 1.0, None],
            "high": [1.0, 1.0, 1.0],
            "low": [1.0, 1.0, 1.0],
            "close": [" 10.5", "N/A", ""],
            "volume": [5, 0, None],
        }
    )
    rows.to_csv(tmp_path / "AB.C_1min_2024-01.csv", index=False)
    rows.iloc[:1].to_csv(tmp_path / "XY_1min_2024-02.csv", index=False)
    df = FS.read_bar_csv(spark, str(tmp_path))
    got = sorted((r["symbol"], r["month"], r["bar_interval"], str(r["ts"]), r["close"]) for r in df.collect())
    assert got[0] == ("AB.C", "2024-01", "1min", "2024-01-02 09:30:00", "N/A")
    assert {g[0] for g in got} == {"AB.C", "XY"}
    assert len(got) == 4
    parsed = {str(r["ts"]): r["parsed"] for r in df.select("ts", B.parse_decimal_column("close").alias("parsed")).collect()}
    assert parsed["2024-01-02 09:31:00"] == 10.5
    assert parsed["2024-01-02 09:30:00"] is None


def test_version_metrics(spark, tmp_path):
    for v, rows in ((0, [(0, 1.0, None), (1, 0.9, 1.1)]), (12, [(0, 2.0, 2.5)])):
        os.makedirs(tmp_path / f"version_{v}")
        pd.DataFrame(rows, columns=["step", "train_loss", "val_loss"]).to_csv(
            tmp_path / f"version_{v}" / "metrics.csv", index=False
        )
    long = FS.read_version_metrics(spark, str(tmp_path))
    assert long.count() == 5
    latest = FS.latest_version_metrics(spark, str(tmp_path))
    assert sorted((r["metric"], r["value"]) for r in latest.collect()) == [("train_loss", 2.0), ("val_loss", 2.5)]
    assert FS.read_version_metrics(spark, str(tmp_path / "missing")).count() == 0
    assert FS.read_version_metrics(spark, str(tmp_path), version=0).count() == 3


def test_symbol_with_a_blank_is_read_from_the_file_name(spark, tmp_path):
    from sessionspark.sources.files import read_bar_csv

    (tmp_path / "A B+C_1min_2024-01.csv").write_text("timestamp,open,high,low,close,volume\n2024-01-02 09:30:00,1,1,1,1,1\n")
    assert [r["symbol"] for r in read_bar_csv(spark, str(tmp_path)).collect()] == ["A B+C"]


def test_each_metric_file_is_read_by_its_own_header(spark, tmp_path):
    files = {
        0: "step,train_loss,val_loss\n0,1,2\n1,3,4\n",
        1: "val_loss,train_loss,step\n20,10,0\nval_loss,train_loss,step\n40,30,1\n",  # resumed with its header again
        2: 'loss/val,step,"rate, warm-up"\nNaN,5,0.5\n,6,-inf\n,,7\n',
        3: "",
        4: "step\n0\n",
    }
    for version, text in files.items():
        os.makedirs(tmp_path / f"version_{version}")
        (tmp_path / f"version_{version}" / "metrics.csv").write_text(text)
    os.makedirs(tmp_path / "version_5")
    got = {(r["version"], r["step"], r["metric"]): str(r["value"]) for r in FS.read_version_metrics(spark, str(tmp_path)).collect()}
    assert got == {
        (0, 0, "train_loss"): "1.0", (0, 0, "val_loss"): "2.0", (0, 1, "train_loss"): "3.0", (0, 1, "val_loss"): "4.0",
        (1, 0, "train_loss"): "10.0", (1, 0, "val_loss"): "20.0", (1, 1, "train_loss"): "30.0", (1, 1, "val_loss"): "40.0",
        (2, 5, "loss/val"): "nan", (2, 5, "rate, warm-up"): "0.5", (2, 6, "rate, warm-up"): "-inf",
    }
