"""The native session and sample plan against a plain pandas formulation of
the same rules, run per session through `applyInPandas`."""

import math
import os

import numpy as np
import pandas as pd

from sessionspark.operators import bars as B
from sessionspark.plans import sample_jobs as SJ
from sessionspark.sources.tables import read_table

OUT = "symbol string, date date, x array<tinyint>, target double"


def _session_sample(pdf: pd.DataFrame) -> pd.DataFrame:
    """Dedup, completeness, 390-minute grid, pandas interpolation, quantised
    sample and target for one (symbol, date)."""
    pdf = pdf.sort_values(["ts", "month", "file_id", "close_text"], na_position="first")
    pdf = pdf.drop_duplicates("ts", keep="first")
    day = pd.Timestamp(pdf["date"].iloc[0])
    first, last = day + pd.Timedelta(minutes=570), day + pd.Timedelta(minutes=959)
    if pdf["ts"].min() != first or pdf["ts"].max() != last:
        return pd.DataFrame(columns=["symbol", "date", "x", "target"])
    grid = pd.date_range(first, last, freq="1min")
    closes = pdf.set_index("ts")["close"].astype(float).reindex(grid)
    closes = closes.interpolate(method="linear").to_numpy()
    inp = closes[:273]
    if np.isnan(inp).any():
        return pd.DataFrame(columns=["symbol", "date", "x", "target"])
    c0 = inp[0]
    cr = inp - c0 if c0 == 0 else (inp - c0) / c0
    p1, p99 = np.percentile(cr, 1), np.percentile(cr, 99)
    if p99 == p1:
        x = np.zeros(273, dtype=np.int8)
    else:
        x = np.clip(np.trunc(11 * cr / (p99 - p1)), -21, 21).astype(np.int8)
    target = np.nanmax(closes[292:]) - closes[272]
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "date": [pdf["date"].iloc[0]], "x": [x.tolist()],
                         "target": [float(target)]})


def test_native_plan_equals_pandas(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    bars = B.delivered_bars(read_table(spark, d, "price_bars"), read_table(spark, d, "bar_files"))
    want = bars.groupBy("symbol", "date").applyInPandas(_session_sample, OUT).collect()
    got = SJ.session_samples(spark, d).collect()
    w = {(r["symbol"], r["date"]): (list(r["x"]), r["target"]) for r in want}
    g = {(r["symbol"], r["date"]): (list(r["x"]), r["target"]) for r in got}
    assert set(g) == set(w)
    for k in g:
        assert g[k][0] == w[k][0], k
        assert math.isclose(g[k][1], w[k][1], rel_tol=1e-12, abs_tol=1e-9), k
