"""Laws of the cleaning jobs: cleaning their own output changes nothing."""

import os

from pyspark.sql import functions as F

from sessionspark.operators import bars as B
from sessionspark.operators import sessions as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _as_delivered(df, spark):
    """Re-deliver a clean table as raw bars of one ok file per row."""
    bars = df.select(
        "symbol", "ts", F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), F.col("close").cast("string").alias("close"),
        F.lit(None).cast("bigint").alias("volume"), F.date_format("ts", "yyyy-MM").alias("month"),
        F.lit(1).cast("bigint").alias("file_id"),
    )
    files = spark.createDataFrame([(1, "ok")], "file_id bigint, status string")
    return bars, files


def test_bar_ingest_is_idempotent(spark, data_root):
    from sessionspark.sources.tables import read_table

    d = os.path.join(data_root, "odd")
    once = B.clean_bars(read_table(spark, d, "price_bars"), read_table(spark, d, "bar_files")).cache()
    again = B.clean_bars(*_as_delivered(once, spark))
    cols = ["symbol", "ts", "date", "close"]
    assert _rows(again.select(*cols)) == _rows(once.select(*cols))


def test_session_clean_is_idempotent(spark, data_root):
    from sessionspark.plans import bar_jobs as BJ

    d = os.path.join(data_root, "sf0.01")
    once = BJ.session_clean(spark, d).cache()
    bars, files = _as_delivered(once, spark)
    again = S.explode_sessions(S.clean_session_arrays(bars, files))
    assert _rows(again) == _rows(once)


def test_parse_decimal_edges(spark):
    from sessionspark.functions.columns import parse_decimal

    # Made-up close texts covering what the cast alone would accept wrongly.
    cases = {
        " 12.5 ": 12.5, "+.5": 0.5, "1.": 1.0, "-3e2": -300.0, "1E-2": 0.01,
        "1d": None, "2.5f": None, "0x1p3": None, "NaN": None, "Infinity": None, "-Infinity": None,
        "1e999": None, "": None, "-": None, "N/A": None, "null": None, "1..2": None, "e5": None,
        "1 2": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_decimal(F.col("t"))).collect()}
    assert got == cases
