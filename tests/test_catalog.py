"""Catalogue jobs against their SQL statements, and hand-made edge cases."""

import os

import pytest

from sessionspark.operators import catalog as C
from sessionspark.plans import catalog_jobs as CJ
from sessionspark.plans import catalog_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("symbol_universe", CJ.symbol_universe, Q.SYMBOL_UNIVERSE_SQL),
    ("cache_file_names", CJ.cache_file_names, Q.CACHE_FILE_NAMES_SQL),
    ("fresh_files", CJ.fresh_files, Q.FRESH_FILES_SQL),
    ("backfill_worklist", CJ.backfill_worklist, Q.BACKFILL_WORKLIST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, scale):
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), duck(d), sql)


def test_universe_keeps_nulls_and_order(spark):
    df = spark.createDataFrame(
        [("a", ["X", None, "Y.B"]), ("b", []), ("c", None)], "list_name string, symbols array<string>"
    )
    got = [tuple(r) for r in C.symbol_universe(df).orderBy("list_name", "position").collect()]
    assert got == [("a", 0, "X"), ("a", 1, None), ("a", 2, "Y.B")]


def test_freshness_boundary_and_negative_age(spark):
    rows = [
        (1, "A", "2024-01", "2024-12-22 00:00:00"),  # exactly 10 days old: not fresh at max age 10
        (2, "A", "2024-02", "2024-12-22 00:00:01"),  # just inside
        (3, "A", "2024-03", "2025-01-02 12:00:00"),  # after the as-of time
    ]
    files = spark.createDataFrame(rows, "file_id long, symbol string, month string, t string").selectExpr(
        "file_id", "symbol", "month", "CAST(t AS TIMESTAMP_NTZ) AS fetched_at"
    )
    got = {r["file_id"]: r["age_days"] for r in C.fresh_files(files, "2025-01-01 00:00:00", 10).collect()}
    assert got == {2: 9, 3: -2}
