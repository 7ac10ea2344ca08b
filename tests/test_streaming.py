"""Streams and incremental refresh: the stored result equals the batch job
whatever the arrival order, and a restarted run resumes without loss or
double rows."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionspark.plans import bar_jobs as BJ
from sessionspark.plans import metric_jobs as MJ
from sessionspark.streaming import bars as SB
from sessionspark.streaming import metrics as SM
from sessionspark.streaming import store as ST


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _chunked_copy(src_dir, dst_dir, table, n_chunks, order, start=0, stop=None):
    """Copy `table` into `n_chunks` files (a seeded row shuffle, so repeats
    and their winners land in different files) and write chunks
    order[start:stop] in that order."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    rng = np.random.default_rng(11)
    parts = np.array_split(rng.permutation(data.num_rows), n_chunks)
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in order[start:stop]:
        pq.write_table(data.take(sorted(parts[i])), os.path.join(folder, f"chunk_{i:02d}.parquet"))


def _copy_table(src_dir, dst_dir, table):
    pq.write_table(pq.read_table(os.path.join(src_dir, f"{table}.parquet")), os.path.join(dst_dir, f"{table}.parquet"))


@pytest.fixture
def bar_input(tmp_path, data_root):
    src = os.path.join(data_root, "sf0.001")
    data = tmp_path / "data"
    data.mkdir()
    _copy_table(src, data, "bar_files")
    return src, str(data)


def test_bar_stream_late_winners_and_restart(spark, bar_input, tmp_path):
    src, data = bar_input
    order = [3, 2, 1, 0]
    _chunked_copy(src, data, "price_bars", 4, order, 0, 2)
    store = str(tmp_path / "store")
    SB.stream_session_close(spark, data, store, max_files_per_trigger=1)
    _chunked_copy(src, data, "price_bars", 4, order, 2, 4)
    sessions = SB.stream_session_close(spark, data, store, max_files_per_trigger=1)
    assert _rows(sessions) == _rows(BJ.session_clean(spark, src))
    bars = SB.read_clean_bars(spark, os.path.join(store, "bars"))
    assert _rows(bars) == _rows(BJ.bar_ingest(spark, src))


def test_bar_ingest_stream(spark, bar_input, tmp_path):
    src, data = bar_input
    _chunked_copy(src, data, "price_bars", 3, [2, 0, 1])
    got = SB.stream_bar_ingest(spark, data, str(tmp_path / "store"), max_files_per_trigger=1)
    assert _rows(got) == _rows(BJ.bar_ingest(spark, src))


def test_metric_streams_any_order_and_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    data = str(tmp_path / "data")
    order = [4, 0, 3, 1, 2]
    _chunked_copy(src, data, "metric_log", 5, order, 0, 3)
    store = str(tmp_path / "store")
    SM.stream_publish_gate(spark, data, store, max_files_per_trigger=1)
    _chunked_copy(src, data, "metric_log", 5, order, 3, 5)
    got = SM.stream_publish_gate(spark, data, store, max_files_per_trigger=1)
    assert _rows(got) == _rows(MJ.publish_gate(spark, src))
    early = SM.stream_early_stop(spark, data, str(tmp_path / "store2"), max_files_per_trigger=2)
    want = MJ.early_stop(spark, src, patience=150).where("stop_step IS NOT NULL")
    assert _rows(early) == _rows(want)


def test_refresh_equals_rebuild_and_is_idempotent(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01")
    store = str(tmp_path / "store")
    SB.refresh_sessions(spark, src, store, "2024-12-20 00:00:00")
    first = SB.refresh_sessions(spark, src, store, "2100-01-01 00:00:00")
    again = SB.refresh_sessions(spark, src, store, "2100-01-01 00:00:00")
    want = _rows(BJ.session_clean(spark, src))
    assert _rows(first) == want
    assert _rows(again) == want


ROWS = "id long, part int"


def _table(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def _read(spark, path):
    return _rows(ST.read_store(spark, path, _table(spark, []).schema, ["part"]))


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_stopped_write_neither_loses_nor_revives_rows(spark, tmp_path, monkeypatch, stop_at):
    """A write stops before or after its rows are complete; what it left never shows, also after newer writes."""
    path = str(tmp_path / "store")
    ST.upsert(_table(spark, [(1, 0), (2, 1)]), path, ["part"])
    from pyspark.sql import DataFrameWriter

    written, plain = [], DataFrameWriter.parquet

    def stopped(self, target, *args, **options):
        written.append(target)
        if len(written) == stop_at:
            os.makedirs(f"{target}/_temporary/0")  # as a killed job leaves it
            raise InterruptedError
        return plain(self, target, *args, **options)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(InterruptedError):
            ST.upsert(_table(spark, [(9, 0), (9, 1)]), path, ["part"])
    assert _read(spark, path) == [(1, 0), (2, 1)]
    ST.upsert(_table(spark, [(3, 0), (4, 2)]), path, ["part"])
    assert _read(spark, path) == [(2, 1), (3, 0), (4, 2)]


def test_a_reader_keeps_the_table_it_started_from(spark, tmp_path):
    path = str(tmp_path / "store")
    ST.upsert(_table(spark, [(1, 0), (2, 1)]), path, ["part"])
    before = ST.read_store(spark, path, _table(spark, []).schema, ["part"])
    ST.upsert(before.withColumn("id", before["id"] + 10).where("part = 0"), path, ["part"])
    assert _rows(before) == [(1, 0), (2, 1)] and _read(spark, path) == [(11, 0), (2, 1)]


def test_a_whole_write_drops_partitions_it_does_not_fill(spark, tmp_path):
    path = str(tmp_path / "store")
    ST.upsert(_table(spark, [(1, 0), (2, 1)]), path, ["part"])
    ST.upsert(_table(spark, [(3, 0)]), path, ["part"], whole=True)
    assert _read(spark, path) == [(3, 0)]
    ST.upsert(_table(spark, []), path, ["part"], whole=True)
    assert _read(spark, path) == []


def test_symbols_have_folders_of_their_own(spark, bar_input, tmp_path, capsys):
    src, _ = bar_input
    store = str(tmp_path / "bars")
    from sessionspark.operators import bars as B
    from sessionspark.sources.tables import read_table

    SB.merge_bars(spark, B.delivered_bars(read_table(spark, src, "price_bars"), read_table(spark, src, "bar_files")), store)
    symbol = BJ.bar_ingest(spark, src).first()["symbol"]
    some = SB.read_clean_bars(spark, store, [symbol])
    assert _rows(some) == _rows(BJ.bar_ingest(spark, src).where(F.col("symbol") == symbol))
    some.explain("formatted")
    filters = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters"))
    assert f"= s.{symbol})" in filters and "dynamicpruning" in filters  # other and replaced folders aren't read
    texts = spark.createDataFrame([("",), (" ",), ("a",), ("A",), ("a/b",), ("a b",), (None,)], "s string")
    assert len({r[0] for r in texts.select(ST.symbol_folder(F.col("s"))).collect()}) == 7


def test_bars_and_sessions_shuffle_once_each(spark, bar_input, tmp_path, monkeypatch, capsys):
    """Each write reads its bars once and deals them once, to the task that writes their partition."""
    src, _ = bar_input
    plans, plain = [], SB.upsert

    def seen(rows, *args, **options):
        rows.explain()
        plans.append((capsys.readouterr().out, options))
        return plain(rows, *args, **options)

    monkeypatch.setattr(SB, "upsert", seen)
    SB.refresh_sessions(spark, src, str(tmp_path / "store"), "2100-01-01 00:00:00")
    assert len(plans) == 2
    for plan, options in plans:
        assert plan.count("Exchange hashpartitioning(bar_month") == 1 and options == {"together": True}
        assert "Union" not in plan
    sessions = plans[1][0]
    assert "Sort [bar_month" in sessions[sessions.index("Generate"):]  # sorts sessions, not their minutes
