"""Trading sessions: completeness test, grid densification and interpolation.

A session is one (symbol, date).  It is complete when its earliest bar is
exactly at the grid open and its latest exactly at the last grid minute;
gaps inside are allowed.  A complete session is densified to the grid and
NULL closes are filled linearly by grid position; leading gaps stay NULL and
trailing gaps hold the last known close.

Plan shape: one shuffle.  Bars group once on (symbol, date); the same
aggregate takes the first and last timestamp and gathers the on-grid bars
(at most one per grid unit and delivery, so the gathered array is bounded by
the grid size, never by the feed rate).  Repeated deliveries, the dense grid
and the interpolation are then resolved inside the row with array functions
in time linear in the grid, so there is no join to a generated grid and no
window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionspark.config import SessionGrid
from sessionspark.functions.columns import (
    at_minute,
    minute_of_day,
    next_elements,
    on_whole_minute,
    previous_elements,
    zip_each,
)
from sessionspark.operators.bars import dedup_first, delivered_bars, spread

SESSION_CLEAN_COLUMNS = ["symbol", "date", "ts", "pos", "close"]


def grid_position(ts: F.Column, grid: SessionGrid) -> F.Column:
    """Grid position of `ts`, or NULL when `ts` is not exactly on the grid."""
    offset = minute_of_day(ts) - grid.open_minute
    on_grid = (
        on_whole_minute(ts)
        & (offset >= 0)
        & (offset <= grid.last_minute - grid.open_minute)
        & (F.pmod(offset, F.lit(grid.unit_minutes)) == 0)
    )
    if grid.unit_minutes == 1:
        return F.when(on_grid, offset)
    return F.when(on_grid, (offset / grid.unit_minutes).cast("int"))


def complete_flag(first_ts: F.Column, last_ts: F.Column, date: F.Column, grid: SessionGrid) -> F.Column:
    return (first_ts == at_minute(date, grid.open_minute)) & (last_ts == at_minute(date, grid.last_minute))


def session_summary(price_bars: DataFrame, bar_files: DataFrame, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Every symbol-day with at least one bar: first and last bar times, bar
    count (NULL closes counted), bars on the grid and the completeness flag.

    Bars are de-duplicated per (symbol, ts) first; the explicit partitioning
    on (symbol, date) serves both the de-duplication and this aggregate, so
    bars shuffle once.
    """
    bars = dedup_first(spread(delivered_bars(price_bars, bar_files), "symbol", "date"))
    out = bars.groupBy("symbol", "date").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count(grid_position(F.col("ts"), grid)).alias("n_grid"),
    )
    return out.select(
        "symbol", "date", "first_ts", "last_ts", "n_bars", "n_grid",
        complete_flag(F.col("first_ts"), F.col("last_ts"), F.col("date"), grid).alias("complete"),
    )


def densify(gathered: DataFrame, n: int) -> DataFrame:
    """Add `closes`, the dense interpolated close array of length `n`, and
    `first_known`, the grid position of the first known close.

    `gathered` carries an array column `gathered` of struct(pos, month,
    file_id, close_text, close) that may hold several deliveries per
    position.  Sorting puts the winning delivery (earliest month, then lowest
    file id, then raw close text with NULL first) first at
    each position; positions whose winning close is not NULL are the known
    points.  Each known point emits the run of positions up to the next known
    point, interpolated as `close + slope * (p - pos)`, and the last one holds
    its close to the end of the grid.

    No lambda reads a column from outside its own arguments: neighbours come
    in through `zip_with` over shifted arrays.  So when the optimizer inlines
    these projections into a filter or a later projection, each array is
    still computed a bounded number of times per row, never per element.
    """
    step1 = gathered.withColumn("_s", F.array_sort("gathered")).drop("gathered")
    s = F.col("_s")
    flagged = F.zip_with(
        s,
        previous_elements(s),
        lambda e, p: F.struct(
            e["pos"].alias("pos"),
            e["close"].alias("close"),
            (e.isNotNull() & (p.isNull() | (p["pos"] != e["pos"]))).alias("first"),
        ),
    )
    known = F.filter(flagged, lambda x: x["first"] & x["close"].isNotNull())
    step2 = step1.withColumn("_known", known).drop("_s")
    kn = F.col("_known")

    def run(e, nxt):
        between = F.transform(
            F.sequence(e["pos"], nxt["pos"] - 1),
            lambda p: e["close"] + (nxt["close"] - e["close"]) / (nxt["pos"] - e["pos"]) * (p - e["pos"]),
        )
        tail = F.array_repeat(e["close"], F.lit(n) - e["pos"])
        return F.when(nxt.isNull(), tail).otherwise(between)

    first_pos = F.get(kn, 0)["pos"]
    lead = F.array_repeat(F.lit(None).cast("double"), first_pos)
    filled = F.concat(lead, F.flatten(F.zip_with(kn, next_elements(kn), run)))
    closes = F.when(F.size(kn) == 0, F.array_repeat(F.lit(None).cast("double"), n)).otherwise(filled)
    return step2.select("*", closes.alias("closes"), first_pos.alias("first_known")).drop("_known")


def gather_sessions(bars: DataFrame, grid: SessionGrid = SessionGrid(), together: bool = False,
                    within: Sequence[str] = ()) -> DataFrame:
    """One row per symbol-day: first/last bar time and the on-grid bars.

    `bars` are delivered bars (repeats allowed) with symbol, ts, date, close,
    close_text, month, file_id; `together` says that each symbol-day lies in
    one partition already.  `within` names further columns that symbol and date
    determine, to group by and keep.
    """
    pos = grid_position(F.col("ts"), grid)
    on_grid = F.when(pos.isNotNull(), F.struct(pos.alias("pos"), "month", "file_id", "close_text", "close"))
    # The on-grid struct is built in a projection of its own: there it runs
    # in generated code, while inputs of `collect_list` (an object-buffer
    # aggregate) would be evaluated row by row by the interpreter.
    # Bars are hash-partitioned on (symbol, date) before the aggregate, so it
    # runs in one final stage: a map-side partial `collect_list` would only
    # copy the same rows into buffers before the same shuffle.
    projected = bars.select(*within, "symbol", "date", "ts", on_grid.alias("_g"))
    if not together:
        projected = spread(projected, "symbol", "date")
    return projected.groupBy(*within, "symbol", "date").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.collect_list("_g").alias("gathered"),
    )


def session_arrays(bars: DataFrame, grid: SessionGrid = SessionGrid(), together: bool = False) -> DataFrame:
    """Complete sessions as arrays: symbol, date, closes (length `n_units`)."""
    g = gather_sessions(bars, grid, together)
    done = g.where(complete_flag(F.col("first_ts"), F.col("last_ts"), F.col("date"), grid))
    return densify(done.select("symbol", "date", "gathered"), grid.n_units).drop("first_known")


def clean_session_arrays(price_bars: DataFrame, bar_files: DataFrame, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Complete, densified sessions of the delivered bars, one row each."""
    return session_arrays(delivered_bars(price_bars, bar_files), grid)


def explode_sessions(arrays: DataFrame, grid: SessionGrid = SessionGrid(), keep: Sequence[str] = ()) -> DataFrame:
    """Session arrays → the clean session table (symbol, date, ts, pos, close), after the columns to `keep`."""
    # The outer form keeps the optimizer from inferring a size filter on
    # `closes` (every array has the grid length, so no row is lost).
    rows = arrays.select(*keep, "symbol", "date", F.posexplode_outer("closes").alias("pos", "close"))
    ts = at_minute(F.col("date"), F.col("pos") * grid.unit_minutes + grid.open_minute)
    return rows.select(*keep, "symbol", "date", ts.alias("ts"), F.col("pos").cast("int").alias("pos"), "close")


def session_counts(price_bars: DataFrame, bar_files: DataFrame, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Sessions seen, complete and dropped as incomplete (one row)."""
    g = gather_sessions(delivered_bars(price_bars, bar_files), grid)
    complete = complete_flag(F.col("first_ts"), F.col("last_ts"), F.col("date"), grid)
    return g.agg(
        F.count(F.lit(1)).alias("n_seen"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(~complete).alias("n_dropped"),
    )


def step_changes(arrays: DataFrame, grid: SessionGrid = SessionGrid()) -> DataFrame:
    """Minute-to-minute close change and cumulative return per clean-session row.

    diff is 0 at position 0 and NULL when either close is NULL; cum_return
    is (close - c0)/c0, or close - c0 when c0 = 0, NULL when either is NULL.
    """
    closes = F.col("closes")
    indexed = F.transform(closes, lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    diffs = F.zip_with(
        indexed, previous_elements(closes), lambda ci, p: F.when(ci["i"] == 0, F.lit(0.0)).otherwise(ci["c"] - p)
    )
    cum = zip_each(closes, F.get(closes, 0), lambda c, c0: F.when(c0 == 0, c - c0).otherwise((c - c0) / c0))
    rows = arrays.select(
        "symbol", "date", F.posexplode_outer(F.arrays_zip(diffs.alias("diff"), cum.alias("cum_return"))).alias("pos", "z")
    )
    return rows.select(
        "symbol", "date", F.col("pos").cast("int").alias("pos"), F.col("z.diff").alias("diff"),
        F.col("z.cum_return").alias("cum_return"),
    )
