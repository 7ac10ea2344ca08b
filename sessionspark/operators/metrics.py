"""Training-run metric logs: normalisation, learning curves and run decisions.

The raw log holds one row per logged scalar, in logging order, with resumed
runs logging a span of steps again later.  `metric_long` resolves those
repeats (latest logging wins) and splits metric names into title and series;
everything else reads that long table.

Scale notes: every grouping is by run version (and step).  The early stop
follows a run in pieces of bounded length.  The publish gate is a true sequential fold
(the best value moves only when a row fires), so it reads each run's checks in
step order, a batch at a time, and carries only the best value along; rows that
can never fire (at or below the step floor) are filtered out on the JVM side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionspark.functions.columns import is_finite

# Metric names of the two loss series, in the newer and the older naming.
VAL_NAMES = ("loss/val", "val_loss")
TRAIN_NAMES = ("loss/train", "train_loss")

#: Steps of a run that one task follows at a time.
PIECE_STEPS = 50_000


def split_metric_name(name: Column) -> tuple[Column, Column]:
    """(title, series): text before the first '/' and the rest, or the name
    twice when it holds no '/'."""
    has = F.instr(name, "/") > 0
    title = F.when(has, F.substring_index(name, "/", 1)).otherwise(name)
    series = F.when(has, F.regexp_extract(name, r"^[^/]*/([\s\S]*)$", 1)).otherwise(name)
    return title, series


def metric_long(metric_log: DataFrame) -> DataFrame:
    """The long metric table: version, step, title, series, value, logged_at.

    A row with a NULL value logged nothing and is dropped first; NaN and
    infinities stay as values.  Of the rest, the latest logging per (version,
    step, title, series) counts, so `x` and `x/x` are one series.  Ties on
    logged_at are settled by the value so reruns agree.
    """
    title, series = split_metric_name(F.col("metric"))
    return latest_logged(metric_log.where(F.col("value").isNotNull()).withColumns({"title": title, "series": series}))


def latest_logged(long: DataFrame) -> DataFrame:
    """The latest logging of every (version, step, title, series) in long metric rows."""
    latest = long.groupBy("version", "step", "title", "series").agg(F.max(F.struct("logged_at", "value")).alias("w"))
    return latest.select("version", "step", "title", "series", "w.value", "w.logged_at")


def _metric_name(title: Column, series: Column) -> Column:
    return F.when(title == series, title).otherwise(F.concat_ws("/", title, series))


def _log10_positive(v: Column) -> Column:
    return F.when(is_finite(v) & (v > 0), F.log10(v))


def metric_curves(long: DataFrame) -> DataFrame:
    """Training and validation loss per (version, step), with log10 values."""
    name = _metric_name(F.col("title"), F.col("series"))

    def pick(names):
        return F.coalesce(*[F.max(F.when(name == n, F.col("value"))) for n in names])

    losses = long.where(name.isin(*VAL_NAMES, *TRAIN_NAMES)).groupBy("version", "step").agg(
        pick(TRAIN_NAMES).alias("train_loss"), pick(VAL_NAMES).alias("val_loss")
    )
    return losses.select(
        "version", "step", "train_loss", "val_loss",
        _log10_positive(F.col("train_loss")).alias("log_train"),
        _log10_positive(F.col("val_loss")).alias("log_val"),
    )


def val_checks(curves: DataFrame) -> DataFrame:
    """Validation checks with a finite loss: version, step, val_loss."""
    return curves.where(is_finite(F.col("val_loss"))).select("version", "step", "val_loss")


def metric_versions(metric_log: DataFrame) -> DataFrame:
    """Versions present, newest first, with raw row counts and the latest flag.

    The ranking window has no partition, but it runs over one row per run
    version, a table that grows with the number of training runs only.
    """
    counts = metric_log.groupBy("version").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("version"))).cast("int"))
    return ranked.select("version", "n_rows", "rank", (F.col("rank") == 1).alias("is_latest"))


def best_checkpoints(checks: DataFrame, k: int = 3) -> DataFrame:
    """Per version the `k` checks with the lowest loss (ties: smaller step)."""
    w = Window.partitionBy("version").orderBy("val_loss", "step")
    ranked = checks.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("version", "rank", "step", "val_loss")


def early_stop(checks: DataFrame, patience: int | Column = 150, piece_steps: int = PIECE_STEPS) -> DataFrame:
    """Per version: the step where `patience` checks in a row failed to beat
    every earlier loss, and the best loss up to there.  `patience` may be a
    column of `checks`, for runs with settings of their own.

    A check improves when its loss is strictly below the minimum of all
    earlier checks (the first always improves), so the last improving one is
    the first that reached the minimum so far.  wait = checks since then, and
    the stop is the first check with wait = patience.

    A run is followed in pieces of `piece_steps` steps, so no task holds all
    of it: each piece adds one row with its number of checks and its minimum,
    and carries on from the pieces before it.
    """
    patience = patience if isinstance(patience, Column) else F.lit(patience)
    placed = checks.select("version", "step", "val_loss", patience.alias("_patience"), F.floor(F.col("step") / piece_steps).alias("_piece"))
    in_piece = Window.partitionBy("version", "_piece").orderBy("step")
    placed = placed.withColumn("_n", F.row_number().over(in_piece).cast("long"))
    pieces = placed.groupBy("version", "_piece").agg(F.count(F.lit(1)).alias("_size"), F.min(F.struct("val_loss", "_n", "step")).alias("_low"))
    earlier = Window.partitionBy("version").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)

    def moved(low: str) -> Column:
        """A minimum whose position counts from the start of the run."""
        return F.struct(F.col(low)["val_loss"].alias("val_loss"), (F.col(low)["_n"] + F.col("_before")).alias("_n"), F.col(low)["step"].alias("step"))

    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).withColumn("_low", moved("_low"))
    pieces = pieces.select("version", "_piece", "_before", F.min("_low").over(earlier).alias("_earlier_low"))
    upto = in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = placed.withColumn("_low", F.min(F.struct("val_loss", "_n", "step")).over(upto)).join(pieces, ["version", "_piece"])
    seen = seen.withColumn("_best", F.least("_earlier_low", moved("_low")))
    waited = F.col("_n") + F.col("_before") - F.col("_best._n")
    ends = seen.groupBy("version").agg(
        F.min(F.when(waited >= F.col("_patience"), F.struct("step", "_best"))).alias("_stop"),
        F.max_by("_best", "step").alias("_last"),
    )
    best = F.coalesce("_stop._best", "_last")
    return ends.select(
        "version", F.col("_stop.step").alias("stop_step"), best["step"].alias("best_step"), best["val_loss"].alias("best_loss")
    )


PUBLISH_SCHEMA = "version bigint, step bigint, val_loss double, best_before double"


def publish_fold(steps: np.ndarray, losses: np.ndarray, interval: int,
                 best: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
    """Run the publish gate over one run's checks in step order.

    Returns (fired mask, best before each row).  `best` is the value published
    before the first row and moves to min(best, loss) only on a fired row.
    """
    fired = np.zeros(len(steps), dtype=bool)
    before = np.full(len(steps), best)
    for i in range(len(steps)):
        before[i] = best
        if best > 1.05 * losses[i] or steps[i] % interval == 0:
            fired[i] = True
            best = min(best, losses[i])
    return fired, before


def publish_gate(checks: DataFrame, floor: int = 1000, interval: int | Column = 500) -> DataFrame:
    """Rows where the publish gate fires, with the best value before each.

    A row fires when step > floor and (best > 1.05 * loss, or step is a
    multiple of `interval`).  Only rows past the floor can fire or change the
    best, so only they reach the per-run fold.  `interval` may be a column of
    `checks`, for runs with settings of their own.
    """

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, best = None, math.inf
        for frame in frames:
            for version, part in frame.groupby("version", sort=False):
                if version != run:
                    run, best = version, math.inf
                losses = part["val_loss"].to_numpy()
                fired, before = publish_fold(part["step"].to_numpy(), losses, part["every"].iloc[0], best)
                best = min(before[-1], losses[-1]) if fired[-1] else before[-1]
                yield part.loc[fired, ["version", "step", "val_loss"]].assign(best_before=before[fired])

    every = interval if isinstance(interval, Column) else F.lit(interval)
    past = checks.where(F.col("step") > floor).select("version", "step", "val_loss", every.alias("every"))
    return past.repartition("version").sortWithinPartitions("version", "step").mapInPandas(fold, PUBLISH_SCHEMA)


def run_settings(runs: DataFrame, patience: int = 150, upload_interval: int = 500) -> DataFrame:
    """version, patience and upload_interval of every run, read from the JSON text `params`.

    A setting that is missing, unreadable or not an integer of at least 1 takes the default.
    """
    params = F.from_json("params", "patience bigint, upload_interval bigint")

    def setting(name: str, default: int) -> Column:
        return F.when(params[name] >= 1, params[name]).otherwise(F.lit(default).cast("bigint")).alias(name)

    return runs.select("version", setting("patience", patience), setting("upload_interval", upload_interval))


def review_runs(settings: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per run of `settings`: where it should have stopped, its best loss up to there
    and what it published, each under the run's own patience and upload interval.

    A run without checks has published nothing and NULL in the other results.  Publishing is
    followed over all checks, also those past the stop.
    """
    own = checks.join(settings, "version")
    last = checks.groupBy("version").agg(F.max("step").alias("last_check_step"))
    published = publish_gate(own, interval=F.col("upload_interval")).groupBy("version").agg(
        F.count(F.lit(1)).alias("n_published"),
        F.max("step").alias("last_published_step"),
        F.max_by("val_loss", "step").alias("last_published_loss"),
    )
    stops = early_stop(own, F.col("patience"))
    rows = settings.join(last, "version", "left").join(stops, "version", "left").join(published, "version", "left")
    return rows.select(
        "version", "patience", "upload_interval", "last_check_step", "stop_step", "best_step", "best_loss",
        F.coalesce("n_published", F.lit(0).cast("bigint")).alias("n_published"),
        "last_published_step", "last_published_loss",
    )


def run_summary(long: DataFrame) -> DataFrame:
    """Per version: final step over all metrics and the last validation and
    training losses (value at the highest step with a value, 0 when none)."""
    name = _metric_name(F.col("title"), F.col("series"))

    def last_of(names):
        return F.coalesce(F.max_by(F.when(name.isin(*names), F.col("value")), F.when(name.isin(*names), F.col("step"))), F.lit(0.0))

    return long.groupBy("version").agg(
        F.max("step").alias("final_step"),
        last_of(VAL_NAMES).alias("last_val_loss"),
        last_of(TRAIN_NAMES).alias("last_train_loss"),
    )
