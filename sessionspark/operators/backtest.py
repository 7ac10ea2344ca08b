"""Forecasts that only know earlier weeks, and what they would have been worth.

The empirical forecaster is trained anew every Monday on all samples dated before it: per symbol
the percentiles of its targets, and for a symbol without any those of all symbols.  The history
grows from week to week and is read once, not once a week:

* A symbol's own history is one row per trading day, so a symbol is one group.  Its targets are
  kept sorted while the weeks pass.
* The history of all symbols has no such bound.  Its targets are sorted into blocks of about equal
  size.  Counts per block and week tell which block holds a wanted order statistic of a week, and
  only there are targets compared.  The driver sees nothing but the list of weeks.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionspark.config import QUANTILES
from sessionspark.functions.columns import lerp, lerp_value
from sessionspark.session import materialize

BLOCK_ROWS = 20_000


def week_of(date: Column) -> Column:
    """The Monday on or before `date`."""
    return F.date_sub(F.next_day(date, "MO"), 7)


def percentiles_of(history: list[float], quantiles) -> list[float] | None:
    """Percentiles of an ascending list, interpolated at q * (n - 1); None when it is empty."""
    if not history:
        return None
    found = []
    for q in quantiles:
        at = q * (len(history) - 1)
        k = int(at)
        found.append(lerp_value(history[k], history[min(k + 1, len(history) - 1)], at - k))
    return found


def own_history(samples: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Add `pred`, the percentiles of the symbol's targets in earlier weeks, NULL without any."""

    def pass_weeks(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date", ignore_index=True)
        history: list[float] = []
        found = []
        for _, targets in frame.groupby("week", sort=False)["target"]:
            found += [percentiles_of(history, quantiles)] * len(targets)
            for target in targets:
                insort(history, target)
        return frame.assign(pred=pd.Series(found, dtype=object))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in samples.schema.fields)
    return samples.groupBy("symbol").applyInPandas(pass_weeks, f"{schema}, pred array<double>")


def pooled_history(samples: DataFrame, weeks: list, quantiles=QUANTILES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each of `weeks`, `pooled`: the percentiles of all targets dated before it.

    Weeks without an earlier target have no row.
    """
    blocks = samples.count() // block_rows + 1
    # Date and symbol only spread equal targets over blocks.
    dealt = samples.repartitionByRange(blocks, "target", "date", "symbol")
    placed = materialize(dealt.select(F.spark_partition_id().alias("block"), F.unix_date("week").alias("week"), "target"))
    wanted = np.array(sorted((week - pd.Timestamp(0).date()).days for week in weeks))

    def earlier(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("week")
        counts = np.append(0, frame["count"].cumsum())
        n = counts[np.searchsorted(frame["week"], wanted)]
        return pd.DataFrame({"block": frame["block"].iloc[0], "week": wanted, "n": n})

    counts = placed.groupBy("block", "week").count().groupBy("block").applyInPandas(earlier, "block int, week int, n long")
    in_week = Window.partitionBy("week")
    before = in_week.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("total", F.sum("n").over(in_week))
    spot = F.array(*[F.lit(float(q)) for q in quantiles])
    spots = counts.where("n > 0").select("*", F.posexplode(F.transform(spot, lambda q: q * (F.col("total") - 1))).alias("i", "at"))
    low = F.floor("at")
    ranks = F.array_distinct(F.array(low, F.least(low + 1, F.col("total") - 1)))
    ranks = spots.select("block", "week", "i", "at", F.explode(ranks).alias("rank"), "before", "n")
    inside = ranks.where("rank >= before and rank < before + n").withColumn("inner", F.col("rank") - F.col("before"))

    def pick(rows: pd.DataFrame, ranks: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("target")
        targets, weeks = rows["target"].to_numpy(), rows["week"].to_numpy()
        parts = [part.assign(value=targets[weeks < week][part["inner"]]) for week, part in ranks.groupby("week")]
        return pd.concat(parts)[["week", "i", "at", "rank", "value"]] if parts else pd.DataFrame({"week": []})

    needed = placed.join(inside.select("block").distinct(), "block", "left_semi")
    picked = needed.groupBy("block").cogroup(inside.groupBy("block")).applyInPandas(pick, "week int, i int, at double, rank long, value double")
    each = picked.groupBy("week", "i", "at").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    value = lerp(F.col("low"), F.col("high"), F.col("at") - F.floor("at"))
    ordered = each.groupBy("week").agg(F.array_sort(F.collect_list(F.struct("i", value.alias("value")))).alias("values"))
    return ordered.select(F.date_from_unix_date("week").alias("week"), F.transform("values", lambda v: v["value"]).alias("pooled"))


def walk_forward(samples: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Every sample that earlier weeks allow to forecast, with `week` and `pred` in quantile order.

    `samples` hold symbol, date and target, one row per symbol and date, and should be
    materialised; further columns stay.  Samples without a target are left out.
    """
    known = samples.where(F.col("target").isNotNull()).withColumn("week", week_of(F.col("date")))
    own = materialize(own_history(known, quantiles))
    # Only a symbol's first week needs the others' history.
    weeks = [r["week"] for r in own.where("pred is null").select("week").distinct().collect()]
    pooled = pooled_history(known, weeks, quantiles)
    joined = own.join(pooled, "week", "left").withColumn("pred", F.coalesce("pred", "pooled")).drop("pooled")
    return joined.where("pred is not null")


def weekly_report(forecasts: DataFrame) -> DataFrame:
    """Coverage and mean pinball loss per week and quantile of long forecasts (date, q, pred, target)."""
    miss = F.col("target") - F.col("pred")
    return forecasts.groupBy(week_of(F.col("date")).alias("week"), "q").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((miss <= 0.000001).cast("double")).alias("coverage"),
        F.avg(F.greatest((F.col("q") - 1) * miss, F.col("q") * miss)).alias("loss"),
    )


def track_record(forecasts: DataFrame, top: int = 15) -> DataFrame:
    """Per week the mean later move of its `top` best-ranked forecasts, and of all.

    `forecasts` come from `walk_forward` with `last_price`.  Spark keeps the best rows of each week
    in every task before it shuffles them, so a week of any size sends few.
    """
    price = F.greatest(F.lit(0.1), F.col("last_price"))
    moves = forecasts.select("week", "date", "symbol", (F.array_min("pred") / price).alias("performance"), (F.col("target") / price).alias("move"))
    every = moves.groupBy("week").agg(F.count(F.lit(1)).alias("n_scored"), F.avg("move").alias("all_move"))
    order = Window.partitionBy("week").orderBy(F.desc("performance"), "date", "symbol")
    best = moves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    picked = best.groupBy("week").agg(F.count(F.lit(1)).alias("n_picked"), F.avg("move").alias("picked_move"))
    return every.join(picked, "week").select("week", "n_scored", "n_picked", "picked_move", "all_move")
