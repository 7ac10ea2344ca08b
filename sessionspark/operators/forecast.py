"""Empirical quantile forecasts, pinball losses and forecast reports.

The forecaster predicts, for every sample, the nine quantiles of the
training targets of its symbol — or of all training targets when the symbol
has none.  Per-symbol percentiles are computed from each symbol's sorted
targets (one per trading day, so the group is bounded by the calendar); the
global fallback uses the distributed `exact_percentiles`, never one task.

Forecasts travel as an array aligned with the quantile array, so losses and
reports are in-row array expressions after one join of samples to the small
per-symbol model table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionspark.config import QUANTILES
from sessionspark.functions.columns import array_percentile, quantiles_array, safe_div
from sessionspark.operators.indexing import dense_index
from sessionspark.operators.percentiles import exact_percentiles
from sessionspark.session import materialize


@dataclass
class QuantileModel:
    """Per-symbol forecast arrays plus the global fallback.

    per_symbol: DataFrame(symbol, model_pred array<double>, n_train bigint)
    global_pred: the fallback forecast, one value per quantile (None when
    there are no training targets at all); n_global: its sample count.
    """

    quantiles: tuple[float, ...]
    per_symbol: DataFrame
    global_pred: list[float | None]
    n_global: int

    def global_column(self) -> Column:
        return F.array(*[F.lit(v).cast("double") for v in self.global_pred])

    def table(self) -> DataFrame:
        """Long model table: symbol (NULL for the global row), q, value, n_train."""
        spark = self.per_symbol.sparkSession
        qarr = quantiles_array(self.quantiles)
        per = self.per_symbol.select(
            "symbol",
            F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("model_pred").alias("value"))).alias("_i", "_z"),
            "n_train",
        ).select("symbol", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "n_train")
        rows = [(None, float(q), v, int(self.n_global)) for q, v in zip(self.quantiles, self.global_pred)]
        glob = spark.createDataFrame(rows, "symbol string, q double, value double, n_train bigint")
        return per.unionByName(glob)


def load_quantile_model(table: DataFrame) -> QuantileModel:
    """A model from its long table (symbol, q, value, n_train), as written by
    `QuantileModel.table`.  Only the nine global rows reach the driver."""
    per = table.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("q", "value"))), lambda e: e["value"]).alias("model_pred"),
        F.max("n_train").alias("n_train"),
    )
    glob = sorted((r["q"], r["value"], r["n_train"]) for r in table.where(F.col("symbol").isNull()).collect())
    quantiles = tuple(q for q, _, _ in glob)
    n_global = int(glob[0][2]) if glob else 0
    return QuantileModel(quantiles, per, [v for _, v, _ in glob], n_global)


def fit_quantile_model(samples: DataFrame, quantiles=QUANTILES, split: str = "train") -> QuantileModel:
    """Fit the empirical forecaster on the samples of `split`."""
    train = samples.where(F.col("split") == split).select("symbol", "target").where(F.col("target").isNotNull())
    grouped = train.groupBy("symbol").agg(F.sort_array(F.collect_list("target")).alias("_t"))
    per = grouped.select(
        "symbol",
        F.array(*[array_percentile(F.col("_t"), q) for q in quantiles]).alias("model_pred"),
        F.size("_t").cast("bigint").alias("n_train"),
    )
    glob, n_global = exact_percentiles(train, "target", quantiles, with_count=True)
    return QuantileModel(tuple(quantiles), per, glob, n_global)


def with_forecast(samples: DataFrame, model: QuantileModel) -> DataFrame:
    """Add `pred`, the forecast array (quantile order), to every sample."""
    per = model.per_symbol.select("symbol", "model_pred")
    joined = samples.join(per, "symbol", "left")
    return joined.withColumn("pred", F.coalesce(F.col("model_pred"), model.global_column())).drop("model_pred")


def loss_array(pred: Column, target: Column, quantiles=QUANTILES) -> Column:
    """Pinball loss at each quantile: max((q-1)e, q e), e = target - pred."""
    zipped = F.arrays_zip(
        pred.alias("p"), quantiles_array(quantiles).alias("q"), F.array_repeat(target, len(quantiles)).alias("t")
    )
    return F.transform(
        zipped, lambda z: F.greatest((z["q"] - 1.0) * (z["t"] - z["p"]), z["q"] * (z["t"] - z["p"]))
    )


def mean_of(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v) / F.size(arr).cast("double")


def forecast_long(forecasts: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """One row per (sample, q): symbol, date, q, pred, target."""
    qarr = quantiles_array(quantiles)
    rows = forecasts.select(
        "symbol", "date", "target", F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("pred").alias("pred"))).alias("_i", "_z")
    )
    return rows.select("symbol", "date", F.col("_z.q").alias("q"), F.col("_z.pred").alias("pred"), "target")


def pinball_raw(forecasts: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Raw pinball loss per (sample, q)."""
    long = forecast_long(forecasts, quantiles)
    e = F.col("target") - F.col("pred")
    loss = F.greatest((F.col("q") - 1.0) * e, F.col("q") * e)
    return long.select("symbol", "date", "q", loss.alias("loss"))


def per_sample_loss(forecasts: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Add `loss`, the mean pinball loss of each sample over the quantiles."""
    return forecasts.withColumn("loss", mean_of(loss_array(F.col("pred"), F.col("target"), quantiles)))


def pinball_mean(forecasts: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Grand mean loss over all (sample, q) and the sample count (one row)."""
    losses = forecasts.select(F.aggregate(loss_array(F.col("pred"), F.col("target"), quantiles), F.lit(0.0), lambda a, v: a + v).alias("_s"))
    k = float(len(quantiles))
    agg = losses.agg(F.sum("_s").alias("_sum"), F.count(F.lit(1)).alias("n"))
    return agg.select((F.col("_sum") / (F.col("n") * k)).alias("loss"), F.col("n").cast("bigint").alias("n"))


def batch_losses(losses: DataFrame) -> DataFrame:
    """Per batch: n, mean loss; epoch loss = unweighted mean of batch means and
    the plain mean over samples, repeated on every batch row.

    `losses` holds batch_id and loss per sample.  The epoch figures come from
    a window over the batch table, which has one row per batch.
    """
    batches = losses.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("loss").alias("batch_loss"), F.sum("loss").alias("_sum")
    )
    every = Window.partitionBy()
    return batches.select(
        "batch_id",
        "n",
        "batch_loss",
        F.avg("batch_loss").over(every).alias("epoch_loss"),
        (F.sum("_sum").over(every) / F.sum("n").over(every)).alias("sample_mean_loss"),
    )


def worst_sample(losses: DataFrame) -> DataFrame:
    """The sample with the largest loss, ties to the smallest idx; no row
    when there are none.  `losses` holds idx, symbol, date, loss, x, target,
    pred.  A global aggregate keeps one candidate per task before merging."""
    key = F.struct(F.col("loss"), (-F.col("idx")).alias("_neg_idx"))
    best = losses.where(F.col("loss").isNotNull()).agg(
        F.max_by(F.struct("idx", "symbol", "date", "loss", "x", "target", "pred"), key).alias("w")
    )
    return best.where(F.col("w").isNotNull()).select("w.*")


def vector_norm(x: Column) -> Column:
    return F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")))


def ood_weight(forecasts: DataFrame, threshold: float = 36.0, quantiles=QUANTILES) -> DataFrame:
    """Norm of each input vector, the out-of-distribution flag (norm above
    `threshold`) and the loss weighted twice for flagged samples."""
    with_loss = per_sample_loss(forecasts, quantiles).withColumn("norm", vector_norm(F.col("x")))
    ood = F.col("norm") > F.lit(float(threshold))
    return with_loss.select(
        "symbol",
        "date",
        "split",
        "norm",
        ood.alias("ood"),
        F.when(ood, F.col("loss") * 2.0).otherwise(F.col("loss")).alias("weighted_loss"),
    )


def price_forecasts(pred: Column, last: Column) -> Column:
    """Forecast deltas moved to prices: pred(q) + last."""
    z = F.arrays_zip(pred.alias("p"), F.array_repeat(last, F.size(pred)).alias("l"))
    return F.transform(z, lambda e: e["p"] + e["l"])


def forecast_detail(forecasts: DataFrame) -> DataFrame:
    """Per sample: last input price, P10/P50/P90 prices, percent change of the
    lowest and the median price forecast, and each quantile's percent error
    against the actual price.  Divisions by zero give NULL."""
    prices = forecasts.withColumn("_prices", price_forecasts(F.col("pred"), F.col("last_price")))
    prices = prices.withColumn("_actual", F.col("target") + F.col("last_price"))
    last = F.col("last_price")
    n = F.size("_prices")
    median = F.sort_array("_prices")
    median_value = F.when(
        n % 2 == 1, F.get(median, (n / 2).cast("int"))
    ).otherwise((F.get(median, (n / 2 - 1).cast("int")) + F.get(median, (n / 2).cast("int"))) / 2.0)
    err = F.transform(
        F.arrays_zip(F.col("_prices").alias("p"), F.array_repeat(F.col("_actual"), n).alias("a")),
        lambda e: F.when(e["a"] != 0, F.lit(100.0) * (e["p"] - e["a"]) / e["a"]),
    )
    return prices.select(
        "symbol",
        "date",
        last.alias("last"),
        F.get("_prices", 0).alias("p10"),
        F.get("_prices", 4).alias("p50"),
        F.get("_prices", 8).alias("p90"),
        safe_div(F.lit(100.0) * (F.array_min("_prices") - last), last).alias("min_change_pct"),
        safe_div(F.lit(100.0) * (median_value - last), last).alias("median_change_pct"),
        err.alias("err_pct"),
        F.col("_prices").alias("prices"),
    )


def performance(forecasts: DataFrame) -> DataFrame:
    """Add `performance` = (lowest price forecast - last) / max(0.1, last)."""
    prices = price_forecasts(F.col("pred"), F.col("last_price"))
    perf = (F.array_min(prices) - F.col("last_price")) / F.greatest(F.lit(0.1), F.col("last_price"))
    return forecasts.withColumn("performance", perf)


def rank_forecasts(forecasts: DataFrame, input_len: int = 273, top: int = 15) -> DataFrame:
    """The `top` samples by forecast performance (ties: date, then symbol).

    Samples whose input length differs from `input_len` are skipped.  The
    limit is the report itself: Spark keeps the best `top` rows per task and
    merges them (TakeOrderedAndProject), so nothing else is gathered.
    """
    ok = forecasts.where(F.size("x") == input_len)
    best = performance(ok).orderBy(F.desc("performance"), F.asc("date"), F.asc("symbol")).limit(top)
    w = Window.orderBy(F.desc("performance"), F.asc("date"), F.asc("symbol"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "date", "performance", "last_price")


def rank_all(forecasts: DataFrame, blocks: int = 256) -> DataFrame:
    """Every forecast with its `performance` and `rank`, 1 the best (ties: date, then symbol).

    Ranks are counted in ranges of performance that hold about equal shares of the rows, so no
    task sorts them all.
    """
    scored = materialize(performance(forecasts))
    cuts = sorted(set(scored.approxQuantile("performance", [i / blocks for i in range(1, blocks)], 0.25 / blocks)))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("performance"))) if cuts else F.lit(0)
    order = [F.desc("performance"), F.asc("date"), F.asc("symbol")]
    placed = dense_index(scored.withColumn("_all", F.lit(0)), ["_all"], above, order, "rank")
    return placed.withColumn("rank", F.col("rank") + 1).drop("_all")


def skipped_for_length(forecasts: DataFrame, input_len: int = 273) -> DataFrame:
    """How many samples the ranking skips for a wrong input length (one row)."""
    return forecasts.agg(F.count_if(F.size("x") != input_len).alias("n_skipped"))


def forecast_labels(details: DataFrame, ranked: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Display texts of every forecast detail row.

    `details` comes from `forecast_detail` with the raw price forecasts in
    `prices`; `ranked` holds symbol, date, performance.  The option label
    text names the symbol, the date and the downside.
    """
    names = F.array(*[F.lit(f"P{int(q * 100)}") for q in quantiles])
    joined = details.join(ranked.select("symbol", "date", "performance"), ["symbol", "date"], "left")
    return joined.select(
        "symbol",
        "date",
        F.format_string("%s on %s (downside %.2f%%)", F.col("symbol"), F.date_format("date", "yyyy-MM-dd"),
                        F.col("performance") * 100).alias("label"),
        F.format_string("$%.2f", F.col("last")).alias("last_text"),
        F.format_string("$%.2f", F.col("p50")).alias("median_text"),
        F.format_string("$%.2f - $%.2f", F.col("p10"), F.col("p90")).alias("interval_text"),
        F.format_string("%.2f%%", F.col("min_change_pct")).alias("min_change_text"),
        F.format_string("%.2f%%", F.col("median_change_pct")).alias("median_change_text"),
        names.alias("quantile_names"),
        F.transform("prices", lambda p: F.format_string("$%.2f", p)).alias("price_texts"),
        F.transform("err_pct", lambda e: F.format_string("%.1f%%", e)).alias("error_texts"),
    )


def overlay_series(matched: DataFrame, grid_n: int = 390, input_len: int = 273, target_pos: int = 292,
                   quantiles=QUANTILES) -> DataFrame:
    """Long chart rows (request_id, series, pos, value) for matched look-ups:
    'day' over the whole grid, 'input' over the input part, 'actual' and one
    'qNN' row per quantile at the target position, in prices."""
    labels = F.array(*[F.lit(f"q{int(round(q * 100))}") for q in quantiles])
    closes = F.col("closes")
    day = F.transform(closes, lambda c, i: F.struct(F.lit("day").alias("series"), i.alias("pos"), c.alias("value")))
    inp = F.transform(
        F.slice(closes, 1, input_len), lambda c, i: F.struct(F.lit("input").alias("series"), i.alias("pos"), c.alias("value"))
    )
    actual = F.array(
        F.struct(F.lit("actual").alias("series"), F.lit(target_pos).alias("pos"), (F.col("target") + F.col("last_price")).alias("value"))
    )
    qs = F.transform(
        F.arrays_zip(labels.alias("s"), price_forecasts(F.col("pred"), F.col("last_price")).alias("v")),
        lambda z: F.struct(z["s"].alias("series"), F.lit(target_pos).alias("pos"), z["v"].alias("value")),
    )
    rows = matched.select("request_id", F.inline_outer(F.concat(day, inp, actual, qs)))
    return rows.select("request_id", "series", F.col("pos").cast("int").alias("pos"), "value")
