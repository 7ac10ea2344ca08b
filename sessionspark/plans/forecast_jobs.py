"""Forecast jobs: sample indexes, the empirical quantile model, losses and
forecast reports.  The samples are materialised once per job in the shared
checkpoint folder, because the model fit reads them several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.config import SampleSpec, SessionGrid
from sessionspark.operators import forecast as FC
from sessionspark.operators import indexing as IX
from sessionspark.operators import linear_quantile as LQ
from sessionspark.operators import notebook as NB
from sessionspark.operators.bars import resampled_bars
from sessionspark.plans.bar_jobs import bar_ingest
from sessionspark.operators import samples as SM
from sessionspark.operators.sessions import clean_session_arrays
from sessionspark.plans.bar_jobs import session_arrays
from sessionspark.session import materialize, work_dir
from sessionspark.sources.tables import read_table

def _samples(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """symbol, date, split and target of every sample, and the columns named in `more`: x
    (quantised inputs), last_price or closes (the whole day).

    The samples are stored on the way, and what a stored table holds is written whether it is
    read or not, so a job names what it needs.
    """
    grid, spec = SessionGrid(), SampleSpec()
    cols = SM.sample_columns(SM.with_day_split(session_arrays(spark, data_dir)), grid, spec).where("input_ok")
    x = SM.quantise(F.col("cr"), F.col("p1"), F.col("p99"), spec.input_len(grid.n_units), spec)
    return materialize(cols.withColumn("x", x).select("symbol", "date", "split", "target", *more))

def sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense position of every sample within its split, by (symbol, date)."""
    return IX.sample_index(_samples(spark, data_dir))

def batch_assignment(spark: SparkSession, data_dir: str, batch_size: int = 50000, seed: int = 0) -> DataFrame:
    """Training and validation batches of the samples."""
    return IX.batch_assignment(_samples(spark, data_dir), batch_size, seed).select("split", "symbol", "date", "batch_id")

def request_lookup(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Look-ups by (symbol, date) or by date alone, answered from one split."""
    samples = _samples(spark, data_dir)
    idx = IX.sample_index(samples).where(F.col("split") == split)
    indexed = idx.join(samples.select("symbol", "date", "target"), ["symbol", "date"])
    return IX.request_lookup(read_table(spark, data_dir, "lookup_requests"), indexed)

def quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empirical nine-quantile model table with its global fallback rows."""
    return FC.fit_quantile_model(_samples(spark, data_dir)).table()

def _val_forecasts(spark: SparkSession, data_dir: str, split: str = "val", *more: str) -> DataFrame:
    samples = _samples(spark, data_dir, *more)
    model = FC.fit_quantile_model(samples)
    return FC.with_forecast(samples.where(F.col("split") == split), model)

def quantile_forecast(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Nine quantile forecasts of every sample of `split`, long form."""
    return FC.forecast_long(_val_forecasts(spark, data_dir, split))

def pinball_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinball loss of every validation forecast at every quantile."""
    return FC.pinball_raw(_val_forecasts(spark, data_dir))

def pinball_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pinball loss of every validation sample."""
    return FC.per_sample_loss(_val_forecasts(spark, data_dir)).select("symbol", "date", "loss")

def pinball_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand mean pinball loss over the validation forecasts."""
    return FC.pinball_mean(_val_forecasts(spark, data_dir))

def quantile_train_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on train, report per validation sample its target and mean loss."""
    return FC.per_sample_loss(_val_forecasts(spark, data_dir)).select("symbol", "date", "target", "loss")

def _val_losses_indexed(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    samples = _samples(spark, data_dir, *more)
    model = FC.fit_quantile_model(samples)
    val = FC.per_sample_loss(FC.with_forecast(samples.where(F.col("split") == "val"), model))
    idx = IX.sample_index(samples).where(F.col("split") == "val").select("symbol", "date", "idx")
    return val.join(idx, ["symbol", "date"])

def batch_epoch_loss(spark: SparkSession, data_dir: str, batch_size: int = 50000) -> DataFrame:
    """Validation loss per batch (index order), the epoch loss as the mean of
    batch means, and the plain sample mean."""
    losses = _val_losses_indexed(spark, data_dir).withColumn(
        "batch_id", F.floor(F.col("idx") / batch_size).cast("bigint")
    )
    return FC.batch_losses(losses)

def worst_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation sample with the highest loss, with input and forecast."""
    return FC.worst_sample(_val_losses_indexed(spark, data_dir, "x"))

def ood_weight(spark: SparkSession, data_dir: str, threshold: float = 36.0) -> DataFrame:
    """Norm flag and doubled loss for out-of-distribution inputs, every split."""
    samples = _samples(spark, data_dir, "x")
    model = FC.fit_quantile_model(samples)
    return FC.ood_weight(FC.with_forecast(samples, model), threshold)

def forecast_detail(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Per validation sample: forecast prices, interval and percent errors."""
    return FC.forecast_detail(_val_forecasts(spark, data_dir, split, "last_price")).drop("prices")


def forecast_labels(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Display texts of every validation forecast: option label with its
    performance, last price, median, interval, changes and per-quantile texts."""
    f = _val_forecasts(spark, data_dir, split, "last_price")
    return FC.forecast_labels(FC.forecast_detail(f), FC.performance(f))

def forecast_ranking(spark: SparkSession, data_dir: str, split: str = "val", top: int = 15) -> DataFrame:
    """The 15 validation samples with the best forecast performance."""
    return FC.rank_forecasts(_val_forecasts(spark, data_dir, split, "x", "last_price"), top=top)

def forecast_ranking_skipped(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """How many samples the ranking skipped for a wrong input length."""
    return FC.skipped_for_length(_val_forecasts(spark, data_dir, split, "x"))

def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series per look-up: the day, the input part, the actual price and
    the nine quantile price forecasts at the target position."""
    model = FC.fit_quantile_model(_samples(spark, data_dir))
    requests = read_table(spark, data_dir, "lookup_requests")
    req = requests.where(F.col("symbol").isNotNull()).select(
        "request_id", IX.normalise_symbol(F.col("symbol")).alias("symbol"), F.col("session_date").alias("date")
    )
    # Only the bars of the days asked for are read into sessions again.
    bars = read_table(spark, data_dir, "price_bars").withColumn("date", F.to_date("ts")).join(req, ["symbol", "date"], "left_semi")
    asked = SM.sample_columns(clean_session_arrays(bars, read_table(spark, data_dir, "bar_files"))).where("input_ok")
    f = FC.with_forecast(asked.select("symbol", "date", "closes", "last_price", "target"), model)
    return FC.overlay_series(req.join(f, ["symbol", "date"]))

def batch_train_loss(spark: SparkSession, data_dir: str, batch_size: int = 50000, seed: int = 0) -> DataFrame:
    """Mean per-sample loss of the model over each shuffled training batch."""
    samples = _samples(spark, data_dir)
    model = FC.fit_quantile_model(samples)
    losses = FC.per_sample_loss(FC.with_forecast(samples.where(F.col("split") == "train"), model))
    batches = IX.batch_assignment(samples, batch_size, seed).where(F.col("split") == "train")
    joined = losses.join(batches.select("symbol", "date", "batch_id"), ["symbol", "date"])
    return joined.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("batch_loss"))



def notebook_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook samples: union-of-times grid, filled, split 60/20/20, raw
    closes with a point target."""
    return NB.aligned_samples(bar_ingest(spark, data_dir))


def median_forecast(spark: SparkSession, data_dir: str, split: str = "val") -> DataFrame:
    """Median forecast of every notebook sample of `split`, with its loss."""
    samples = materialize(notebook_prepare(spark, data_dir))
    model = FC.fit_quantile_model(samples, quantiles=(0.5,))
    f = FC.with_forecast(samples.where(F.col("split") == split), model).withColumn("pred", F.get("pred", 0))
    e = F.col("target") - F.col("pred")
    return f.select("symbol", "date", "pred", "target", F.greatest(F.lit(-0.5) * e, F.lit(0.5) * e).alias("loss"))


def linear_quantile_fit(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Linear quantile regression of the target on standardised features,
    one row per (q, term) with the achieved training loss."""
    from sessionspark.plans.sample_jobs import sample_features

    features = materialize(sample_features(spark, data_dir).where(F.col("split") == split))
    return LQ.fit_linear_quantiles(features).table(spark)


def vector_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample vector with a trained forecaster passed as a Python
    callable: here the linear quantile model fitted on the training split,
    which computes its features from each vector.  Output: symbol, date,
    split and the nine quantile forecasts."""
    samples = _samples(spark, data_dir, "x")
    features = materialize(SM.sample_features(samples).where(F.col("split") == "train"))
    model = LQ.fit_linear_quantiles(features)
    width = SampleSpec().input_len(SessionGrid().n_units)
    return LQ.score_vectors(samples, lambda x: model.predict(LQ.vector_features(x)), width)


def notebook_prepare_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook samples on minute bars, so that sub-minute quotes don't widen every symbol's grid."""
    return NB.aligned_samples(resampled_bars(read_table(spark, data_dir, "price_bars"), read_table(spark, data_dir, "bar_files")))


def trained_forecast_ranking(spark: SparkSession, data_dir: str, split: str = "val",
                             model_path: str | None = None) -> DataFrame:
    """All samples of `split` ranked by the forecasts of a trained linear quantile model.

    `model_path` names a saved model to score with.  Without one, a model is trained on the
    training split, saved in the shared checkpoint folder and loaded from there.
    """
    samples = _samples(spark, data_dir, "x", "last_price")
    features = materialize(SM.sample_features(samples, keep=("split", "last_price")))
    if model_path is None:
        model_path = work_dir(spark, "linear-quantile-model")
        LQ.fit_linear_quantiles(features.where(F.col("split") == "train")).save(spark, model_path)
    return rank_by_model(features.where(F.col("split") == split), LQ.LinearQuantileModel.load(spark, model_path))


def rank_by_model(features: DataFrame, model: LQ.LinearQuantileModel) -> DataFrame:
    """Every sample with its price forecasts and performance by `model`, ranked by performance.

    `features` hold symbol, date, last_price and the model's features.
    """
    ranked = FC.rank_all(features.select("symbol", "date", "last_price", model.forecast().alias("pred")))
    forecast = FC.price_forecasts(F.col("pred"), F.col("last_price")).alias("forecast")
    return ranked.select("rank", "symbol", "date", "last_price", forecast, "performance")
