"""Jobs that test forecasts as they would have been made at the time, and make them for a day in progress."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionspark.config import SampleSpec, SessionGrid
from sessionspark.functions.columns import at_minute
from sessionspark.operators import backtest as BT
from sessionspark.operators import bars as B
from sessionspark.operators import forecast as FC
from sessionspark.operators import linear_quantile as LQ
from sessionspark.operators import samples as SM
from sessionspark.operators import sessions as S
from sessionspark.plans.bar_jobs import session_arrays
from sessionspark.plans.forecast_jobs import rank_by_model
from sessionspark.plans.writers import new_run_id
from sessionspark.session import materialize, work_dir
from sessionspark.sources.tables import read_table

#: Input lengths in minutes: a tenth to seven tenths of the day.
CUTS = (39, 78, 117, 156, 195, 234, 273)


def walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with the forecast that the weeks before it allowed: symbol, date, last_price, target, week, pred."""
    samples = SM.sample_columns(session_arrays(spark, data_dir)).where("input_ok")
    return BT.walk_forward(materialize(samples.select("symbol", "date", "last_price", "target")))


def walk_forward_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coverage and loss per week of the empirical forecaster, trained anew every Monday.

    Writes every forecast (symbol, date, q, pred, target) to a new folder under `out_dir`, by
    default under the shared checkpoint folder, and reports on what it wrote.
    """
    path = os.path.join(out_dir, new_run_id()) if out_dir else work_dir(spark, "walk-forward-forecasts")
    forecasts = FC.forecast_long(walk_forward_forecasts(spark, data_dir))
    forecasts.write.parquet(path)
    return BT.weekly_report(spark.read.schema(forecasts.schema).parquet(path))


def ranking_track_record(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Per week the later move of the best-ranked forecasts against that of all samples."""
    return BT.track_record(materialize(walk_forward_forecasts(spark, data_dir)), top)


def open_session_forecast(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Forecast the sessions of `day` from their bars up to the end of the input part, best first.

    `day` is by default the latest date with bars.  The linear quantile model is trained on all
    samples dated before it and saved to `model_path`, by default a new folder under the shared
    checkpoint folder.  Nothing after the cut of that day is read.  Without an earlier sample there
    is no forecast.
    """
    price_bars, bar_files = read_table(spark, data_dir, "price_bars"), read_table(spark, data_dir, "bar_files")
    if day is None:
        delivered = price_bars.join(B.ok_files(bar_files), "file_id", "left_semi")
        day = delivered.agg(F.to_date(F.max("ts"))).first()[0]
    day = F.lit(day).cast("date")
    whole, spec = SessionGrid(), SampleSpec()
    morning = SessionGrid(whole.open_minute, spec.input_len(whole.n_units), whole.unit_minutes)
    so_far = price_bars.where((F.col("ts") >= at_minute(day, 0)) & (F.col("ts") <= at_minute(day, morning.last_minute)))
    sessions = S.clean_session_arrays(so_far, bar_files, morning)
    # The whole morning is input; what it is trained to foretell hasn't happened yet.
    open_samples = _inputs(sessions, morning, SampleSpec(input_ratio=1.0, target_ratio=1.0))

    past = price_bars.where(F.col("ts") < at_minute(day, 0))
    features = materialize(_inputs(S.clean_session_arrays(past, bar_files), whole, spec))
    model_path = model_path or work_dir(spark, "open-session-model")
    LQ.fit_linear_quantiles(features).save(spark, model_path)
    model = LQ.LinearQuantileModel.load(spark, model_path)
    if not model.n_train:
        open_samples = open_samples.limit(0)
    return rank_by_model(open_samples, model)


def forecast_cut_search(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and validate the linear model with inputs up to each time in CUTS, against plain percentiles.

    skill is the part of the percentiles' validation loss that the model saves.  The model of the
    highest skill is saved under `model_path`, by default a new folder under the shared checkpoint
    folder, in a folder named for its cut.  Without training or validation samples there are no rows.
    """
    grid = SessionGrid()
    sessions = materialize(SM.with_day_split(session_arrays(spark, data_dir)).select("symbol", "date", "split", "closes"))
    results, models = [], {}
    for k in CUTS:
        spec = SampleSpec(input_ratio=(k + 0.5) / grid.n_units)  # k whole steps
        samples = materialize(_inputs(sessions, grid, spec, ("split", "last_price")))
        models[k] = LQ.fit_linear_quantiles(samples.where("split = 'train'"))
        if not models[k].n_train:
            break
        validated = FC.with_forecast(samples.where("split = 'val'"), FC.fit_quantile_model(samples))
        loss = lambda pred: F.avg(FC.mean_of(FC.loss_array(pred, F.col("target"))))
        n, plain, trained = validated.agg(F.count(F.lit(1)), loss(F.col("pred")), loss(models[k].forecast())).first()
        if not n:
            break
        cut = dt.time(*divmod(grid.open_minute + (k - 1) * grid.unit_minutes, 60)).strftime("%H:%M")
        results.append((k, cut, n, plain, trained, 1 - trained / plain if plain else None))
    if results:
        best = max(results, key=lambda r: (-math.inf if r[5] is None else r[5], -r[0]))[0]
        models[best].save(spark, f"{model_path or work_dir(spark, 'cut-search-model')}/cut={best}")
    return spark.createDataFrame(results, "k int, cut string, n bigint, plain_loss double, model_loss double, skill double")


def _inputs(sessions: DataFrame, grid: SessionGrid, spec: SampleSpec, keep: tuple[str, ...] = ("last_price",)) -> DataFrame:
    """Summary features, target and the columns `keep` of every session with a whole input part."""
    columns = SM.sample_columns(sessions, grid, spec).where("input_ok")
    x = SM.quantise(F.col("cr"), F.col("p1"), F.col("p99"), spec.input_len(grid.n_units), spec)
    return SM.sample_features(columns.select("symbol", "date", *keep, "target", x.alias("x")), keep=keep)
