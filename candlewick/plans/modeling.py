"""Model jobs: inputs, scalers, samples, folds, registry checks, scoring and forecasts.

All start from the universe feature table (:func:`candlewick.plans.refresh.build_feature_table`),
which arrives hash-partitioned by ticker; per-ticker windows here reuse that partitioning.
Inputs used by more than one action are cut from their lineage by writing them to a fresh
folder under the session's checkpoint root (:func:`candlewick.session.materialize`), so the
feature build runs once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import add_trading_days
from candlewick.operators import models as M
from candlewick.operators import walkforward
from candlewick.operators.bars import FINE_TUNE_MIN_ROWS
from candlewick.operators.features import latest_per_ticker
from candlewick.plans import refresh
from candlewick.plans.daily import clean_bars
from candlewick.session import materialize, new_work_dir, table_path
from candlewick.sources import sinks, tables
from candlewick.sources.schemas import FORECAST_MODELS, HORIZONS, MODEL_FEATURES

LINEAR_SPEC = f"linear:steps={M.STEPS},features={M.N_FEATURES}"


def _features(spark: SparkSession, root: str, features: DataFrame | None = None, **params) -> DataFrame:
    """The feature table of ``root``, or ``features`` where a caller has built it already."""
    return features if features is not None else refresh.build_feature_table(spark, root, **params)


def _inputs(spark: SparkSession, root: str, **params) -> DataFrame:
    return materialize(M.model_inputs(_features(spark, root, **params)), "model-inputs")


def model_inputs(spark: SparkSession, root: str, store_dir: str | None = None, **params) -> DataFrame:
    """Store the feature table, read it back with its declared schema, check every model
    column is present (failing with all missing names) and project the model inputs."""
    path = store_dir or new_work_dir(spark, "feature-table")
    sinks.write_feature_table(_features(spark, root, **params), path)
    return M.model_inputs(tables.read_feature_table(spark, path))


def minmax_stats(spark: SparkSession, root: str, **params) -> DataFrame:
    """Pooled scaler bounds of the 25 features and the next-day target."""
    return M.pooled_bounds(M.model_inputs(_features(spark, root, **params)))


def minmax_stats_per_ticker(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per ticker and horizon scaler bounds, for tickers with enough rows to fine-tune."""
    return M.bounds_per_ticker(M.model_inputs(_features(spark, root, **params)), FINE_TUNE_MIN_ROWS)


def _scaled(spark: SparkSession, root: str, **params) -> tuple[DataFrame, DataFrame]:
    inputs = _inputs(spark, root, **params)
    bounds = M.pooled_bounds(inputs)
    return M.scale_pooled(inputs, bounds), bounds


def scaled_features(spark: SparkSession, root: str, **params) -> DataFrame:
    """Every feature row and its next-day target scaled with the pooled bounds."""
    return _scaled(spark, root, **params)[0]


def training_sequences(spark: SparkSession, root: str, gap: int = 1, **params) -> DataFrame:
    """Pooled training samples: 30 scaled rows of one ticker and the target of the row ``gap`` later."""
    scaled, _ = _scaled(spark, root, **params)
    samples = M.sequences(scaled, gap=gap).select("ticker", "time", "x", "y")
    if samples.isEmpty():
        raise ValueError("no training samples: no ticker has more than 30 feature rows")
    return samples


def _sample_keys(scaled: DataFrame, gap: int = 1) -> DataFrame:
    """The rows that label a sample: those with a full window that ends ``gap`` rows earlier."""
    idx = F.row_number().over(M.series_window()) - 1
    return scaled.withColumn("_i", idx).filter(F.col("_i") >= M.STEPS + gap - 1).drop("_i")


def _positions(samples: DataFrame) -> tuple[DataFrame, int]:
    """The samples' places in time order, and their number."""
    positioned = materialize(M.global_positions(samples.select("ticker", "time")), "sample-positions")
    n = positioned.count()
    if n == 0:
        raise ValueError("no training samples")
    return positioned, n


def _folds(samples: DataFrame, k: int = 5) -> DataFrame:
    return M.assign_folds(*_positions(samples), k)


def time_series_folds(spark: SparkSession, root: str, k: int = 5, **params) -> DataFrame:
    """Five expanding time-ordered folds over the pooled samples."""
    scaled, _ = _scaled(spark, root, **params)
    return _folds(_sample_keys(scaled), k)


def latest_feature_window(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per ticker, its last 30 feature rows as an unscaled 30 x 25 window."""
    return _latest_windows(M.model_inputs(_features(spark, root, **params))).select(
        "ticker", "anchor_time", "window")


def _latest_windows(inputs: DataFrame, steps: int = M.STEPS) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(F.col("time").desc())
    last = inputs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= steps)
    g = last.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"), F.max("time").alias("anchor_time"),
        F.sort_array(F.collect_list(F.struct("time", "features"))).alias("_rows"))
    return g.filter(F.col("_n") == steps).withColumn("window", F.transform("_rows", lambda s: s["features"]))


def forecast_anchor(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per ticker, the latest feature row's time and close."""
    return latest_per_ticker(_features(spark, root, **params).select("ticker", "time", "close"))


def _pick_models(models: DataFrame) -> DataFrame:
    """One usable model per (ticker, horizon): the most recently trained."""
    w = Window.partitionBy("ticker", "horizon").orderBy(F.col("trained_at").desc(), F.col("model_id").desc())
    usable = M.usable_models(models)
    return usable.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _ticker_horizons(tickers: DataFrame) -> DataFrame:
    return tickers.select("ticker", F.explode(F.array(*[F.lit(h).cast("int") for h in HORIZONS])).alias("horizon"))


def attach_models(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each forecastable ticker and horizon with its registered model id (NULL if none)."""
    tickers = latest_feature_window(spark, root, **params).select("ticker")
    models = _pick_models(tables.forecast_models(spark, root)).select("ticker", "horizon", "model_id")
    return _ticker_horizons(tickers).join(models, ["ticker", "horizon"], "left")


def model_registry_check(spark: SparkSession, root: str) -> DataFrame:
    """Which registry rows are usable for scoring, and why others are not."""
    return M.registry_problem(tables.forecast_models(spark, root))


def latest_rows(features: DataFrame, steps: int = M.STEPS) -> DataFrame:
    """Each ticker's last ``steps`` feature rows (tickers with fewer are dropped), with
    ``_r`` = 1 on the latest. A per-ticker top-k: Spark plans it as ``WindowGroupLimit``."""
    inputs = features.select("ticker", "time", "close",
                             F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"))
    w = Window.partitionBy("ticker").orderBy(F.col("time").desc())
    last = inputs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= steps)
    return last.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ticker"))).filter(F.col("_n") == steps)


def forecast_long(last: DataFrame, models: DataFrame) -> DataFrame:
    """Per ticker and horizon with a model: prediction at the anchor and its date."""
    scored = M.score_windows(last.select("ticker", "time", "close", "features", "_r"), models).filter(F.col("_r") == 1)
    return scored.select("ticker", "time", "close", "horizon", F.col("prediction").alias("pred"),
                         add_trading_days(F.col("time"), F.col("horizon")).alias("pred_time"))


def forecasts(features: DataFrame, models: DataFrame) -> DataFrame:
    """Wide forecast table: anchor time, ticker, close and (date, value) per horizon.

    The last 30 rows per ticker are cut from the feature lineage once (30 rows a ticker,
    written under the checkpoint root); anchors and predictions both read them.
    """
    last = materialize(latest_rows(features), "latest-windows")
    anchors = last.filter(F.col("_r") == 1).select("ticker", "time", "close")
    long = forecast_long(last, models).select("ticker", "horizon", "pred", "pred_time")
    wide = long.groupBy("ticker").agg(*[
        x for h in HORIZONS for x in (
            F.max(F.when(F.col("horizon") == h, F.col("pred_time"))).alias(f"pred_time_t{h}"),
            F.max(F.when(F.col("horizon") == h, F.col("pred"))).alias(f"pred_target_close_t{h}"))])
    out = anchors.join(wide, "ticker", "left")
    return out.select("time", "ticker", "close",
                      *[c for h in HORIZONS for c in (f"pred_time_t{h}", f"pred_target_close_t{h}")])


def register_models(models: DataFrame, registry_dir: str | None = None) -> DataFrame:
    """Add ``models`` to the registry table in ``registry_dir`` (default: a fresh folder).

    Each row gets a ``model_id``. Returns the rows, with any columns beyond the registry's.
    """
    spark, names = models.sparkSession, FORECAST_MODELS.fieldNames()
    more = [c for c in models.columns if c not in names]
    rows = models.withColumn("model_id", F.xxhash64("ticker", "horizon", "spec", "trained_at")).select(*names, *more)
    rows = materialize(rows, "models")
    path = table_path(registry_dir or new_work_dir(spark, "model-registry"), "forecast_models")
    rows.select(*names).write.mode("append").parquet(path)
    return rows


def forecast_table(spark: SparkSession, root: str, out_dir: str | None = None, registry_dir: str | None = None,
                   **params) -> DataFrame:
    """Forecast each ticker's close 1, 3 and 5 trading days after its latest feature row.

    Models come from the registry in ``registry_dir`` (default: that of ``root``); missing or
    failed ones are skipped. The table is replaced
    at ``out_dir`` (nothing is written when no ticker qualifies) and read back.
    """
    features = _features(spark, root, **params)
    models = _pick_models(tables.forecast_models(spark, registry_dir or root))
    result = forecasts(features, models)
    path = out_dir or new_work_dir(spark, "forecasts")
    if not sinks.write_forecasts(result, path):
        return result.limit(0)
    return spark.read.parquet(path)


def forecast_errors(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each forecast against the clean close recorded on its forecast date."""
    fc = forecasts(_features(spark, root, **params), _pick_models(tables.forecast_models(spark, root)))
    per_h = F.explode(F.array(*[F.struct(F.lit(h).cast("int").alias("horizon"),
                                         F.col(f"pred_time_t{h}").alias("pred_time"),
                                         F.col(f"pred_target_close_t{h}").alias("predicted"))
                                for h in HORIZONS]))
    long = fc.select("ticker", per_h.alias("_h")).select("ticker", "_h.*").filter(F.col("pred_time").isNotNull())
    actual = clean_bars(spark, root).select("ticker", F.col("time").alias("pred_time"), F.col("close").alias("actual"))
    j = long.join(actual, ["ticker", "pred_time"], "left")
    return j.select("ticker", "horizon", "pred_time", "predicted", "actual",
                    (F.col("predicted") - F.col("actual")).alias("error"))


def backtest_linear_models(spark: SparkSession, root: str, **params) -> DataFrame:
    """Error of each ticker's registered model over every 30-row window of its history."""
    inputs = M.model_inputs(_features(spark, root, **params))
    scored = M.score_windows(inputs, _pick_models(tables.forecast_models(spark, root))).na.drop(subset=["prediction"])
    actual = F.col("target_close_t1")
    for h in HORIZONS[1:]:
        actual = F.when(F.col("horizon") == h, F.col(f"target_close_t{h}")).otherwise(actual)
    err = F.col("prediction") - actual
    return scored.groupBy("ticker", "horizon").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))


def _pooled_model(spark: SparkSession, root: str, horizon: int = 1):
    models = tables.forecast_models(spark, root).filter(
        F.col("ticker").isNull() & (F.col("horizon") == horizon) & (F.col("status") == "ok"))
    rows = models.orderBy(F.col("trained_at").desc(), F.col("model_id").desc()).limit(1).collect()
    if not rows:
        raise ValueError(f"no usable pooled model for horizon {horizon}")
    return rows[0]


def _pooled_predictions(scaled: DataFrame, weights: list[float]) -> DataFrame:
    """Scaled-unit prediction of every sample (row with 30 rows before it) from pooled
    weights applied to the already scaled rows before it."""
    df = scaled.withColumn("_dots", M.pooled_block_dots(F.col("x"), weights))
    df = df.withColumn("_i", F.row_number().over(M.series_window()) - 1)
    df = df.withColumn("fitted", M.window_prediction("_dots", F.lit(float(weights[-1])), offset=1))
    return df.filter(F.col("_i") >= M.STEPS).drop("_dots", "_i")


def fold_rmse_pooled(spark: SparkSession, root: str, k: int = 5, **params) -> DataFrame:
    """Per time fold, the pooled model's validation RMSE in price units, and their mean."""
    model = _pooled_model(spark, root, 1)
    scaled, bounds = _scaled(spark, root, **params)
    _, _, ylo, yhi = M.bounds_arrays(bounds)
    preds = _pooled_predictions(scaled, list(model["weights"]))
    folds = _folds(preds.select("ticker", "time"), k).filter(F.col("role") == "validation")
    j = folds.join(preds, ["ticker", "time"])
    err = (M.unscale_value(F.col("fitted"), F.lit(ylo), F.lit(yhi))
           - M.unscale_value(F.col("y"), F.lit(ylo), F.lit(yhi)))
    per_fold = j.groupBy("fold").agg(F.count(F.lit(1)).alias("samples"),
                                     F.sqrt(F.avg(err * err)).alias("rmse"))
    return per_fold.withColumn("mean_rmse", F.avg("rmse").over(Window.partitionBy(F.lit(1))))


def walk_forward_evaluation(spark: SparkSession, root: str, k: int = 5, **params) -> DataFrame:
    """Honest test of a pooled next-day model: each of ``k`` time folds trains from scratch on earlier samples.

    Windows end with the row that is forecast from, as in forecasting. Scaler bounds and model of a fold
    depend on its training samples alone.
    """
    rows = materialize(M.model_inputs(_features(spark, root, **params), keep=("close",)), "model-inputs")
    windows = M.sequences(rows.select("ticker", "time", F.col("features").alias("x"), F.col("target_close_t1").alias("y"), "close"), gap=0)
    places = materialize(M.global_positions(windows.select("ticker", "time")), "sample-positions")
    n = places.count()
    if n <= k:
        raise ValueError(f"{n} samples are too few for {k} folds")
    blocks = places.select("ticker", "time", walkforward.block_at(F.col("position"), n, k).alias("block"))
    return walkforward.evaluate(windows.join(blocks, ["ticker", "time"]), k)


def fine_tune_sequences(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per ticker and horizon samples scaled with the ticker's own bounds (100+ rows)."""
    inputs = M.model_inputs(_features(spark, root, **params))
    whole = Window.partitionBy("ticker")
    df = inputs.withColumn("_n", F.count(F.lit(1)).over(whole)).filter(F.col("_n") >= FINE_TUNE_MIN_ROWS)
    df = df.withColumns({
        "_lo": F.array(*[F.min(F.col("features")[p]).over(whole) for p in range(M.N_FEATURES)]),
        "_hi": F.array(*[F.max(F.col("features")[p]).over(whole) for p in range(M.N_FEATURES)]),
        **{f"_ylo{h}": F.min(f"target_close_t{h}").over(whole) for h in HORIZONS},
        **{f"_yhi{h}": F.max(f"target_close_t{h}").over(whole) for h in HORIZONS},
    })
    per_h = F.explode(F.array(*[F.struct(
        F.lit(h).cast("int").alias("horizon"),
        M.scale_value(F.col(f"target_close_t{h}"), F.col(f"_ylo{h}"), F.col(f"_yhi{h}")).alias("y"))
        for h in HORIZONS]))
    df = df.select("ticker", "time", M.scale_with(F.col("features"), F.col("_lo"), F.col("_hi")).alias("x"),
                   per_h.alias("_h")).select("ticker", "time", "x", "_h.horizon", "_h.y")
    seq = M.sequences(df, keys=("ticker", "horizon"))
    return seq.select("ticker", "horizon", "time", "x", "y")


def fit_linear_pooled_model(spark: SparkSession, root: str, registry_dir: str | None = None,
                            **params) -> DataFrame:
    """Least-squares pooled next-day linear model over all training samples.

    The normal equations are accumulated per partition and summed (their size is fixed by
    the model, 751 x 751, not by the data), solved on the driver, and stored as a pooled
    registry row with the scaler bounds. Returns every sample's fitted value.
    """
    from candlewick.operators.linear import fit_least_squares
    scaled, bounds = _scaled(spark, root, **params)
    lo, hi, ylo, yhi = M.bounds_arrays(bounds)
    samples = M.sequences(scaled).select("x", "y")
    if samples.isEmpty():
        raise ValueError("no training samples")
    weights = fit_least_squares(samples)
    row = [(None, None, 1, LINEAR_SPEC, [float(v) for v in weights], [float(v) for v in lo], [float(v) for v in hi],
            float(ylo), float(yhi), "ok", datetime.now())]
    register_models(spark.createDataFrame(row, FORECAST_MODELS), registry_dir)
    return _pooled_predictions(scaled, list(weights)).select("ticker", "time", "y", "fitted")


