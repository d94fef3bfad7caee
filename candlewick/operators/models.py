"""Model inputs, scalers, training samples, time folds and linear scoring.

Windows of 30 feature rows are the model input. Materialising them multiplies the data by 30
(750 doubles a sample), so scoring never does: a linear model's prediction over rows
``i-29..i`` is ``b + sum_r w_r . s_{i-29+r}``, where ``w_r`` is the block of 25 weights for
window row ``r``. Each feature row computes its 30 block dot products once, in NumPy, and the
prediction is a sum over 30 of them: inside the ticker's task where tickers have models of their
own, and by ``lag`` over the per-ticker window for the pooled model. Only the jobs whose output *is* the
samples (``training_sequences``, ``fine_tune_sequences``) build the arrays.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import ship_package
from candlewick.sources.schemas import HORIZONS, MODEL_FEATURES, TARGETS

STEPS = 30
N_FEATURES = len(MODEL_FEATURES)
N_WEIGHTS = STEPS * N_FEATURES + 1


class MissingColumnsError(ValueError):
    """The feature table lacks model columns; the message names every one of them."""


def check_model_columns(df: DataFrame, required=None) -> None:
    """Fail listing every missing feature and target column."""
    required = required or (MODEL_FEATURES + TARGETS)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError("feature table is missing model columns: " + ", ".join(missing))


def model_inputs(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``ticker, time, features`` (the 25 model features as doubles, in order), targets and columns to ``keep``."""
    check_model_columns(features)
    vec = F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES])
    return features.select("ticker", "time", vec.alias("features"), *TARGETS, *keep)


# --- scalers -----------------------------------------------------------------------------------

def _bound_aggregates() -> list[Column]:
    values = [*[F.col("features")[p] for p in range(N_FEATURES)], F.col("target_close_t1")]
    return [f(v).alias(f"{name}{p}") for p, v in enumerate(values) for name, f in (("lo", F.min), ("hi", F.max))]


def pooled_bounds(inputs: DataFrame) -> DataFrame:
    """Min and max of each feature (positions 0..24) and of ``target_close_t1`` (25).

    One global aggregate with map-side partial aggregation; the result has 26 rows.
    """
    names = MODEL_FEATURES + ["target_close_t1"]
    row = inputs.agg(*_bound_aggregates())
    entries = F.array(*[F.struct(F.lit(p).cast("int").alias("position"), F.lit(n).alias("name"),
                                 F.col(f"lo{p}").alias("min_value"), F.col(f"hi{p}").alias("max_value"))
                        for p, n in enumerate(names)])
    return row.select(F.inline(entries))


def bounds_arrays(bounds: DataFrame) -> tuple[list[float], list[float], float, float]:
    """Collect the 26 pooled bounds (a fixed-size result) as feature and target bounds."""
    rows = sorted(bounds.collect(), key=lambda r: r["position"])
    lo = [r["min_value"] for r in rows]
    hi = [r["max_value"] for r in rows]
    return lo[:N_FEATURES], hi[:N_FEATURES], lo[N_FEATURES], hi[N_FEATURES]


def bounds_before(inputs: DataFrame, cuts: list[tuple]) -> list[tuple]:
    """For each of the ascending ``cuts`` (time, ticker): the bounds of all rows before it.

    Rows between two cuts are summarised once and the bounds run over these few summaries, so one
    pass over the data serves all cuts. Each result has the shape of :func:`bounds_arrays`.
    """
    later = [(F.col("time") > t) | ((F.col("time") == t) & (F.col("ticker") >= ticker)) for t, ticker in
             ((F.lit(time).cast("timestamp_ntz"), ticker) for time, ticker in cuts)]
    block = functools.reduce(lambda a, b: a + b, [c.cast("int") for c in later])
    found = {r["block"]: r for r in inputs.groupBy(block.alias("block")).agg(*_bound_aggregates()).collect()}
    out, lo, hi = [], np.full(N_FEATURES + 1, np.inf), np.full(N_FEATURES + 1, -np.inf)
    for i in range(len(cuts)):
        if i in found:
            lo = np.minimum(lo, [found[i][f"lo{p}"] for p in range(N_FEATURES + 1)])
            hi = np.maximum(hi, [found[i][f"hi{p}"] for p in range(N_FEATURES + 1)])
        out.append((lo[:-1].tolist(), hi[:-1].tolist(), float(lo[-1]), float(hi[-1])))
    return out


def _lit_array(values) -> Column:
    return F.array(*[F.lit(None if v is None else float(v)).cast("double") for v in values])


def scale_with(x: Column, lo: Column, hi: Column) -> Column:
    """Element-wise min-max scaling of an array; a zero range divides by 1."""
    return F.transform(x, lambda v, i: (v - lo[i]) / F.when(hi[i] - lo[i] == 0, F.lit(1.0)).otherwise(hi[i] - lo[i]))


def scale_value(y: Column, lo: Column, hi: Column) -> Column:
    rng = hi - lo
    return (y - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def unscale_value(y: Column, lo: Column, hi: Column) -> Column:
    return y * (hi - lo) + lo


def scale_pooled(inputs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scale every row's features and next-day target with the pooled bounds."""
    return scale_rows(inputs, *bounds_arrays(bounds))


def scale_rows(inputs: DataFrame, lo: list[float], hi: list[float], ylo: float, yhi: float) -> DataFrame:
    """Scale every row's features and next-day target with the given bounds."""
    return inputs.select("ticker", "time",
                         scale_with(F.col("features"), _lit_array(lo), _lit_array(hi)).alias("x"),
                         scale_value(F.col("target_close_t1"), F.lit(ylo), F.lit(yhi)).alias("y"))


def bounds_per_ticker(inputs: DataFrame, min_rows: int = 100) -> DataFrame:
    """Per ticker (with at least ``min_rows`` rows) and horizon: feature and target bounds."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for p in range(N_FEATURES):
        aggs += [F.min(F.col("features")[p]).alias(f"lo{p}"), F.max(F.col("features")[p]).alias(f"hi{p}")]
    for h in HORIZONS:
        aggs += [F.min(f"target_close_t{h}").alias(f"ylo{h}"), F.max(f"target_close_t{h}").alias(f"yhi{h}")]
    g = inputs.groupBy("ticker").agg(*aggs).filter(F.col("_n") >= min_rows)
    per_h = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon"), F.col(f"ylo{h}").alias("y_min"),
                               F.col(f"yhi{h}").alias("y_max")) for h in HORIZONS])
    g = g.select("ticker", F.array(*[F.col(f"lo{p}") for p in range(N_FEATURES)]).alias("x_min"),
                 F.array(*[F.col(f"hi{p}") for p in range(N_FEATURES)]).alias("x_max"),
                 F.explode(per_h).alias("_h"))
    return g.select("ticker", "_h.horizon", "x_min", "x_max", "_h.y_min", "_h.y_max")


# --- samples and folds ---------------------------------------------------------------------

def series_window(*keys: str):
    return Window.partitionBy(*(keys or ("ticker",))).orderBy("time")


def sequences(rows: DataFrame, steps: int = STEPS, keys=("ticker",), gap: int = 1) -> DataFrame:
    """Samples ``x`` = the ``x`` arrays of ``steps`` rows (oldest first) and ``y`` = this row's
    ``y``. The last of these rows lies ``gap`` rows before this one; 0 includes this row. Rows
    without enough predecessors give no sample."""
    w = series_window(*keys).rowsBetween(1 - steps - gap, -gap)
    df = rows.withColumn("_seq", F.collect_list("x").over(w))
    return df.filter(F.size("_seq") == steps).withColumn("x", F.col("_seq")).drop("_seq")


def global_positions(samples: DataFrame) -> DataFrame:
    """Position of each sample in ``(time, ticker)`` order, without a one-partition window.

    Samples per time are counted (a table the size of the trading calendar), running
    offsets are taken over that small table, joined back, and the rank of the ticker within
    its time is added.
    """
    per_time = samples.groupBy("time").agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_time.select(
        "time", (F.sum("_c").over(Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.select("time", F.coalesce("_off", F.lit(0)).cast("bigint").alias("_off"))
    rank = F.row_number().over(Window.partitionBy("time").orderBy("ticker")) - 1
    return (samples.join(F.broadcast(offsets), "time")
                   .withColumn("position", F.col("_off") + rank).drop("_off"))


def fold_plan(n: int, k: int = 5) -> list[tuple[int, int, int]]:
    """``(fold, validation_start, validation_end_exclusive)`` for ``n`` samples."""
    m = n // (k + 1)
    return [(j, n - (k - j) * m, n - (k - j) * m + m) for j in range(k)]


def assign_folds(positioned: DataFrame, n: int, k: int = 5) -> DataFrame:
    """One row per (fold, sample) the fold uses, with role ``train`` or ``validation``."""
    plan = fold_plan(n, k)
    folds = F.explode(F.array(*[F.struct(F.lit(j).cast("int").alias("fold"), F.lit(s).alias("s"),
                                         F.lit(e).alias("e")) for j, s, e in plan]))
    df = positioned.select("ticker", "time", "position", folds.alias("_f"))
    df = df.filter(F.col("position") < F.col("_f.e"))
    role = F.when(F.col("position") < F.col("_f.s"), "train").otherwise("validation")
    return df.select(F.col("_f.fold").alias("fold"), "ticker", "time", role.alias("role"))


# --- linear scoring ------------------------------------------------------------------------

def score_windows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """What each ticker's models predict from the 30 rows that end with each of its rows.

    ``rows`` has ticker, time, features and columns to keep; ``models`` are registry rows. Returns a
    row per row and model with horizon and prediction in price units, NULL without 30 rows. Rows
    and models of a ticker meet in one task, so weights travel once a ticker and not with each row.
    """
    ship_package(rows.sparkSession)
    kept = rows.drop("features")
    names = [*kept.columns, "horizon", "prediction"]

    def score(history: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if history.empty or known.empty:
            return pd.DataFrame(columns=names)
        history = history.sort_values("time", ignore_index=True)
        x, n, out = np.stack(history["features"].to_list()).astype("float64"), len(history), []
        for model in known.itertuples():
            lo, width = np.asarray(model.x_min), np.asarray(model.x_max) - np.asarray(model.x_min)
            dots = ((x - lo) / np.where(width == 0, 1.0, width)) @ np.asarray(model.weights)[:-1].reshape(STEPS, -1).T
            scaled = np.full(n, np.nan)
            if n >= STEPS:
                scaled[STEPS - 1:] = model.weights[-1] + sum(dots[r:n - STEPS + 1 + r, r] for r in range(STEPS))
            price = unscale_value(scaled, model.y_min, model.y_max)
            out.append(history.drop(columns="features").assign(horizon=model.horizon, prediction=price))
        return pd.concat(out)[names]

    schema = T.StructType([*kept.schema.fields, T.StructField("horizon", T.IntegerType()), T.StructField("prediction", T.DoubleType())])
    needed = models.select("ticker", "horizon", "weights", "x_min", "x_max", "y_min", "y_max").filter(F.col("ticker").isNotNull())
    return rows.groupBy("ticker").cogroup(needed.groupBy("ticker")).applyInPandas(score, schema)


def pooled_block_dots(x: Column, weights) -> Column:
    """The 30 dot products of each scaled row with the blocks of one model's weights, which travel once per task."""
    blocks = np.asarray(weights[:-1], dtype="float64").reshape(STEPS, N_FEATURES).T

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def dots(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_list()) @ blocks) if len(rows) else [], dtype=object)

    return dots(x)


def window_prediction(dots: str, intercept: Column, keys=("ticker",), offset: int = 0,
                      steps: int = STEPS) -> Column:
    """Linear prediction over the last ``steps`` rows ending ``offset`` rows before this one:
    ``intercept + sum_r dots[row i - offset - (steps - 1 - r)][r]``. NULL when any needed
    row is missing."""
    w = series_window(*keys)
    total = intercept
    for r in range(steps):
        back = offset + steps - 1 - r
        term = F.col(dots)[r] if back == 0 else F.lag(dots, back).over(w)[r]
        total = total + term
    return total


def usable_models(models: DataFrame) -> DataFrame:
    """Registry rows fit for scoring, with a ticker (pooled rows are never attached)."""
    return models.filter(model_problem().isNull() & F.col("ticker").isNotNull())


def model_problem() -> Column:
    """First problem of a registry row, NULL when it is usable for scoring."""
    finite = lambda a: F.forall(a, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    bad_weights = (F.col("weights").isNull() | (F.size("weights") != N_WEIGHTS) | ~finite(F.col("weights")))
    bad_scaler = (F.col("x_min").isNull() | F.col("x_max").isNull()
                  | (F.size("x_min") != N_FEATURES) | (F.size("x_max") != N_FEATURES)
                  | ~F.forall("x_min", lambda v: v.isNotNull()) | ~F.forall("x_max", lambda v: v.isNotNull())
                  | F.col("y_min").isNull() | F.col("y_max").isNull())
    return (F.when(F.col("status").isNull() | (F.col("status") != "ok"), "failed")
             .when(bad_weights, "bad_weights").when(bad_scaler, "bad_scaler"))


def registry_problem(models: DataFrame) -> DataFrame:
    """First problem of each registry row, NULL when it is usable for scoring."""
    return models.select("model_id", "ticker", "horizon", model_problem().alias("problem"))
