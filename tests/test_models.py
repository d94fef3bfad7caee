import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.functions.columns import add_trading_days
from candlewick.operators import models as M
from candlewick.operators.linear import fit_least_squares
from candlewick.sources.schemas import FORECAST_MODELS


def day(i):
    """Naive timestamp ``i`` days after 2020-01-01."""
    return F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(i.cast("int"))


def test_folds_for_70_samples(spark):
    df = spark.range(70).select(F.lit("T").alias("ticker"), F.col("id").alias("position"),
                                day(F.col("id")).alias("time"))
    folds = M.assign_folds(df, 70).collect()
    starts = {}
    for r in folds:
        if r.role == "validation":
            starts.setdefault(r.fold, []).append(r.time)
    assert [len(v) for _, v in sorted(starts.items())] == [11] * 5
    assert M.fold_plan(70)[0][1:] == (15, 26)
    assert [s for _, s, _ in M.fold_plan(70)] == [15, 26, 37, 48, 59]
    train0 = [r for r in folds if r.fold == 0 and r.role == "train"]
    assert len(train0) == 15


def test_global_positions_follow_time_then_ticker(spark):
    rows = [("B", dt.datetime(2020, 1, 1)), ("A", dt.datetime(2020, 1, 1)), ("A", dt.datetime(2020, 1, 2))]
    df = spark.createDataFrame(rows, "ticker string, time timestamp_ntz")
    got = sorted((r.position, r.ticker) for r in M.global_positions(df).collect())
    assert got == [(0, "A"), (1, "B"), (2, "A")]


@pytest.mark.parametrize("n,samples", [(30, 0), (31, 1), (100, 70)])
def test_sequence_counts(spark, n, samples):
    df = spark.range(n).select(F.lit("T").alias("ticker"), day(F.col("id")).alias("time"),
                               F.array(F.col("id").cast("double")).alias("x"), F.col("id").cast("double").alias("y"))
    seq = M.sequences(df)
    assert seq.count() == samples
    if samples:
        first = seq.orderBy("time").first()
        assert [v[0] for v in first.x] == list(range(30)) and first.y == 30


def test_scaling_example(spark):
    df = spark.createDataFrame([([8.0, 5.0],)], "x array<double>")
    lo = F.array(F.lit(2.0), F.lit(5.0))
    hi = F.array(F.lit(6.0), F.lit(5.0))
    assert df.select(M.scale_with(F.col("x"), lo, hi).alias("s")).first().s == [1.5, 0.0]


def test_trading_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 9, 30),), (dt.datetime(2024, 1, 6),)], "t timestamp_ntz")
    r = df.select(*[add_trading_days(F.col("t"), n).alias(f"d{n}") for n in (1, 3, 5)]).collect()
    assert [r[0].d1.date(), r[0].d3.date(), r[0].d5.date()] == [dt.date(2024, 1, 8), dt.date(2024, 1, 10), dt.date(2024, 1, 12)]
    assert r[0].d1.time() == dt.time(9, 30)
    assert r[1].d1.date() == dt.date(2024, 1, 8)


def test_window_scoring_equals_direct_product(spark):
    rng = np.random.default_rng(11)
    n = 45
    feats = rng.normal(size=(n, M.N_FEATURES))
    w = rng.normal(size=M.N_WEIGHTS)
    lo, hi = feats.min(axis=0), feats.max(axis=0)
    rows = [("T", dt.datetime(2020, 1, 1) + dt.timedelta(days=i), [float(v) for v in feats[i]]) for i in range(n)]
    df = spark.createDataFrame([*rows, ("NONE", *rows[0][1:])], "ticker string, time timestamp_ntz, features array<double>")
    models = spark.createDataFrame(
        [(None, t, 3, "linear", w.tolist(), lo.tolist(), hi.tolist(), 0.0, 1.0, "ok", None) for t in ("T", "OTHER")], FORECAST_MODELS)
    scored = M.score_windows(df, models).orderBy("time").collect()
    assert {(r.ticker, r.horizon) for r in scored} == {("T", 3)}
    got = [r.prediction for r in scored]
    s = (feats - lo) / np.where(hi - lo == 0, 1, hi - lo)
    for i in range(n):
        if i < 29:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(w[-1] + w[:-1] @ s[i - 29:i + 1].reshape(-1), rel=1e-10)


def test_least_squares_laws(spark):
    rng = np.random.default_rng(2)
    n = 900
    x = rng.uniform(size=(n, M.STEPS, M.N_FEATURES))
    x[:, :, 3] = 0.5                       # a constant column: coefficients are not unique
    x[:, :, 5] = -x[:, :, 4]               # an exactly collinear pair
    beta = rng.normal(size=M.STEPS * M.N_FEATURES)
    y = x.reshape(n, -1) @ beta * 0.01 + rng.normal(0, 0.05, n)
    df = spark.createDataFrame([(xi.tolist(), float(yi)) for xi, yi in zip(x, y)], "x array<array<double>>, y double")
    w = fit_least_squares(df.repartition(4))
    fitted = x.reshape(n, -1) @ w[:-1] + w[-1]
    resid = y - fitted
    spread = y.std()
    assert abs(resid.sum()) / n < 1e-8 * spread
    assert np.max(np.abs(x.reshape(n, -1).T @ resid)) / n < 1e-7 * spread
    ref, *_ = np.linalg.lstsq(np.hstack([x.reshape(n, -1), np.ones((n, 1))]), y, rcond=None)
    assert np.allclose(fitted, np.hstack([x.reshape(n, -1), np.ones((n, 1))]) @ ref, atol=1e-6 * spread)


def test_registry_problems(spark):
    # Registry rows made up for this test, some deliberately broken.
    ok = [0.1] * 751
    rows = [
        (1, "AAA", 1, "s", ok, [0.0] * 25, [1.0] * 25, 0.0, 1.0, "ok", dt.datetime(2024, 1, 1)),
        (2, "AAA", 3, "s", [], None, None, None, None, "failed", dt.datetime(2024, 1, 1)),
        (3, "AAA", 5, "s", ok[:-1] + [float("nan")], [0.0] * 25, [1.0] * 25, 0.0, 1.0, "ok", dt.datetime(2024, 1, 1)),
        (4, None, 1, "s", ok, [0.0] * 24, [1.0] * 25, 0.0, 1.0, "ok", dt.datetime(2024, 1, 1)),
        (5, "BBB", 1, "s", ok, [0.0] * 25, [1.0] * 25, None, 1.0, "ok", dt.datetime(2024, 1, 1)),
    ]
    from candlewick.sources.schemas import FORECAST_MODELS, FORECAST_MODELS
    got = {r.model_id: r.problem for r in M.registry_problem(spark.createDataFrame(rows, FORECAST_MODELS)).collect()}
    assert got == {1: None, 2: "failed", 3: "bad_weights", 4: "bad_scaler", 5: "bad_scaler"}


def test_missing_model_columns_are_all_named(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "time_idx double, rsi14 double")
    with pytest.raises(M.MissingColumnsError) as err:
        M.model_inputs(df)
    assert "ceiling_floor" in str(err.value) and "target_close_t5" in str(err.value)
    assert "rsi14" not in str(err.value).split(":", 1)[1]
