"""Time folds of the walk-forward test use earlier samples only. All samples are made up for the test."""

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import walkforward as W
from candlewick.operators.models import N_FEATURES, STEPS

K, SIZE = 3, 40


def samples(spark, change=None):
    rng = np.random.default_rng(2)
    x = rng.normal(size=((K + 1) * SIZE, STEPS, N_FEATURES))
    y = 50 + 3 * x[:, -1, 0] - x[:, -1, 1] + rng.normal(scale=0.01, size=len(x))
    block = np.repeat(np.arange(K + 1), SIZE)
    if change is not None:
        x[block >= change] *= 9
        y[block >= change] -= 400
    rows = pd.DataFrame({"block": block.astype("int32"), "x": [r.tolist() for r in x], "y": y, "close": y + 0.5})
    return x, y, block, spark.createDataFrame(rows, "block int, x array<array<double>>, y double, close double").repartition(3)


def test_errors_and_bounds_match_a_direct_computation(spark):
    x, y, block, df = samples(spark)
    for r in W.evaluate(df, K).collect():
        train, valid = block <= r.fold, block == r.fold + 1
        assert (r.train_samples, r.samples) == (train.sum(), valid.sum())
        assert np.allclose(r.x_min, x[train].min(axis=(0, 1))) and np.allclose(r.x_max, x[train].max(axis=(0, 1)))
        assert (r.y_min, r.y_max) == (y[train].min(), y[train].max()) and r.naive_rmse == pytest.approx(0.5)
        assert r.mean_label_rmse == pytest.approx(np.sqrt(np.mean((y[valid] - y[train].mean()) ** 2)))
        scaled = ((x - r.x_min) / (np.array(r.x_max) - r.x_min)).reshape(len(x), -1)
        mean = scaled[train].mean(axis=0)
        a = scaled[train] - mean
        w = np.linalg.solve(a.T @ a / len(a) + W.RIDGE * np.eye(a.shape[1]), a.T @ (y[train] - y[train].mean()) / len(a))
        predicted = (scaled[valid] - mean) @ w + y[train].mean()
        assert r.rmse == pytest.approx(np.sqrt(np.mean((y[valid] - predicted) ** 2)), rel=1e-6)


def test_later_samples_change_nothing_in_earlier_folds(spark):
    before = {r.fold: r for r in W.evaluate(samples(spark)[3], K).collect()}
    for r in W.evaluate(samples(spark, change=2)[3], K).collect():  # fold 1 validates block 2
        same = ("x_min", "x_max", "y_min", "y_max", "train_samples")
        assert all(r[c] == before[r.fold][c] for c in same) == (r.fold <= 1)
        if r.fold == 0:
            assert r.rmse == pytest.approx(before[0].rmse, rel=1e-9)


@pytest.mark.parametrize("n, k", [(70, 5), (13, 3), (6, 5)])
def test_blocks_follow_the_fold_plan(spark, n, k):
    from candlewick.operators.models import fold_plan
    block = [r[0] for r in spark.range(n).select(W.block_at(W.F.col("id"), n, k)).collect()]
    for fold, start, end in fold_plan(n, k):
        assert [i for i in range(n) if block[i] == fold + 1] == list(range(start, end))
        assert all(b <= fold for b in block[:start])
