"""Walk-forward test of the linear sequence model on expanding time folds.

Samples are cut into blocks by time. Each block is summarised once: bounds of its features, sums of its
labels and the products its least-squares system needs. A fold trains on the blocks before its
validation block, so its scaler and its model come from running bounds and sums over those
summaries alone: one look at the data serves all folds, and nothing can leak back from later
blocks. The error on the validation block follows from that block's own products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.models import N_FEATURES, STEPS
from candlewick.session import ship_package

RIDGE = 1.0   # added to the variance of each scaled feature, to keep weights small
STRIPE = 94    # rows of a matrix that are summed together
SUMS = "block int, n long, y double, yy double, naive double, y_min double, y_max double, x_min array<double>, x_max array<double>"
FOLDS = ("fold int, train_samples long, samples long, x_min array<double>, x_max array<double>, y_min double, y_max double, "
         "naive_rmse double, mean_label_rmse double, rmse double")


def block_at(position: Column, n: int, k: int) -> Column:
    """The block of a sample: 0 is only trained on, 1 to ``k`` each validate a fold."""
    size = n // (k + 1)
    return F.greatest(F.lit(0), F.floor((position - (n - k * size)) / size) + 1).cast("int")


def windows(pdf: pd.DataFrame) -> np.ndarray:
    return np.array([np.stack(x) for x in pdf["x"]], dtype=np.float64)


def _sum_block(pdf: pd.DataFrame) -> pd.DataFrame:
    low, high = (f(np.stack(pdf[c].to_list()), axis=0) for f, c in ((np.min, "x_min"), (np.max, "x_max")))
    return pd.DataFrame([(pdf["block"].iloc[0], *pdf[["n", "y", "yy", "naive"]].sum(), pdf["y_min"].min(), pdf["y_max"].max(),
                          low, high)], columns=pdf.columns)


def block_sums(samples: DataFrame, center: float) -> list:
    """Per block of ``samples`` (block, x, y, close): bounds, and sums of ``y - center``."""

    def run(batches):
        for pdf in batches:
            for block, part in pdf.groupby("block"):
                x, y = windows(part), part["y"].to_numpy() - center
                yield pd.DataFrame([(block, len(y), y.sum(), y @ y, ((part["y"] - part["close"]) ** 2).sum(), part["y"].min(),
                                     part["y"].max(), x.min(axis=(0, 1)), x.max(axis=(0, 1)))],
                                   columns=["block", "n", "y", "yy", "naive", "y_min", "y_max", "x_min", "x_max"])

    return samples.mapInPandas(run, SUMS).groupBy("block").applyInPandas(_sum_block, SUMS).orderBy("block").collect()


def _sum_stripe(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(p) for p in pdf["products"]], axis=0)
    return pd.DataFrame({"block": pdf["block"].iloc[:1], "stripe": pdf["stripe"].iloc[:1], "products": [total.tobytes()]})


def block_products(samples: DataFrame, low: np.ndarray, width: np.ndarray, center: float, blocks: int) -> np.ndarray:
    """``[X 1 y]^T [X 1 y]`` of each block, features scaled by ``low`` and ``width``.

    Its size depends on the model alone. Tasks add up their batches first and the rest is summed in
    stripes of rows, so the driver gets one matrix per block.
    """
    size = STEPS * N_FEATURES + 2
    cuts = range(0, size, STRIPE)

    def run(batches):
        sums: dict = {}
        for pdf in batches:
            for block, part in pdf.groupby("block"):
                x = ((windows(part) - low) / width).reshape(len(part), -1)
                a = np.hstack([x, np.ones((len(x), 1)), part["y"].to_numpy()[:, None] - center])
                sums[block] = sums.get(block, 0) + a.T @ a
        for block, total in sums.items():
            yield pd.DataFrame({"block": np.int32(block), "stripe": np.array(cuts, np.int32),
                                "products": [total[i:i + STRIPE].tobytes() for i in cuts]})

    out = np.zeros((blocks, size, size))
    schema = "block int, stripe int, products binary"
    for r in samples.mapInPandas(run, schema).groupBy("block", "stripe").applyInPandas(_sum_stripe, schema).collect():
        part = np.frombuffer(r["products"]).reshape(-1, size)
        out[r["block"], r["stripe"]:r["stripe"] + len(part)] = part
    return out


def fit(products: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Ridge weights and intercept for summed ``products``; ``stretch`` scales features to the fold's bounds."""
    n, sums = products[-2, -2], products[-2]
    mean = sums / n
    cov = (products - n * np.outer(mean, mean)) / n
    scaled = cov[:-2, :-2] * np.outer(stretch, stretch) + RIDGE * np.eye(len(stretch))
    weights = stretch * np.linalg.solve(scaled, stretch * cov[:-2, -1])
    return np.append(weights, mean[-1] - mean[:-2] @ weights)


def evaluate(samples: DataFrame, k: int) -> DataFrame:
    """One row per fold for ``samples`` (block, x, y, close), with the errors of the model and of two naive
    forecasts: no change, and the mean training label."""
    spark = samples.sparkSession
    ship_package(spark)
    center = samples.where("block = 0").agg(F.avg("y")).first()[0]  # numbers stay small; all folds train on this block
    sums = block_sums(samples, center)
    low, high = (np.array(sums[0][c]) for c in ("x_min", "x_max"))
    width = np.where(high > low, high - low, 1.0)
    products = block_products(samples, low, width, center, k + 1)
    rows = []
    for fold in range(k):
        train, valid = sums[:fold + 1], sums[fold + 1]
        x_min = np.min([r["x_min"] for r in train], axis=0)
        x_max = np.max([r["x_max"] for r in train], axis=0)
        own = np.where(x_max > x_min, x_max - x_min, 1.0)
        v = np.append(fit(products[:fold + 1].sum(axis=0), np.tile(width / own, STEPS)), -1.0)
        n, mean = sum(r["n"] for r in train), sum(r["y"] for r in train) / sum(r["n"] for r in train)
        errors = valid["naive"], valid["yy"] - 2 * mean * valid["y"] + valid["n"] * mean ** 2, v @ products[fold + 1] @ v
        rows.append((fold, n, valid["n"], x_min.tolist(), x_max.tolist(), min(r["y_min"] for r in train),
                     max(r["y_max"] for r in train), *[float(np.sqrt(max(e, 0.0) / valid["n"])) for e in errors]))
    return spark.createDataFrame(rows, FOLDS)
