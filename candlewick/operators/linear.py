"""Distributed least squares for the linear sequence model.

Each partition accumulates the centred-free sufficient statistics ``[X 1]^T [X 1]`` and
``[X 1]^T y`` of its samples in NumPy (an Arrow-batched ``mapInPandas``) and emits them as
rows keyed by matrix row. The rows are summed per key across partitions (a shuffle of
``partitions x 751`` rows, independent of the sample count), and the 751 x 751 system is
solved on the driver with a pseudo-inverse, so collinear features (coefficients that are not
unique) still give the unique least-squares fitted values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from candlewick.session import ship_package


def _gram_rows(batches):
    gram = None
    for pdf in batches:
        if pdf.empty:
            continue
        x = np.stack([np.concatenate(list(s)) for s in pdf["x"]]).astype("float64")
        a = np.hstack([x, np.ones((len(x), 1))])
        y = pdf["y"].to_numpy(dtype="float64")
        g = np.hstack([a.T @ a, (a.T @ y)[:, None]])
        gram = g if gram is None else gram + g
    if gram is not None:
        yield pd.DataFrame({"i": np.arange(gram.shape[0], dtype="int64"), "row": list(gram)})


def _sum_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack(pdf["row"].to_list()), axis=0)
    return pd.DataFrame({"i": [int(pdf["i"].iloc[0])], "row": [total]})


def fit_least_squares(samples: DataFrame, rcond: float = 1e-12) -> np.ndarray:
    """Least-squares weights (750 coefficients, then the intercept) of ``y ~ flatten(x)``."""
    ship_package(samples.sparkSession)
    partial = samples.mapInPandas(_gram_rows, "i long, row array<double>")
    summed = partial.groupBy("i").applyInPandas(_sum_rows, "i long, row array<double>")
    rows = sorted(summed.collect(), key=lambda r: r["i"])
    g = np.array([r["row"] for r in rows], dtype="float64")
    ata, aty = g[:, :-1], g[:, -1]
    n = ata[-1, -1]
    mean = ata[-1, :-1] / n
    ybar = aty[-1] / n
    cov = ata[:-1, :-1] - n * np.outer(mean, mean)
    rhs = aty[:-1] - n * mean * ybar
    vals, vecs = np.linalg.eigh(cov)
    keep = vals > rcond * max(vals.max(), 1e-300)
    coef = vecs[:, keep] @ ((vecs[:, keep].T @ rhs) / vals[keep])
    intercept = ybar - mean @ coef
    return np.concatenate([coef, [intercept]])


