"""Recursive indicators: Wilder RSI and MACD with its signal line.

An exponential average reads its own previous value, which no window frame can express, so
these run as one grouped pandas pass per ticker (``groupBy("ticker").applyInPandas``). The
grouping requirement is already met by the ticker hash partitioning of the clean series, so
the pass adds no shuffle, and a ticker's daily history (bounded by the trading calendar) is
a few thousand rows at most. The averages use pandas' C implementation of the recurrence
``e[t] = (1 - a) * e[t-1] + a * x[t]`` started at the first value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlewick.session import ship_package

RSI_PERIOD = 14
MACD_FAST = 12
MACD_SLOW = 26
MACD_SIGNAL = 9


def _ema(x: pd.Series, alpha: float) -> pd.Series:
    return x.ewm(alpha=alpha, adjust=False).mean()


def rsi_values(close: np.ndarray, n: int = RSI_PERIOD) -> np.ndarray:
    """Wilder RSI; NULL (NaN) for the first ``n - 1`` rows, 100 when the average loss is 0."""
    c = pd.Series(close, dtype="float64")
    diff = c.diff().fillna(0.0)
    up = _ema(diff.clip(lower=0.0), 1.0 / n).to_numpy()
    down = _ema((-diff).clip(lower=0.0), 1.0 / n).to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(down == 0.0, 100.0, 100.0 - 100.0 / (1.0 + up / down))
    rsi[: n - 1] = np.nan
    return rsi


def macd_values(close: np.ndarray, fast: int = MACD_FAST, slow: int = MACD_SLOW,
                signal: int = MACD_SIGNAL) -> tuple[np.ndarray, np.ndarray]:
    """MACD line (fast minus slow EMA, from row ``slow - 1``) and its signal EMA (started at
    row ``slow - 1``, first value at row ``slow + signal - 2``)."""
    c = pd.Series(close, dtype="float64")
    line = (_ema(c, 2.0 / (fast + 1)) - _ema(c, 2.0 / (slow + 1))).to_numpy()
    line[: slow - 1] = np.nan
    sig = np.full(len(c), np.nan)
    if len(c) >= slow:
        sig[slow - 1:] = _ema(pd.Series(line[slow - 1:]), 2.0 / (signal + 1)).to_numpy()
        sig[: slow + signal - 2] = np.nan
    return line, sig


def add_recursive_indicators(df: DataFrame) -> DataFrame:
    """Add ``rsi14``, ``macd`` and ``macd_signal``, keeping every input column."""
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField("rsi14", T.DoubleType()),
        T.StructField("macd", T.DoubleType()),
        T.StructField("macd_signal", T.DoubleType()),
    ])

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time", kind="stable").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype="float64")
        pdf["rsi14"] = rsi_values(close)
        line, sig = macd_values(close)
        pdf["macd"] = line
        pdf["macd_signal"] = sig
        return pdf

    return df.groupBy("ticker").applyInPandas(per_ticker, schema)
