"""One-minute bars: de-duplication, day slices, daily roll-ups and bar messages.

Intraday tables are keyed by ``(ticker, minute)``. A minute fetched while still forming comes
back later with more volume, so the preferred copy is the one with the greatest volume, then
the greatest close. De-duplication is a ``groupBy`` on the full key with a ``max`` over an
ordering struct: it combines map-side, so repeats never reach the shuffle, and hot tickers
spread over their many minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import bars_to_json, finite_or_null, is_finite, json_bar_struct



def one_bar_per_minute(bars: DataFrame) -> DataFrame:
    """One row per ``(ticker, time)``: greatest volume, then close, open, high, low (NULL
    last); exact repeats collapse; values are unchanged (NULL and NaN kept)."""
    best = F.max(F.struct("volume", "close", "open", "high", "low")).alias("_b")
    g = bars.groupBy("ticker", "time").agg(best)
    return g.select("time", "_b.open", "_b.high", "_b.low", "_b.close", "_b.volume", "ticker")


def on_day(bars: DataFrame, day, col: str = "time") -> DataFrame:
    """Rows whose time falls on ``day``, as a range so Parquet row groups can be skipped."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    return bars.filter((F.col(col) >= start) & (F.col(col) < start + F.make_dt_interval(F.lit(1))))


def since(bars: DataFrame, as_of, minutes: int) -> DataFrame:
    """Rows of the day of ``as_of`` with ``time >= as_of - minutes``; no upper bound."""
    t = F.lit(as_of).cast("timestamp_ntz")
    lo = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    day_end = F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1))
    return bars.filter((F.col("time") >= lo) & (F.col("time") < day_end)
                       & (F.to_date("time") == F.to_date(t)))


def daily_from_minutes(minutes: DataFrame) -> DataFrame:
    """Daily OHLCV per ticker and date from de-duplicated minute bars with a usable close.

    open = open of the earliest minute (NaN becomes NULL); high/low ignore NULL and NaN;
    close = close of the latest minute; volume = sum of present volumes.
    """
    m = minutes.filter(is_finite("close") & (F.col("close") > 0))
    g = m.groupBy("ticker", F.to_date("time").alias("_d")).agg(
        F.min_by(F.struct(finite_or_null("open").alias("v")), F.col("time")).alias("_open"),
        F.max(F.when(~F.isnan("high"), F.col("high"))).alias("high"),
        F.min(F.when(~F.isnan("low"), F.col("low"))).alias("low"),
        F.max_by(F.col("close"), F.col("time")).alias("close"),
        F.sum("volume").alias("volume"))
    return g.select(F.col("_d").cast("timestamp_ntz").alias("time"), F.col("_open.v").alias("open"),
                    "high", "low", "close", F.col("volume").cast("bigint").alias("volume"), "ticker")


def encode_day_messages(minutes: DataFrame) -> DataFrame:
    """One JSON array message per ``(ticker, day)`` with that day's bars in time order.

    A group is one ticker's session (a few hundred minutes), so collecting it is bounded.
    """
    g = minutes.groupBy("ticker", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sort_array(F.collect_list(json_bar_struct())).alias("_bars"))
    return g.select("ticker", "day", "bars", bars_to_json(F.col("_bars")).alias("payload"))




