"""Per-ticker technical indicators over a clean, time-ordered bar series.

Rows are numbered ``i = 0..n-1`` per ticker in time order; windows count rows, not calendar
days, and gaps are not filled. A rolling value is NULL until its frame holds ``n`` non-null
inputs (Spark would otherwise aggregate a partial frame).

All window columns share one window specification (partition by ticker, order by time), so
Spark evaluates them in a few ``Window`` operators over one sort, with no shuffle beyond the
ticker partitioning set by :func:`candlewick.operators.bars.clean_daily_bars`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import epoch_micros_ntz, pct_of

def series_window(key: str = "ticker", order: str = "time"):
    """The per-ticker, time-ordered window every indicator uses."""
    return Window.partitionBy(key).orderBy(order)


def last_rows(n: int):
    """Frame of the current row and the ``n - 1`` rows before it."""
    return series_window().rowsBetween(-(n - 1), 0)


def full_window(agg, c: str, n: int) -> Column:
    """``agg(c)`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = last_rows(n)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


# Daily price-limit band of the exchange: +/-7% around the previous close, and the 0.01
# tolerance used to call a close "at the limit".
LIMIT_UP = 1.07
LIMIT_DOWN = 0.93
LIMIT_EPS = 0.01


def add_time_index(df: DataFrame) -> DataFrame:
    """``time_idx`` = 0-based row position within the ticker."""
    return df.withColumn("time_idx", (F.row_number().over(series_window()) - 1).cast("bigint"))


def add_price_limits(df: DataFrame, up: float = LIMIT_UP, down: float = LIMIT_DOWN,
                     eps: float = LIMIT_EPS) -> DataFrame:
    """``ref_price`` (previous close), ceiling and floor prices, and ``ceiling_floor``.

    ``ceiling_floor`` is -1 when ``close <= floor + eps``, else 1 when ``close >= ceiling - eps``,
    else 0; the floor wins when both hold and the first row is 0.
    """
    df = df.withColumn("ref_price", F.lag("close", 1).over(series_window()))
    df = df.withColumns({
        "ceiling_price": F.col("ref_price") * F.lit(up),
        "floor_price": F.col("ref_price") * F.lit(down),
    })
    flag = (F.when(F.col("ref_price").isNull(), F.lit(0))
            .when(F.col("close") <= F.col("floor_price") + F.lit(eps), F.lit(-1))
            .when(F.col("close") >= F.col("ceiling_price") - F.lit(eps), F.lit(1))
            .otherwise(F.lit(0)))
    return df.withColumn("ceiling_floor", flag.cast("bigint"))


def add_returns(df: DataFrame, vol_window: int = 20) -> DataFrame:
    """Percent change of close and volume from the previous row, and the sample standard
    deviation of the close change over ``vol_window`` rows (not annualised)."""
    df = df.withColumns({
        "price_change_pct": (F.try_divide(F.col("close"), F.lag("close", 1).over(series_window())) - 1) * 100,
        "volume_change_pct": (F.try_divide(F.col("volume").cast("double"),
                                           F.lag("volume", 1).over(series_window()).cast("double")) - 1) * 100,
    })
    return df.withColumn(f"historical_volatility_{vol_window}",
                         full_window(F.stddev_samp, "price_change_pct", vol_window))


def add_moving_averages(df: DataFrame, volume_windows=(5, 20), close_windows=(5, 20, 50)) -> DataFrame:
    """``volume_ma{n}`` and ``sma{n}``: means over the last ``n`` rows, current row included."""
    cols = {f"volume_ma{n}": full_window(F.avg, "volume", n) for n in volume_windows}
    cols.update({f"sma{n}": full_window(F.avg, "close", n) for n in close_windows})
    return df.withColumns(cols)


def add_bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands: mean of ``n`` closes +/- ``k`` population standard deviations."""
    mid = full_window(F.avg, "close", n)
    sd = full_window(F.stddev_pop, "close", n)
    return df.withColumns({
        "bb_mid": mid,
        "bb_high": mid + F.lit(k) * sd,
        "bb_low": mid - F.lit(k) * sd,
    })


def add_distances(df: DataFrame) -> DataFrame:
    """Distances as percent of close: close minus each SMA; each band minus close; MACD lines."""
    return df.withColumns({
        "sma5_pct": pct_of(F.col("close") - F.col("sma5"), "close"),
        "sma20_pct": pct_of(F.col("close") - F.col("sma20"), "close"),
        "sma50_pct": pct_of(F.col("close") - F.col("sma50"), "close"),
        "bb_high_pct": pct_of(F.col("bb_high") - F.col("close"), "close"),
        "bb_low_pct": pct_of(F.col("bb_low") - F.col("close"), "close"),
        "bb_mid_pct": pct_of(F.col("bb_mid") - F.col("close"), "close"),
        "macd_pct": pct_of("macd", "close"),
        "macd_signal_pct": pct_of("macd_signal", "close"),
    })


def add_calendar(df: DataFrame) -> DataFrame:
    """``day_of_week`` (Monday 0), ``month`` (1-12) and whole days since the first bar."""
    first = F.min("time").over(Window.partitionBy("ticker"))
    return df.withColumns({
        "day_of_week": F.weekday("time").cast("bigint"),
        "month": F.month("time").cast("bigint"),
        "days_since_start": F.floor((epoch_micros_ntz("time") - epoch_micros_ntz(first))
                                    / F.lit(86_400_000_000)).cast("bigint"),
    })


def add_lags(df: DataFrame, ks=(1, 3, 5)) -> DataFrame:
    """``close_lag{k}_pct`` = change over ``k`` rows as percent of the *current* close, and
    ``volume_lag{k}`` = volume ``k`` rows earlier, as a double."""
    cols = {}
    for k in ks:
        cols[f"close_lag{k}_pct"] = pct_of(F.col("close") - F.lag("close", k).over(series_window()), "close")
        cols[f"volume_lag{k}"] = F.lag("volume", k).over(series_window()).cast("double")
    return df.withColumns(cols)


def add_targets(df: DataFrame, hs=(1, 3, 5)) -> DataFrame:
    """``target_close_t{h}`` = close ``h`` rows later (the model labels)."""
    return df.withColumns({f"target_close_t{h}": F.lead("close", h).over(series_window()) for h in hs})
