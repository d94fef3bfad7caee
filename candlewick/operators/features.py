"""Feature and dashboard tables built from a clean bar series.

Both are chains of window operators over the ticker partitioning of the clean series plus one
grouped pandas pass for the recursive indicators; ``explain`` shows a single exchange
(hash partitioning on ``ticker``) for the whole build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import finite_or_null
from candlewick.operators import indicators as ind
from candlewick.operators.bars import INDICATOR_MIN_BARS, trailing_days, with_min_history
from candlewick.operators.recursive import add_recursive_indicators
from candlewick.sources.schemas import DASHBOARD_TABLE_COLUMNS, FEATURE_TABLE_COLUMNS, TARGETS


def all_indicators(clean: DataFrame) -> DataFrame:
    """Every per-bar indicator of the feature table, before warm-up trimming.

    Window columns come first and the grouped pandas pass last: the pass needs the ticker
    clustering the windows already have, while anything after it would see fresh attributes
    and force a second shuffle. Distances are plain projections on top.
    """
    df = ind.add_time_index(clean)
    df = ind.add_price_limits(df)
    df = ind.add_returns(df)
    df = ind.add_moving_averages(df)
    df = ind.add_bollinger(df)
    df = ind.add_calendar(df)
    df = ind.add_lags(df)
    df = ind.add_targets(df)
    df = add_recursive_indicators(df)
    return ind.add_distances(df)


def drop_incomplete(df: DataFrame, optional=()) -> DataFrame:
    """Treat NaN and infinities as missing, then drop rows with any missing column but ``optional`` ones."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: finite_or_null(c) for c in doubles}).na.drop("any", subset=[c for c in df.columns if c not in optional])


def feature_table(clean: DataFrame, min_bars: int = INDICATOR_MIN_BARS, keep_unlabelled: bool = False) -> DataFrame:
    """46-column model feature table: bars, 36 indicators and 3 future closes.

    Tickers need more than ``min_bars`` clean bars. Warm-up rows (the first 49), the last 5
    rows (no label) and rows with a missing open, high or low are removed after every window
    is computed, so they still feed their neighbours. ``keep_unlabelled`` keeps rows that lack
    only future closes, so that a forecast can start from the latest bar.
    """
    df = with_min_history(clean, min_bars)
    df = all_indicators(df).select(*FEATURE_TABLE_COLUMNS)
    return drop_incomplete(df, TARGETS if keep_unlabelled else ())


def dashboard_rows(bars: DataFrame) -> DataFrame:
    """``bars`` with the dashboard's indicators, computed from each ticker's first row here."""
    df = ind.add_bollinger(ind.add_moving_averages(bars))
    return drop_incomplete(add_recursive_indicators(df).select(*DASHBOARD_TABLE_COLUMNS))


def dashboard_table(clean: DataFrame, as_of, compute_days: int = 730, keep_days: int = 365,
                    min_bars: int = INDICATOR_MIN_BARS) -> DataFrame:
    """18-column serving table: the last ``keep_days`` of bars with indicators computed over
    the last ``compute_days`` only (indicators restart at the slice's first row).

    ``min_bars`` is checked over the whole clean history before slicing. The time filters sit
    above and below the windows on purpose: Catalyst does not push a filter through a window,
    so the two cuts stay where they are.
    """
    df = with_min_history(clean, min_bars)
    df = dashboard_rows(trailing_days(df, as_of, compute_days))
    start = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(keep_days))
    return df.filter(F.col("time") >= start)


def latest_per_ticker(df: DataFrame, time_col: str = "time") -> DataFrame:
    """The row with the greatest time per ticker (top-1 per group, no full sort of a group)."""
    from pyspark.sql import Window
    w = Window.partitionBy("ticker").orderBy(F.col(time_col).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
