"""Cleaning, validation and per-ticker summaries of landed bars.

Bars are a panel time series keyed by ``(ticker, time)``. The landed tables carry dirt (NULL,
NaN and infinite prices, zero volume, repeated and revised rows), so every indicator starts from
:func:`clean_daily_bars`, which leaves exactly one valid bar per key.

Partitioning: the cleaned series is hash-partitioned on ``ticker`` once; the de-duplication
window on ``(ticker, time)`` and every later per-ticker window reuse that partitioning, so the
whole feature build costs one shuffle. A ticker's daily history is bounded by the trading
calendar (about 250 rows a year), so no per-ticker task can grow with the data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import finite_or_null, is_finite
from candlewick.sources.schemas import BAR_COLUMNS

# Tie-break among rows sharing (ticker, time): largest volume, then close, open, high, low.
PREFERRED_BAR_ORDER = ("volume", "close", "open", "high", "low")


def preferred_order(cols=PREFERRED_BAR_ORDER) -> list[Column]:
    """Sort order picking the preferred copy of a bar: each column descending, NULL last."""
    return [F.col(c).desc_nulls_last() for c in cols]


def valid_bar(df_time="time", close="close", volume="volume") -> Column:
    """A usable bar: time present; close and volume present, finite and positive."""
    return (F.col(df_time).isNotNull() & is_finite(close) & (F.col(close) > 0)
            & F.col(volume).isNotNull() & (F.col(volume) > 0))


def blank_non_finite_prices(df: DataFrame, cols=("open", "high", "low")) -> DataFrame:
    """NaN and infinities in open, high and low become NULL; the row is kept."""
    return df.withColumns({c: finite_or_null(c) for c in cols})


def one_per_key(df: DataFrame, keys=("ticker", "time"), order=None) -> DataFrame:
    """Keep one row per key: the first by ``order`` (default :func:`preferred_order`).

    Exact repeats collapse. The window is clustered by ``keys``; when the input is already
    hash-partitioned by a subset of them (``ticker``) no extra shuffle is planned.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or preferred_order()))
    return (df.withColumn("_pick", F.row_number().over(w))
              .filter(F.col("_pick") == 1).drop("_pick"))


def clean_daily_bars(bars: DataFrame, cluster: bool = True) -> DataFrame:
    """Valid daily bars, one per ``(ticker, time)``, with the seven bar columns.

    Keeps rows with a time and a positive finite close and volume; blanks non-finite open,
    high and low; picks one row per key by :func:`preferred_order`. With ``cluster`` the
    rows are hash-partitioned by ticker first so per-ticker windows downstream reuse it.
    """
    df = bars.select(*BAR_COLUMNS).filter(valid_bar())
    df = blank_non_finite_prices(df)
    if cluster:
        df = cluster_by_ticker(df)
    return one_per_key(df)


def cluster_by_ticker(df: DataFrame) -> DataFrame:
    """Hash-partition by ticker into ``spark.sql.shuffle.partitions`` partitions.

    The count is explicit so adaptive execution does not fold a small but compute-heavy
    per-ticker stage (windows plus a pandas pass) into a single task; size the setting to
    the cluster (a few times its cores) for large runs.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, 1), "ticker")


REJECT_REASONS = ["no_time", "bad_close", "bad_volume", "duplicate", "kept"]


def classify_bars(bars: DataFrame) -> DataFrame:
    """Tag every landed row with the first cleaning rule it fails (``reason``).

    ``no_time``, ``bad_close``, ``bad_volume``, ``duplicate`` (valid but not the row
    :func:`clean_daily_bars` keeps for its key) or ``kept``.
    """
    first_fail = (F.when(F.col("time").isNull(), "no_time")
                  .when(~(is_finite("close") & (F.col("close") > 0)), "bad_close")
                  .when(F.col("volume").isNull() | (F.col("volume") <= 0), "bad_volume"))
    df = cluster_by_ticker(bars.select(*BAR_COLUMNS).withColumn("_fail", first_fail))
    w = Window.partitionBy("ticker", "time", F.col("_fail").isNull()).orderBy(
        F.col("volume").desc_nulls_last(), F.col("close").desc_nulls_last(),
        finite_or_null("open").desc_nulls_last(), finite_or_null("high").desc_nulls_last(),
        finite_or_null("low").desc_nulls_last())
    pick = F.row_number().over(w)
    return df.withColumn(
        "reason",
        F.when(F.col("_fail").isNotNull(), F.col("_fail"))
         .when(pick == 1, "kept").otherwise("duplicate")).drop("_fail")


def reject_counts(classified: DataFrame) -> DataFrame:
    """Rows per ``(ticker, reason)``."""
    return classified.groupBy("ticker", "reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(bars: DataFrame) -> DataFrame:
    """Keys with more than one landed row and whether their copies disagree.

    ``conflicting`` compares open, high, low, close and volume with NULL equal to NULL and NaN
    equal to NaN (Spark's own NaN semantics), via min/max and null counts per column: a plain
    aggregate with map-side partial aggregation, so a heavily repeated key is cheap.
    """
    cols = ["open", "high", "low", "close", "volume"]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in cols:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    g = bars.filter(F.col("time").isNotNull()).groupBy("ticker", "time").agg(*aggs)
    differs = F.lit(False)
    for c in cols:
        mixed_nulls = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))
        differs = differs | mixed_nulls | F.coalesce(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), F.lit(False))
    return (g.filter(F.col("copies") > 1)
             .select("ticker", "time", "copies", differs.alias("conflicting")))


def bars_summary(clean: DataFrame) -> DataFrame:
    """Per ticker: number of clean bars and first and last bar time."""
    return clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


# History-length gates: indicators need more than 50 clean bars; a complete series of n bars
# gives n - 54 feature rows (49 warm-up rows and 5 unlabelled ones); forecasting needs 30
# feature rows and fine-tuning 100.
INDICATOR_MIN_BARS = 50
WARMUP_ROWS = 49
UNLABELLED_ROWS = 5
FORECAST_MIN_ROWS = 30
FINE_TUNE_MIN_ROWS = 100


def history_gates(clean: DataFrame) -> DataFrame:
    """Which history-length gates each ticker passes."""
    n = F.count(F.lit(1))
    g = clean.groupBy("ticker").agg(n.alias("bars"))
    feature_rows = F.greatest(F.lit(0), F.col("bars") - (WARMUP_ROWS + UNLABELLED_ROWS))
    return g.select(
        "ticker", "bars", feature_rows.cast("bigint").alias("feature_rows"),
        (F.col("bars") > INDICATOR_MIN_BARS).alias("indicators"),
        (feature_rows >= FORECAST_MIN_ROWS).alias("forecast"),
        (feature_rows >= FINE_TUNE_MIN_ROWS).alias("fine_tune"))


def with_min_history(df: DataFrame, min_rows_exclusive: int, by: str = "ticker") -> DataFrame:
    """Keep groups with more than ``min_rows_exclusive`` rows (window count, no join)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    return df.withColumn("_n", n).filter(F.col("_n") > min_rows_exclusive).drop("_n")


def between_times(df: DataFrame, start, end, col: str = "time") -> DataFrame:
    """``start <= time <= end`` (both inclusive); NULL times never pass."""
    c = F.col(col)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("timestamp_ntz"))
    return df.filter(cond)


def trailing_days(df: DataFrame, as_of, days: int, col: str = "time") -> DataFrame:
    """``as_of - days <= time <= as_of``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    return df.filter((F.col(col) >= start) & (F.col(col) <= end))
