"""Jobs over landed daily bars: cleaning reports, universe selection and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import add_trading_days
from candlewick.operators import bars as B
from candlewick.operators import indicators as ind
from candlewick.operators import universe as U
from candlewick.operators.features import all_indicators, latest_per_ticker
from candlewick.operators.recursive import add_recursive_indicators
from candlewick.session import materialize, new_work_dir
from candlewick.sources import tables

# Defaults of the nightly refresh: the traded universe, the first date fetched and the as-of
# date of the run.
DEFAULT_GROUP = "CORE30"
DEFAULT_START = "2005-01-01"
DEFAULT_AS_OF = "2024-12-31"


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars of every ticker (one per ticker and day)."""
    return B.clean_daily_bars(tables.daily_bars(spark, root))


def clean_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Valid daily bars: usable time, positive finite close and volume, one per key."""
    return clean_bars(spark, root)


def bar_rejects(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per ticker and reason, how many landed rows each cleaning rule removed.

    Rejected rows are written with their reason to ``quarantine_dir`` (a fresh folder under
    the checkpoint root by default), partitioned by reason; the counts are computed from the
    same classified rows, which are persisted so the landed table is scanned once.
    """
    classified = B.classify_bars(tables.daily_bars(spark, root)).persist()
    try:
        out = quarantine_dir or new_work_dir(spark, "bar-quarantine")
        (classified.filter(F.col("reason") != "kept")
                   .write.mode("overwrite").partitionBy("reason").parquet(out))
        counts = materialize(B.reject_counts(classified), "bar-reject-counts")
    finally:
        classified.unpersist()
    return counts


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once in landed daily bars, and whether the copies disagree."""
    return B.duplicate_keys(tables.daily_bars(spark, root))


def universe_members(spark: SparkSession, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Current members of an index group."""
    return U.current_members(tables.index_members(spark, root), group)


def universe_daily_bars(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                        start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Landed bars (repeats included) of the group's current members within [start, as_of]."""
    bars = B.between_times(tables.daily_bars(spark, root), start, as_of)
    return U.in_universe(bars, universe_members(spark, root, group))


def rows_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars per ticker with first and last bar time."""
    return B.bars_summary(clean_bars(spark, root))


def history_gates(spark: SparkSession, root: str) -> DataFrame:
    """Which history-length gates (indicators, forecast, fine-tune) each ticker passes."""
    return B.history_gates(clean_bars(spark, root))


def trailing_window_bars(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         days: int = 365) -> DataFrame:
    """Clean bars with ``as_of - days <= time <= as_of``."""
    return B.trailing_days(clean_bars(spark, root), as_of, days)


def universe_changes(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                     from_day: str = "2023-01-01", to_day: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickers that joined or left the group within a date range."""
    return U.membership_changes(tables.index_members(spark, root), group, from_day, to_day)


def stale_universe_tickers(spark: SparkSession, root: str, group: str = DEFAULT_GROUP,
                           as_of: str = DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Current members whose latest clean bar (at or before ``as_of``) is missing or older
    than ``as_of - days``."""
    members = universe_members(spark, root, group)
    end = F.lit(as_of).cast("timestamp_ntz")
    valid = tables.daily_bars(spark, root).filter(B.valid_bar() & (F.col("time") <= end))
    last = U.in_universe(valid, members).groupBy("ticker").agg(F.max("time").alias("last_time"))
    j = members.join(last, "ticker", "left")
    return j.filter(F.col("last_time").isNull()
                    | (F.col("last_time") < end - F.make_dt_interval(F.lit(days))))


def price_limit_features(spark: SparkSession, root: str) -> DataFrame:
    """Row position, previous close, ceiling and floor prices and the limit flag per bar."""
    df = ind.add_price_limits(ind.add_time_index(clean_bars(spark, root)))
    return df.select("ticker", "time", "time_idx", "ref_price", "ceiling_price",
                     "floor_price", "ceiling_floor")


def return_features(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of close and volume, and 20-row volatility of the close change."""
    df = ind.add_returns(clean_bars(spark, root))
    return df.select("ticker", "time", "price_change_pct", "volume_change_pct",
                     "historical_volatility_20")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """5/20-row volume averages and 5/20/50-row close averages."""
    df = ind.add_moving_averages(clean_bars(spark, root))
    return df.select("ticker", "time", "volume_ma5", "volume_ma20", "sma5", "sma20", "sma50")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-row Bollinger bands at two population standard deviations."""
    df = ind.add_bollinger(clean_bars(spark, root))
    return df.select("ticker", "time", "bb_high", "bb_low", "bb_mid")


def rsi14(spark: SparkSession, root: str) -> DataFrame:
    """14-row Wilder RSI."""
    return add_recursive_indicators(clean_bars(spark, root)).select("ticker", "time", "rsi14")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and its 9-row signal line."""
    df = add_recursive_indicators(clean_bars(spark, root))
    return df.select("ticker", "time", "macd", "macd_signal")


def distance_features(spark: SparkSession, root: str) -> DataFrame:
    """Distances between close and its averages, bands and MACD lines, in percent of close."""
    df = ind.add_bollinger(ind.add_moving_averages(clean_bars(spark, root)))
    df = ind.add_distances(add_recursive_indicators(df))
    return df.select("ticker", "time", "sma5_pct", "sma20_pct", "sma50_pct", "bb_high_pct",
                     "bb_low_pct", "bb_mid_pct", "macd_pct", "macd_signal_pct")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, month and whole days since the ticker's first clean bar."""
    df = ind.add_calendar(clean_bars(spark, root))
    return df.select("ticker", "time", "day_of_week", "month", "days_since_start")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Close change over 1, 3, 5 rows (percent of current close) and lagged volumes."""
    df = ind.add_lags(clean_bars(spark, root))
    return df.select("ticker", "time", "close_lag1_pct", "volume_lag1", "close_lag3_pct",
                     "volume_lag3", "close_lag5_pct", "volume_lag5")


def forward_targets(spark: SparkSession, root: str) -> DataFrame:
    """Close 1, 3 and 5 rows later."""
    df = ind.add_targets(clean_bars(spark, root))
    return df.select("ticker", "time", "target_close_t1", "target_close_t3", "target_close_t5")


def limit_hit_days(spark: SparkSession, root: str) -> DataFrame:
    """Bars that closed at a price limit, with the distance from the 20-row average."""
    df = clean_bars(spark, root)
    df = ind.add_price_limits(df)
    df = df.withColumn("sma20", ind.full_window(F.avg, "close", 20))
    df = df.withColumn("sma20_pct", F.try_divide(F.col("close") - F.col("sma20"), F.col("close")) * 100)
    return (df.filter(F.col("ceiling_floor") != 0)
              .select("ticker", "time", "close", "ref_price", "ceiling_floor", "sma20", "sma20_pct"))


def limit_hits_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars, ceiling closes and floor closes per ticker and calendar month."""
    df = ind.add_price_limits(clean_bars(spark, root))
    return (df.groupBy("ticker", F.trunc("time", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("bars"),
                   F.count(F.when(F.col("ceiling_floor") == 1, 1)).alias("ceiling_days"),
                   F.count(F.when(F.col("ceiling_floor") == -1, 1)).alias("floor_days")))


def top_volatile_tickers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the highest 20-row volatility on their latest clean bar.

    The ranking runs over one row per ticker (the latest), a table the size of the ticker
    list; the final ordering is a global top-k, which Spark plans as a per-partition
    ``TakeOrdered`` followed by a merge of ``k`` rows per partition.
    """
    df = return_features(spark, root)
    last = latest_per_ticker(df).filter(F.col("historical_volatility_20").isNotNull())
    top = last.orderBy(F.col("historical_volatility_20").desc(), F.col("ticker").asc()).limit(k)
    w = Window.orderBy(F.col("historical_volatility_20").desc(), F.col("ticker").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticker", "time",
                      "historical_volatility_20")


def next_trading_days(spark: SparkSession, root: str, steps=(1, 3, 5)) -> DataFrame:
    """Each distinct clean bar date plus 1, 3 and 5 weekdays (no holidays)."""
    times = tables.daily_bars(spark, root).filter(B.valid_bar()).select("time").distinct()
    n = F.explode(F.array(*[F.lit(s) for s in steps])).alias("n")
    df = times.select("time", n)
    return df.select("time", F.col("n").cast("int").alias("n"),
                     add_trading_days(F.col("time"), F.col("n")).alias("next_time"))


def all_daily_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator over every ticker's clean series (no warm-up trimming)."""
    return all_indicators(clean_bars(spark, root))


def index_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Risers, fallers, limit closes, mean change and volume of each index group and day.

    Groups hold their members of that day, so former members count while they belonged.
    Changes and limits come from a ticker's whole history, also from days outside the group.
    """
    df = ind.add_returns(ind.add_price_limits(clean_bars(spark, root)))
    df = df.select("ticker", "time", "volume", "price_change_pct", "ceiling_floor")
    change, limit = F.col("price_change_pct"), F.col("ceiling_floor")
    return U.with_groups_of_the_day(df, tables.index_members(spark, root)).groupBy("index_code", "time").agg(
        F.count("*").alias("bars"), F.count_if(change > 0).alias("risers"), F.count_if(change < 0).alias("fallers"),
        F.count_if(limit == 1).alias("ceiling_days"), F.count_if(limit == -1).alias("floor_days"),
        F.avg(change).alias("mean_change_pct"), F.sum("volume").alias("volume"))
