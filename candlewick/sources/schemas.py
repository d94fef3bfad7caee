"""Declared schemas of every table the jobs read or write.

Schemas are always passed to readers: a ticker such as ``007`` must stay text, and streaming
sources need a fixed schema.
"""

from pyspark.sql import types as T

BAR_COLUMNS = ["time", "open", "high", "low", "close", "volume", "ticker"]

BARS = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
])

INDEX_MEMBERS = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("added_on", T.DateType()),
    T.StructField("removed_on", T.DateType()),
])

FEED_RECORDS = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

REFRESH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
])

FORECAST_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("spec", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("x_min", T.ArrayType(T.DoubleType())),
    T.StructField("x_max", T.ArrayType(T.DoubleType())),
    T.StructField("y_min", T.DoubleType()),
    T.StructField("y_max", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
])

# The 25 model features, in the fixed order every model and scaler uses.
MODEL_FEATURES = [
    "time_idx", "ceiling_floor", "price_change_pct", "historical_volatility_20",
    "volume_ma5", "volume_ma20", "volume_change_pct", "sma5_pct", "sma20_pct", "sma50_pct",
    "rsi14", "bb_high_pct", "bb_low_pct", "bb_mid_pct", "macd_pct", "macd_signal_pct",
    "day_of_week", "month", "days_since_start", "close_lag1_pct", "volume_lag1",
    "close_lag3_pct", "volume_lag3", "close_lag5_pct", "volume_lag5",
]

HORIZONS = (1, 3, 5)
TARGETS = [f"target_close_t{h}" for h in HORIZONS]

# Feature-table columns after the seven bar columns, in stored order.
FEATURE_TABLE_EXTRA = [
    ("time_idx", T.LongType()), ("ref_price", T.DoubleType()), ("ceiling_price", T.DoubleType()),
    ("floor_price", T.DoubleType()), ("ceiling_floor", T.LongType()),
    ("price_change_pct", T.DoubleType()), ("historical_volatility_20", T.DoubleType()),
    ("volume_ma5", T.DoubleType()), ("volume_ma20", T.DoubleType()),
    ("volume_change_pct", T.DoubleType()),
    ("sma5", T.DoubleType()), ("sma20", T.DoubleType()), ("sma50", T.DoubleType()),
    ("sma5_pct", T.DoubleType()), ("sma20_pct", T.DoubleType()), ("sma50_pct", T.DoubleType()),
    ("rsi14", T.DoubleType()),
    ("bb_high", T.DoubleType()), ("bb_low", T.DoubleType()), ("bb_mid", T.DoubleType()),
    ("bb_high_pct", T.DoubleType()), ("bb_low_pct", T.DoubleType()), ("bb_mid_pct", T.DoubleType()),
    ("macd", T.DoubleType()), ("macd_signal", T.DoubleType()),
    ("macd_pct", T.DoubleType()), ("macd_signal_pct", T.DoubleType()),
    ("day_of_week", T.LongType()), ("month", T.LongType()), ("days_since_start", T.LongType()),
    ("close_lag1_pct", T.DoubleType()), ("volume_lag1", T.DoubleType()),
    ("close_lag3_pct", T.DoubleType()), ("volume_lag3", T.DoubleType()),
    ("close_lag5_pct", T.DoubleType()), ("volume_lag5", T.DoubleType()),
    ("target_close_t1", T.DoubleType()), ("target_close_t3", T.DoubleType()),
    ("target_close_t5", T.DoubleType()),
]

FEATURE_TABLE = T.StructType(list(BARS.fields) + [T.StructField(n, t) for n, t in FEATURE_TABLE_EXTRA])
FEATURE_TABLE_COLUMNS = [f.name for f in FEATURE_TABLE.fields]

DASHBOARD_INDICATORS = [
    "volume_ma5", "volume_ma20", "sma5", "sma20", "sma50", "rsi14",
    "bb_high", "bb_low", "bb_mid", "macd", "macd_signal",
]
DASHBOARD_TABLE_COLUMNS = BAR_COLUMNS + DASHBOARD_INDICATORS
DASHBOARD_TABLE = T.StructType(
    list(BARS.fields) + [T.StructField(n, T.DoubleType()) for n in DASHBOARD_INDICATORS])

SCHEMAS = {
    "daily_bars": BARS,
    "intraday_bars": BARS,
    "index_members": INDEX_MEMBERS,
    "feed_records": FEED_RECORDS,
    "refresh_requests": REFRESH_REQUESTS,
    "forecast_models": FORECAST_MODELS,
}
