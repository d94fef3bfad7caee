-- Pooled min and max of each model feature (positions 0-24) and of target_close_t1 (25).
WITH RECURSIVE -- include: featuretable
, long AS (
  SELECT unnest(range(26)) AS position,
         unnest(['time_idx', 'ceiling_floor', 'price_change_pct', 'historical_volatility_20', 'volume_ma5',
                 'volume_ma20', 'volume_change_pct', 'sma5_pct', 'sma20_pct', 'sma50_pct', 'rsi14',
                 'bb_high_pct', 'bb_low_pct', 'bb_mid_pct', 'macd_pct', 'macd_signal_pct', 'day_of_week',
                 'month', 'days_since_start', 'close_lag1_pct', 'volume_lag1', 'close_lag3_pct',
                 'volume_lag3', 'close_lag5_pct', 'volume_lag5', 'target_close_t1']) AS name,
         unnest(list_append(features, target_close_t1)) AS v
  FROM mi
)
SELECT position::INTEGER AS position, name, min(v) AS min_value, max(v) AS max_value FROM long GROUP BY ALL
