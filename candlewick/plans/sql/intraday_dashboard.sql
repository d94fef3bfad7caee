-- Today's bar so far of each CORE30 member, with indicators over it and two years of daily bars.
WITH RECURSIVE -- include: clean
, -- include: minutes
, today AS (
  SELECT TIMESTAMP '2024-12-20' AS "time",
         first(CASE WHEN isfinite(open) THEN open END ORDER BY "time") AS open,
         max(CASE WHEN NOT isnan(high) THEN high END) AS high, min(CASE WHEN NOT isnan(low) THEN low END) AS low,
         first(close ORDER BY "time" DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume, ticker
  FROM minutes
  WHERE isfinite(close) AND close > 0 AND "time" BETWEEN TIMESTAMP '2024-12-20' AND TIMESTAMP '2024-12-20 14:00:00'
  GROUP BY ticker HAVING sum(volume) > 0
),
sl AS MATERIALIZED (
  SELECT * FROM (
    SELECT * FROM clean
    WHERE "time" >= TIMESTAMP '2024-12-20' - INTERVAL 730 DAY AND "time" < TIMESTAMP '2024-12-20'
    UNION ALL SELECT * FROM today)
  WHERE ticker IN (SELECT ticker FROM index_members WHERE index_code = 'CORE30' AND removed_on IS NULL)
),
s AS MATERIALIZED (
  SELECT *, row_number() OVER w - 1 AS i, lag(close) OVER w AS pc, lag(volume) OVER w AS pv
  FROM sl WINDOW w AS (PARTITION BY ticker ORDER BY "time")
),
-- include: ema
, -- include: features
SELECT "time", open, high, low, close, volume, ticker, volume_ma5, volume_ma20, sma5, sma20, sma50, rsi14,
       bb_high, bb_low, bb_mid, macd, macd_signal
FROM features_all
WHERE "time" = TIMESTAMP '2024-12-20' AND isfinite(open) AND isfinite(high) AND isfinite(low)
  AND sma50 IS NOT NULL AND rsi14 IS NOT NULL AND macd_signal IS NOT NULL
