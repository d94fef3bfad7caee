-- Close and volume changes and 20-row sample volatility of the close change.
WITH -- include: clean
, r AS (SELECT ticker, "time", (close / prev_close - 1) * 100 AS price_change_pct,
               (volume::DOUBLE / prev_volume::DOUBLE - 1) * 100 AS volume_change_pct FROM series)
SELECT ticker, "time", price_change_pct, volume_change_pct,
       CASE WHEN count(price_change_pct) OVER w = 20 THEN stddev_samp(price_change_pct) OVER w END
         AS historical_volatility_20
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
