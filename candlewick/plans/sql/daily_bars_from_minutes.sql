-- Daily OHLCV from de-duplicated minute bars with a usable close.
WITH -- include: minutes
, m AS (SELECT * FROM minutes WHERE isfinite(close) AND close > 0)
SELECT CAST(CAST("time" AS DATE) AS TIMESTAMP) AS "time",
       first(CASE WHEN isfinite(open) THEN open END ORDER BY "time") AS open,
       max(CASE WHEN NOT isnan(high) THEN high END) AS high,
       min(CASE WHEN NOT isnan(low) THEN low END) AS low,
       first(close ORDER BY "time" DESC) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, ticker
FROM m GROUP BY ticker, CAST("time" AS DATE)
