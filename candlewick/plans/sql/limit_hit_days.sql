-- Bars closing at a price limit, with the 20-row average and distance from it.
WITH -- include: clean
, f AS (
  SELECT ticker, "time", close, prev_close AS ref_price,
         CASE WHEN prev_close IS NULL THEN 0
              WHEN close <= prev_close * 0.93::DOUBLE + 0.01::DOUBLE THEN -1
              WHEN close >= prev_close * 1.07::DOUBLE - 0.01::DOUBLE THEN 1 ELSE 0 END::BIGINT AS ceiling_floor,
         CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS sma20
  FROM series WINDOW w AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, "time", close, ref_price, ceiling_floor, sma20, (close - sma20) / close * 100 AS sma20_pct
FROM f WHERE ceiling_floor <> 0
