-- Clean bars, ceiling and floor closes per ticker and month.
WITH -- include: clean
, f AS (
  SELECT ticker, "time",
         CASE WHEN prev_close IS NULL THEN 0
              WHEN close <= prev_close * 0.93::DOUBLE + 0.01::DOUBLE THEN -1
              WHEN close >= prev_close * 1.07::DOUBLE - 0.01::DOUBLE THEN 1 ELSE 0 END AS cf
  FROM series)
SELECT ticker, CAST(date_trunc('month', "time") AS DATE) AS month, count(*) AS bars,
       count(*) FILTER (WHERE cf = 1) AS ceiling_days, count(*) FILTER (WHERE cf = -1) AS floor_days
FROM f GROUP BY ALL
