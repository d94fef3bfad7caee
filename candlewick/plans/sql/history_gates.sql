-- History-length gates per ticker.
WITH -- include: clean
, n AS (SELECT ticker, count(*) AS bars FROM clean GROUP BY ticker)
SELECT ticker, bars, greatest(0, bars - 54) AS feature_rows, bars > 50 AS indicators,
       greatest(0, bars - 54) >= 30 AS forecast, greatest(0, bars - 54) >= 100 AS fine_tune
FROM n
