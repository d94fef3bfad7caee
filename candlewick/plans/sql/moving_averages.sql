-- Volume and close moving averages over 5, 20 and 50 rows.
WITH -- include: clean
SELECT ticker, "time",
       CASE WHEN count(*) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume_ma5,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_ma20,
       CASE WHEN count(*) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma5,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
       CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50
FROM clean
WINDOW w5 AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
