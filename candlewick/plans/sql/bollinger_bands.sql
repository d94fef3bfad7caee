-- 20-row Bollinger bands at two population standard deviations.
WITH -- include: clean
, b AS (SELECT ticker, "time",
               CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS mid,
               CASE WHEN count(*) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
        FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, "time", mid + 2 * sd AS bb_high, mid - 2 * sd AS bb_low, mid AS bb_mid FROM b
