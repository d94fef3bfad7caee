-- Close 1, 3 and 5 rows later.
WITH -- include: clean
SELECT ticker, "time", lead(close, 1) OVER w AS target_close_t1, lead(close, 3) OVER w AS target_close_t3,
       lead(close, 5) OVER w AS target_close_t5
FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY "time")
