-- Clean bars per ticker with first and last time.
WITH -- include: clean
SELECT ticker, count(*) AS bars, min("time") AS first_time, max("time") AS last_time
FROM clean GROUP BY ticker
