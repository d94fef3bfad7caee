-- Weekday (Monday 0), month and whole days since the first clean bar.
WITH -- include: clean
SELECT ticker, "time", (isodow("time") - 1)::BIGINT AS day_of_week, month("time")::BIGINT AS month,
       floor((epoch("time") - epoch(min("time") OVER (PARTITION BY ticker))) / 86400)::BIGINT AS days_since_start
FROM clean
