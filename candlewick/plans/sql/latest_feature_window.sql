-- Each ticker's last 30 feature rows as an unscaled window, oldest first.
WITH RECURSIVE -- include: featuretable
, r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "time" DESC) AS rn FROM mi)
SELECT ticker, max("time") AS anchor_time, list(features ORDER BY "time") AS "window"
FROM r WHERE rn <= 30 GROUP BY ticker HAVING count(*) = 30
