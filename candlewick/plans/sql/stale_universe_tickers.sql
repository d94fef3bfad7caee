-- CORE30 members whose latest clean bar is missing or older than 10 days before 2024-12-31.
WITH -- include: clean
, u AS (SELECT DISTINCT ticker FROM index_members WHERE index_code = 'CORE30' AND removed_on IS NULL),
l AS (SELECT u.ticker, max(c."time") AS last_time FROM u LEFT JOIN clean c
        ON c.ticker = u.ticker AND c."time" <= TIMESTAMP '2024-12-31' GROUP BY u.ticker)
SELECT ticker, last_time FROM l
WHERE last_time IS NULL OR last_time < TIMESTAMP '2024-12-31' - INTERVAL 10 DAY
