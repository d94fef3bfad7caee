-- Statistics of all bars published in answer to refresh requests; an answer without bars is one empty tick.
WITH -- include: minutes
, a AS (SELECT requested_at, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t FROM refresh_requests)
SELECT m.ticker, avg(CASE WHEN isfinite(m.close) THEN m.close END) AS avg_price,
       CAST(sum(m.volume) AS DOUBLE) AS total_volume, count(*) AS ticks
FROM a LEFT JOIN minutes m ON m.ticker = a.t AND CAST(m."time" AS DATE) = CAST(a.requested_at AS DATE)
                          AND m."time" <= a.requested_at
WHERE a.t <> '' GROUP BY m.ticker
