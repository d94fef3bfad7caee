-- Per ticker (100+ feature rows) and horizon: feature and target bounds.
WITH RECURSIVE -- include: featuretable
, big AS (SELECT * FROM mi WHERE ticker IN (SELECT ticker FROM mi GROUP BY ticker HAVING count(*) >= 100)),
long AS (SELECT ticker, unnest(range(1, 26)) AS k, unnest(features) AS v FROM big),
xb AS (SELECT ticker, list(lo ORDER BY k) AS x_min, list(hi ORDER BY k) AS x_max
       FROM (SELECT ticker, k, min(v) AS lo, max(v) AS hi FROM long GROUP BY ALL) GROUP BY ticker),
yb AS (SELECT ticker, min(target_close_t1) AS l1, max(target_close_t1) AS h1, min(target_close_t3) AS l3,
              max(target_close_t3) AS h3, min(target_close_t5) AS l5, max(target_close_t5) AS h5
       FROM big GROUP BY ticker)
SELECT xb.ticker, h.horizon::INTEGER AS horizon, x_min, x_max,
       CASE h.horizon WHEN 1 THEN l1 WHEN 3 THEN l3 ELSE l5 END AS y_min,
       CASE h.horizon WHEN 1 THEN h1 WHEN 3 THEN h3 ELSE h5 END AS y_max
FROM xb JOIN yb USING (ticker), (VALUES (1), (3), (5)) h(horizon)
