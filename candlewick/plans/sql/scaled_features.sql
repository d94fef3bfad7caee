-- Feature rows and next-day targets min-max scaled with the pooled bounds.
WITH RECURSIVE -- include: featuretable
, long AS (SELECT unnest(range(1, 27)) AS k, unnest(list_append(features, target_close_t1)) AS v FROM mi),
bnd AS MATERIALIZED (SELECT list(lo ORDER BY k) AS lo, list(hi ORDER BY k) AS hi
                     FROM (SELECT k, min(v) AS lo, max(v) AS hi FROM long GROUP BY k))
SELECT ticker, "time",
       list_transform(range(1, 26), lambda k: (features[k] - lo[k]) / CASE WHEN hi[k] = lo[k] THEN 1 ELSE hi[k] - lo[k] END) AS x,
       (target_close_t1 - lo[26]) / CASE WHEN hi[26] = lo[26] THEN 1 ELSE hi[26] - lo[26] END AS y
FROM mi, bnd
