-- Per ticker (100+ rows) and horizon samples scaled with the ticker's own bounds.
WITH RECURSIVE -- include: featuretable
, big AS (SELECT * FROM mi WHERE ticker IN (SELECT ticker FROM mi GROUP BY ticker HAVING count(*) >= 100)),
long AS (SELECT ticker, unnest(range(1, 26)) AS k, unnest(features) AS v FROM big),
xb AS (SELECT ticker, list(lo ORDER BY k) AS lo, list(hi ORDER BY k) AS hi
       FROM (SELECT ticker, k, min(v) AS lo, max(v) AS hi FROM long GROUP BY ALL) GROUP BY ticker),
h AS (SELECT big.*, hz.horizon,
             CASE hz.horizon WHEN 1 THEN target_close_t1 WHEN 3 THEN target_close_t3 ELSE target_close_t5 END AS tgt
      FROM big, (VALUES (1), (3), (5)) hz(horizon)),
sc AS (
  SELECT h.ticker, h.horizon, h."time",
         list_transform(range(1, 26), lambda k: (h.features[k] - xb.lo[k]) / CASE WHEN xb.hi[k] = xb.lo[k] THEN 1 ELSE xb.hi[k] - xb.lo[k] END) AS x,
         (h.tgt - min(h.tgt) OVER t) / CASE WHEN max(h.tgt) OVER t = min(h.tgt) OVER t THEN 1
                                            ELSE max(h.tgt) OVER t - min(h.tgt) OVER t END AS y
  FROM h JOIN xb USING (ticker) WINDOW t AS (PARTITION BY h.ticker, h.horizon)
),
seq AS (
  SELECT ticker, horizon, "time", y,
         row_number() OVER (PARTITION BY ticker, horizon ORDER BY "time") - 1 AS i,
         list(x) OVER (PARTITION BY ticker, horizon ORDER BY "time" ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS xs
  FROM sc
)
SELECT ticker, horizon::INTEGER AS horizon, "time", xs AS x, y FROM seq WHERE i >= 30
