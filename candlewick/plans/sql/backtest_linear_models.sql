-- Error of each ticker's registered model over every 30-row window of its feature history.
WITH RECURSIVE -- include: featuretable
, -- include: models
, w AS MATERIALIZED (
  SELECT ticker, "time", target_close_t1, target_close_t3, target_close_t5,
         row_number() OVER o - 1 AS i,
         flatten(list(features) OVER (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) AS x
  FROM mi WINDOW o AS (PARTITION BY ticker ORDER BY "time")
),
p AS (
  SELECT w.ticker, m.horizon,
         (m.weights[751] + list_dot_product(m.weights[1:750],
            list_transform(range(1, 751), lambda k: (w.x[k] - m.x_min[(k - 1) % 25 + 1])
              / CASE WHEN m.x_max[(k - 1) % 25 + 1] = m.x_min[(k - 1) % 25 + 1] THEN 1
                     ELSE m.x_max[(k - 1) % 25 + 1] - m.x_min[(k - 1) % 25 + 1] END)))
           * (m.y_max - m.y_min) + m.y_min
         - CASE m.horizon WHEN 1 THEN w.target_close_t1 WHEN 3 THEN w.target_close_t3 ELSE w.target_close_t5 END AS err
  FROM w JOIN m ON m.ticker = w.ticker WHERE w.i >= 29
)
SELECT ticker, horizon::INTEGER AS horizon, count(*) AS windows, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
FROM p GROUP BY ticker, horizon
