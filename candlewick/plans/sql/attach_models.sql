-- Forecastable tickers and horizons with their usable model (NULL when none).
WITH RECURSIVE -- include: featuretable
, t AS (SELECT ticker FROM mi GROUP BY ticker HAVING count(*) >= 30),
m AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, horizon ORDER BY trained_at DESC, model_id DESC) AS rn
        FROM forecast_models WHERE status = 'ok' AND ticker IS NOT NULL) WHERE rn = 1)
SELECT t.ticker, h.horizon::INTEGER AS horizon, m.model_id
FROM t CROSS JOIN (VALUES (1), (3), (5)) h(horizon)
LEFT JOIN m ON m.ticker = t.ticker AND m.horizon = h.horizon
