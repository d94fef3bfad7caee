-- Each forecast against the clean close on its forecast date.
WITH RECURSIVE -- include: forecasts
SELECT p.ticker, p.horizon::INTEGER AS horizon, p.pred_time, p.pred AS predicted, c.close AS actual,
       p.pred - c.close AS error
FROM p LEFT JOIN clean c ON c.ticker = p.ticker AND c."time" = p.pred_time
