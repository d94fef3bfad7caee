-- Validation RMSE per fold of the registered pooled next-day model, in price units.
WITH RECURSIVE -- include: samples
, pm AS (SELECT weights FROM forecast_models WHERE ticker IS NULL AND horizon = 1 AND status = 'ok'
         ORDER BY trained_at DESC, model_id DESC LIMIT 1),
e AS (
  SELECT f.fold,
         ((pm.weights[751] + list_dot_product(pm.weights[1:750], flatten(smp.xs))) - smp.y) * (bnd.hi[26] - bnd.lo[26]) AS err
  FROM folds f JOIN smp USING (ticker, "time"), pm, bnd WHERE f.role = 'validation'
),
r AS (SELECT fold, count(*) AS samples, sqrt(avg(err * err)) AS rmse FROM e GROUP BY fold)
SELECT fold::INTEGER AS fold, samples, rmse, avg(rmse) OVER () AS mean_rmse FROM r
