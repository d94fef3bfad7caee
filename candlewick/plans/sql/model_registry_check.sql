-- First problem of each registry row, NULL when usable.
SELECT model_id, ticker, horizon,
       CASE WHEN status IS NULL OR status <> 'ok' THEN 'failed'
            WHEN weights IS NULL OR len(weights) <> 751
                 OR NOT list_bool_and(list_transform(weights, lambda v: coalesce(isfinite(v), false))) THEN 'bad_weights'
            WHEN x_min IS NULL OR x_max IS NULL OR len(x_min) <> 25 OR len(x_max) <> 25
                 OR NOT list_bool_and(list_transform(x_min, lambda v: v IS NOT NULL))
                 OR NOT list_bool_and(list_transform(x_max, lambda v: v IS NOT NULL))
                 OR y_min IS NULL OR y_max IS NULL THEN 'bad_scaler' END AS problem
FROM forecast_models
