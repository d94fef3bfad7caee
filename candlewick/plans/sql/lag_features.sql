-- Close change over 1, 3, 5 rows as percent of the current close, and lagged volumes.
WITH -- include: clean
SELECT ticker, "time",
       (close - lag(close, 1) OVER w) / close * 100 AS close_lag1_pct, (lag(volume, 1) OVER w)::DOUBLE AS volume_lag1,
       (close - lag(close, 3) OVER w) / close * 100 AS close_lag3_pct, (lag(volume, 3) OVER w)::DOUBLE AS volume_lag3,
       (close - lag(close, 5) OVER w) / close * 100 AS close_lag5_pct, (lag(volume, 5) OVER w)::DOUBLE AS volume_lag5
FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY "time")
