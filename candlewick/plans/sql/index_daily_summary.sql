-- Risers, fallers, limit closes, mean change and volume per index group and day.
WITH -- include: clean
, d AS (
  SELECT ticker, "time", volume, (close / prev_close - 1) * 100 AS change,
         CASE WHEN prev_close IS NULL THEN 0
              WHEN close <= prev_close * 0.93::DOUBLE + 0.01::DOUBLE THEN -1
              WHEN close >= prev_close * 1.07::DOUBLE - 0.01::DOUBLE THEN 1 ELSE 0 END AS at_limit
  FROM series
),
held AS (
  SELECT DISTINCT m.index_code, d.* FROM d JOIN index_members m
    ON m.ticker = d.ticker AND m.added_on <= CAST(d."time" AS DATE)
   AND (m.removed_on IS NULL OR m.removed_on > CAST(d."time" AS DATE))
)
SELECT index_code, "time", count(*) AS bars,
       count(*) FILTER (WHERE change > 0) AS risers, count(*) FILTER (WHERE change < 0) AS fallers,
       count(*) FILTER (WHERE at_limit = 1) AS ceiling_days, count(*) FILTER (WHERE at_limit = -1) AS floor_days,
       avg(change) AS mean_change_pct, CAST(sum(volume) AS BIGINT) AS volume
FROM held GROUP BY index_code, "time"
