-- Landed rows per ticker and first failing cleaning rule.
WITH c AS (
  SELECT ticker, "time", volume, close,
         CASE WHEN isfinite(open) THEN open END AS o, CASE WHEN isfinite(high) THEN high END AS h,
         CASE WHEN isfinite(low) THEN low END AS l,
         CASE WHEN "time" IS NULL THEN 'no_time'
              WHEN close IS NULL OR NOT isfinite(close) OR close <= 0 THEN 'bad_close'
              WHEN volume IS NULL OR volume <= 0 THEN 'bad_volume' END AS fail
  FROM daily_bars
), r AS (
  SELECT ticker,
         CASE WHEN fail IS NOT NULL THEN fail
              WHEN row_number() OVER (PARTITION BY ticker, "time", fail IS NULL
                                      ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST,
                                               o DESC NULLS LAST, h DESC NULLS LAST, l DESC NULLS LAST) = 1
              THEN 'kept' ELSE 'duplicate' END AS reason
  FROM c
)
SELECT ticker, reason, count(*) AS "rows" FROM r GROUP BY ticker, reason
