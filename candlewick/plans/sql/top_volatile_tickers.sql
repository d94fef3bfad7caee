-- Ten tickers with the highest 20-row volatility on their latest clean bar.
WITH -- include: clean
, r AS (SELECT ticker, "time", (close / prev_close - 1) * 100 AS p FROM series),
v AS (SELECT ticker, "time",
             CASE WHEN count(p) OVER w = 20 THEN stddev_samp(p) OVER w END AS hv,
             row_number() OVER (PARTITION BY ticker ORDER BY "time" DESC) AS last_rank
      FROM r WINDOW w AS (PARTITION BY ticker ORDER BY "time" ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT rank::INTEGER AS rank, ticker, "time", hv AS historical_volatility_20 FROM (
  SELECT row_number() OVER (ORDER BY hv DESC, ticker ASC) AS rank, ticker, "time", hv
  FROM v WHERE last_rank = 1 AND hv IS NOT NULL) WHERE rank <= 10
