-- Landed bars of current CORE30 members between 2005-01-01 and 2024-12-31.
SELECT "time", open, high, low, close, volume, ticker FROM daily_bars
WHERE ticker IN (SELECT ticker FROM index_members WHERE index_code = 'CORE30' AND removed_on IS NULL)
  AND "time" BETWEEN TIMESTAMP '2005-01-01' AND TIMESTAMP '2024-12-31'
