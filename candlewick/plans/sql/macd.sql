-- MACD line and signal over each ticker's clean series, by recursion.
WITH RECURSIVE -- include: clean
, s AS MATERIALIZED (SELECT ticker, "time", i, close, prev_close AS pc FROM series),
-- include: ema
SELECT s.ticker, s."time", ind.macd, ind.macd_signal FROM s JOIN ind ON ind.ticker = s.ticker AND ind.i = s.i
