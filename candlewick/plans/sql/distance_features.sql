-- Distances between close and its averages, bands and MACD lines, in percent of close.
WITH RECURSIVE -- include: clean
, s AS MATERIALIZED (SELECT *, prev_close AS pc, prev_volume AS pv FROM series),
-- include: ema
, -- include: features
SELECT ticker, "time", sma5_pct, sma20_pct, sma50_pct, bb_high_pct, bb_low_pct, bb_mid_pct, macd_pct,
       macd_signal_pct
FROM features_all
