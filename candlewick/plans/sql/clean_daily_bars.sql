-- Valid daily bars, one per (ticker, time).
WITH -- include: clean
SELECT "time", open, high, low, close, volume, ticker FROM clean
