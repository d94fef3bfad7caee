-- Pooled samples: 30 scaled rows of one ticker and the next row's scaled target.
WITH RECURSIVE -- include: samples
SELECT ticker, "time", xs AS x, y FROM smp
