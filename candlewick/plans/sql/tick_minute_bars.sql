-- One-minute OHLCV per ticker from single-tick records.
WITH -- include: ticks
, k AS (SELECT * FROM evt WHERE kind = 'object' AND ticker IS NOT NULL AND price > 0 AND ev IS NOT NULL)
SELECT ticker, date_trunc('minute', ev) AS minute,
       arg_min(price, (ev, broker_time, feed_partition, feed_offset)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (ev, broker_time, feed_partition, feed_offset)) AS close,
       sum(volume) AS volume, count(*) AS ticks
FROM k GROUP BY ticker, date_trunc('minute', ev)
