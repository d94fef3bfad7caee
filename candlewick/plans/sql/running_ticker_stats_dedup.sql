-- Per-ticker mean price and volume counting each (ticker, event time) once, first copy kept.
WITH -- include: ticks
, f AS (
  SELECT ticker, ev, arg_min({'price': price, 'volume': volume}, (broker_time, feed_partition, feed_offset, element)) AS t
  FROM evt WHERE ticker IS NOT NULL AND ev IS NOT NULL GROUP BY ticker, ev
)
SELECT ticker, avg(t.price) AS avg_price, sum(t.volume) AS total_volume, count(*) AS ticks FROM f GROUP BY ticker
