-- Every record decoded into one row per element (an all-NULL element 0 when unusable).
WITH -- include: ticks
SELECT feed_partition, feed_offset, element, broker_time, ticker, price, volume, "timestamp" FROM ticks
