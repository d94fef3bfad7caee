-- Records whose non-empty payload repeats an earlier record's, with the first copy and the delay.
WITH r AS (
  SELECT feed_partition, feed_offset, broker_time,
         first_value(feed_partition) OVER w AS first_partition,
         first_value(feed_offset) OVER w AS first_offset,
         first_value(broker_time) OVER w AS first_time,
         row_number() OVER w AS rn
  FROM feed_records WHERE payload IS NOT NULL AND payload <> ''
  WINDOW w AS (PARTITION BY payload ORDER BY broker_time, feed_partition, feed_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT feed_partition, feed_offset, first_partition, first_offset,
       (epoch_us(broker_time) - epoch_us(first_time)) / 1e6 AS delay_s
FROM r WHERE rn > 1
