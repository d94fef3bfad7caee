-- Daily OHLCV per ticker and local date from single ticks with a positive price.
WITH p AS (
  SELECT broker_time, feed_partition, feed_offset,
         CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS j
  FROM feed_records
), t AS (
  SELECT broker_time, feed_partition, feed_offset, json_extract_string(j, '$.ticker') AS ticker,
         json_extract_string(j, '$.timestamp') AS ts,
         CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.volume') AS DOUBLE) END AS volume
  FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.ticker') = 'VARCHAR'
    AND json_type(j, '$.timestamp') = 'VARCHAR'
), e AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
                   OR regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) END AS ev
  FROM t WHERE price > 0
)
SELECT CAST(CAST(ev AS DATE) AS TIMESTAMP) AS "time",
       arg_min(price, (ev, broker_time, feed_partition, feed_offset)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (ev, broker_time, feed_partition, feed_offset)) AS close,
       coalesce(CAST(round(sum(volume)) AS BIGINT), 0) AS volume, ticker
FROM e WHERE ev IS NOT NULL GROUP BY ticker, CAST(ev AS DATE)
