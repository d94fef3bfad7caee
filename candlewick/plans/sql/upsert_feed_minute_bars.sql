-- Bars carried in bar-array records, the latest version of each (ticker, time) winning.
WITH -- include: ticks
, b AS (
  SELECT el.feed_partition, el.feed_offset, el.broker_time, el.element,
         CASE WHEN json_type(e, '$.ticker') = 'VARCHAR' THEN json_extract_string(e, '$.ticker') END AS ticker,
         CASE WHEN json_type(e, '$.time') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(e, '$.time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
              THEN TRY_CAST(replace(json_extract_string(e, '$.time'), 'T', ' ') AS TIMESTAMP) END AS "time",
         {'open': CASE WHEN json_type(e, '$.open') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.open') AS DOUBLE) END,
          'high': CASE WHEN json_type(e, '$.high') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.high') AS DOUBLE) END,
          'low': CASE WHEN json_type(e, '$.low') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.low') AS DOUBLE) END,
          'close': CASE WHEN json_type(e, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.close') AS DOUBLE) END,
          'volume': CASE WHEN json_type(e, '$.volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.volume') AS DOUBLE) END,
          'feed_partition': el.feed_partition, 'feed_offset': el.feed_offset} AS vals
  FROM el WHERE kind = 'array'
),
w AS (
  SELECT ticker, "time", arg_max(vals, (broker_time, feed_partition, feed_offset, element)) AS x
  FROM b WHERE ticker IS NOT NULL AND "time" IS NOT NULL GROUP BY ticker, "time"
)
SELECT ticker, "time", x.open, x.high, x.low, x.close, x.volume, x.feed_partition, x.feed_offset FROM w
