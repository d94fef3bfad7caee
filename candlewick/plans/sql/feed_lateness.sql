-- Lateness of single ticks per ticker (broker time minus event time at UTC+7).
WITH p AS (
  SELECT broker_time,
         CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS j
  FROM feed_records
), t AS (
  SELECT broker_time, json_extract_string(j, '$.ticker') AS ticker, json_extract_string(j, '$.timestamp') AS ts
  FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.ticker') = 'VARCHAR'
    AND json_type(j, '$.timestamp') = 'VARCHAR'
), e AS (
  SELECT ticker, broker_time,
         CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
                OR regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) END AS ev
  FROM t
), l AS (
  SELECT ticker, epoch(broker_time) - (epoch(ev) - 7 * 3600) AS lateness FROM e WHERE ev IS NOT NULL
)
SELECT ticker, count(*) AS ticks, count(*) FILTER (WHERE lateness > 60) AS late_ticks,
       max(lateness) AS max_lateness_s, min(lateness) AS min_lateness_s
FROM l GROUP BY ticker
