-- Per-ticker mean price and total volume over every element of every record.
WITH p AS (
  SELECT CASE WHEN starts_with(payload, chr(65279)) THEN substr(payload, 2) ELSE payload END AS j
  FROM feed_records
), v AS (
  SELECT CASE WHEN j IS NULL OR NOT json_valid(j) THEN NULL
              WHEN json_type(j) = 'OBJECT' THEN [j::JSON]
              WHEN json_type(j) = 'ARRAY' AND json_array_length(j) > 0
                   AND list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
                THEN json_extract(j, '$[*]') END AS elems
  FROM p
), e AS (
  SELECT unnest(coalesce(elems, [NULL::JSON])) AS e FROM v
)
SELECT CASE WHEN json_type(e, '$.ticker') = 'VARCHAR' THEN json_extract_string(e, '$.ticker') END AS ticker,
       avg(coalesce(CASE WHEN json_type(e, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.price') AS DOUBLE) END,
                    CASE WHEN json_type(e, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.close') AS DOUBLE) END)) AS avg_price,
       sum(CASE WHEN json_type(e, '$.volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.volume') AS DOUBLE) END) AS total_volume
FROM e GROUP BY 1
