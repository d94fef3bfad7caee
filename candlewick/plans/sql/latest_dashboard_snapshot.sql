-- Newest dashboard row per ticker.
WITH RECURSIVE -- include: dashboard
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "time" DESC) AS rn FROM dash)
WHERE rn = 1
