-- Each clean bar date plus 1, 3 and 5 weekdays.
WITH -- include: clean
, t AS (SELECT DISTINCT "time" AS t, isodow("time") - 1 AS d FROM clean)
SELECT t AS "time", n::INTEGER AS n,
       t + to_days(CAST(7 * ((least(d, 4) + n) // 5) + (least(d, 4) + n) % 5 - d AS INTEGER)) AS next_time
FROM t, (VALUES (1), (3), (5)) v(n)
