-- Bars of 2024-12-20 from 13:45 on.
WITH -- include: minutes
SELECT * FROM minutes
WHERE CAST("time" AS DATE) = DATE '2024-12-20' AND "time" >= TIMESTAMP '2024-12-20 14:00:00' - INTERVAL 15 MINUTE
