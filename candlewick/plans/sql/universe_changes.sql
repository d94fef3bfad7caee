-- CORE30 joins and departures in 2023-2024.
WITH m AS (SELECT DISTINCT * FROM index_members WHERE index_code = 'CORE30')
SELECT DISTINCT ticker, 'joined' AS change, added_on AS day FROM m
WHERE added_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
UNION
SELECT DISTINCT ticker, 'left', removed_on FROM m
WHERE removed_on BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
