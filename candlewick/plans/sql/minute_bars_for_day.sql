-- One-minute bars of 2024-12-20, one per ticker and minute.
WITH -- include: minutes
SELECT * FROM minutes WHERE CAST("time" AS DATE) = DATE '2024-12-20'
