-- Clean bars of the 365 days up to 2024-12-31.
WITH -- include: clean
SELECT "time", open, high, low, close, volume, ticker FROM clean
WHERE "time" BETWEEN TIMESTAMP '2024-12-31' - INTERVAL 365 DAY AND TIMESTAMP '2024-12-31'
