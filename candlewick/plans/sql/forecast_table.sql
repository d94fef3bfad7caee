-- Forecasts 1, 3 and 5 trading days after each ticker's latest feature row.
WITH RECURSIVE -- include: forecasts
SELECT * FROM fc
