-- The last year of CORE30 bars with indicators computed over the last two years only.
WITH RECURSIVE -- include: dashboard
SELECT * FROM dash
