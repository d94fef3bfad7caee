-- Latest feature row per ticker: time and close.
WITH RECURSIVE -- include: featuretable
SELECT ticker, max("time") AS "time", arg_max(close, "time") AS close FROM ft GROUP BY ticker
