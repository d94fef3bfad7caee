-- One JSON array message per ticker and day of its one-minute bars in time order.
WITH -- include: minutes
SELECT ticker, CAST("time" AS DATE) AS day, count(*) AS bars,
       to_json(list({'time': strftime("time", '%Y-%m-%dT%H:%M:%S.%g'),
                     'open': CASE WHEN isfinite(open) THEN open END, 'high': CASE WHEN isfinite(high) THEN high END,
                     'low': CASE WHEN isfinite(low) THEN low END, 'close': CASE WHEN isfinite(close) THEN close END,
                     'volume': volume, 'ticker': ticker} ORDER BY "time"))::VARCHAR AS payload
FROM minutes GROUP BY ticker, CAST("time" AS DATE)
