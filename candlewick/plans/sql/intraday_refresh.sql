-- One message per accepted refresh request with its ticker's bars of that day so far.
WITH -- include: minutes
, r AS (SELECT request_id, requested_at, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t
        FROM refresh_requests),
a AS (SELECT * FROM r WHERE t <> '')
SELECT a.request_id, a.t AS ticker,
       coalesce(to_json(list({'time': strftime(m."time", '%Y-%m-%dT%H:%M:%S.%g'),
                     'open': CASE WHEN isfinite(m.open) THEN m.open END, 'high': CASE WHEN isfinite(m.high) THEN m.high END,
                     'low': CASE WHEN isfinite(m.low) THEN m.low END, 'close': CASE WHEN isfinite(m.close) THEN m.close END,
                     'volume': m.volume, 'ticker': m.ticker} ORDER BY m."time") FILTER (WHERE m."time" IS NOT NULL))::VARCHAR,
                '[]') AS payload
FROM a LEFT JOIN minutes m ON m.ticker = a.t AND CAST(m."time" AS DATE) = CAST(a.requested_at AS DATE)
                          AND m."time" <= a.requested_at
GROUP BY a.request_id, a.t
