-- Bars of the requested ticker and day up to each accepted request's time.
WITH -- include: minutes
, r AS (SELECT request_id, requested_at, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t
        FROM refresh_requests)
SELECT r.request_id, m."time", m.open, m.high, m.low, m.close, m.volume, m.ticker
FROM r JOIN minutes m ON m.ticker = r.t AND CAST(m."time" AS DATE) = CAST(r.requested_at AS DATE)
                      AND m."time" <= r.requested_at
WHERE r.t <> ''
