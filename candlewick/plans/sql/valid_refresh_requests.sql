-- Refresh requests with a normalised ticker and a status.
WITH n AS (SELECT request_id, requested_at, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t
           FROM refresh_requests)
SELECT request_id, requested_at, CASE WHEN t <> '' THEN t END AS ticker,
       CASE WHEN t IS NULL OR t = '' THEN 'rejected' ELSE 'accepted' END AS status
FROM n
