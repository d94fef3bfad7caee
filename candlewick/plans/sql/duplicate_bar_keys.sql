-- Keys with several landed rows and whether the copies differ (NULL = NULL, NaN = NaN).
SELECT ticker, "time", count(*) AS copies,
       (count(open) NOT IN (0, count(*)) OR coalesce(min(open) <> max(open), false)
        OR count(high) NOT IN (0, count(*)) OR coalesce(min(high) <> max(high), false)
        OR count(low) NOT IN (0, count(*)) OR coalesce(min(low) <> max(low), false)
        OR count(close) NOT IN (0, count(*)) OR coalesce(min(close) <> max(close), false)
        OR count(volume) NOT IN (0, count(*)) OR coalesce(min(volume) <> max(volume), false)) AS conflicting
FROM daily_bars WHERE "time" IS NOT NULL
GROUP BY ticker, "time" HAVING count(*) > 1
