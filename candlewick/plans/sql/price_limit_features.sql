-- Row position, previous close, limit prices and the limit flag.
WITH -- include: clean
SELECT ticker, "time", i AS time_idx, prev_close AS ref_price,
       prev_close * 1.07::DOUBLE AS ceiling_price, prev_close * 0.93::DOUBLE AS floor_price,
       CASE WHEN prev_close IS NULL THEN 0
            WHEN close <= prev_close * 0.93::DOUBLE + 0.01::DOUBLE THEN -1
            WHEN close >= prev_close * 1.07::DOUBLE - 0.01::DOUBLE THEN 1 ELSE 0 END::BIGINT AS ceiling_floor
FROM series
