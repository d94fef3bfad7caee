-- The 25 model features in order, and the three targets, per feature row.
WITH RECURSIVE -- include: featuretable
SELECT ticker, "time", features, target_close_t1, target_close_t3, target_close_t5 FROM mi
