-- Five expanding time-ordered folds over the pooled samples.
WITH RECURSIVE -- include: samples
SELECT fold::INTEGER AS fold, ticker, "time", role FROM folds
