-- The 46-column feature table of the CORE30 universe, warm-up and incomplete rows removed.
WITH RECURSIVE -- include: featuretable
SELECT * EXCLUDE (ft_dummy) FROM (SELECT *, 0 AS ft_dummy FROM ft)
