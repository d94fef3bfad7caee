-- Current members of CORE30.
SELECT DISTINCT ticker FROM index_members WHERE index_code = 'CORE30' AND removed_on IS NULL
