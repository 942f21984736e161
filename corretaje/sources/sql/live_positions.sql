-- The position versions that have not been removed.
SELECT * FROM cs_position WHERE removedate = DATE '2200-01-01'
