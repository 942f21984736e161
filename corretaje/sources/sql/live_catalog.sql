-- The catalog versions that have not been removed.
SELECT * FROM catalogo WHERE removedate = DATE '2200-01-01'
