SELECT 'cartera' AS table_name, count(*) AS n_before, count(*) FILTER (ramo = 'CREDITO') AS n_deleted,
    count(*) FILTER (ramo <> 'CREDITO') AS n_after,
    count(DISTINCT modif_source) FILTER (ramo <> 'CREDITO') AS n_batches_after
FROM cartera
UNION ALL
SELECT 'movimiento_polizas', count(*), count(*) FILTER (ramo = 'CREDITO'), count(*) FILTER (ramo <> 'CREDITO'),
    count(DISTINCT batchname) FILTER (ramo <> 'CREDITO')
FROM movimiento_polizas
