WITH marked AS (
    SELECT *, (batchname LIKE '%MVREC%202311%' OR batchname LIKE '%OC_202310%') IS TRUE AS deleted
    FROM (
        SELECT 'movimiento_recibos' AS table_name, batchname FROM movimiento_recibos
        UNION ALL SELECT 'movimiento_polizas', batchname FROM movimiento_polizas
        UNION ALL SELECT 'lineas_fichero', batchname FROM lineas_fichero
        UNION ALL SELECT 'cs_salestransaction', batchname FROM cs_salestransaction
        UNION ALL SELECT 'assignments', batchname
        FROM cs_salestransaction JOIN flat_assignments USING (salestransactionseq)
    )
),
purged(table_name) AS (
    VALUES ('movimiento_recibos'), ('movimiento_polizas'), ('lineas_fichero'), ('cs_salestransaction'), ('assignments')
)
SELECT table_name, count(deleted) AS n_before, count(*) FILTER (deleted) AS n_deleted,
    count(*) FILTER (NOT deleted) AS n_after, count(DISTINCT batchname) FILTER (NOT deleted) AS n_batches_after
FROM purged LEFT JOIN marked USING (table_name)
GROUP BY table_name
