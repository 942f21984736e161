SELECT table_name, batchname, count(*) AS n_deleted, 0::BIGINT AS n_restored
FROM (
    SELECT 'movimiento_recibos' AS table_name, batchname FROM movimiento_recibos
    UNION ALL SELECT 'movimiento_polizas', batchname FROM movimiento_polizas
    UNION ALL SELECT 'lineas_fichero', batchname FROM lineas_fichero
    UNION ALL SELECT 'cs_salestransaction', batchname FROM cs_salestransaction
)
WHERE batchname LIKE '%MVREC%202311%' OR batchname LIKE '%OC_202310%'
GROUP BY table_name, batchname
