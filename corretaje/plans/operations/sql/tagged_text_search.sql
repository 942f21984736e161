SELECT term, origen, nombre, count(*) AS n_rows
FROM (
    SELECT 'LOG' AS origen, texto, proceso AS nombre FROM registro_procesos WHERE tipo = 'LOG'
    UNION ALL
    SELECT 'FILE', linea, batchname FROM lineas_fichero
    UNION ALL
    SELECT 'RECEIPT', cod_operacion, batchname FROM movimiento_recibos
)
JOIN (VALUES ('poliza'), ('700001')) terms(term) ON contains(texto, term)
GROUP BY ALL
