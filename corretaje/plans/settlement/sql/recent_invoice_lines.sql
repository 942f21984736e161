SELECT iddoc, idlinea, importe
FROM liquidaciones
WHERE tipo = 'DETALLE_FACTURA' AND iddoc IN (
    SELECT iddoc FROM liquidaciones WHERE tipo = 'FACTURA' AND createdate > TIMESTAMP '2024-02-08 17:00:00'
)
