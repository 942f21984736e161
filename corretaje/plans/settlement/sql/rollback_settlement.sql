SELECT tipo, iddoc, idlinea, periodseq, concepto, importe, createdate
FROM liquidaciones
WHERE tipo IN ('RECIBO', 'DETALLE_RECIBO') AND iddoc NOT IN (
    SELECT iddoc FROM liquidaciones
    WHERE tipo = 'RECIBO' AND createdate > TIMESTAMP '2024-02-08 17:00:00'
        AND periodseq IN (SELECT seq FROM live_catalog WHERE tipo = 'PERIOD' AND name = 'Enero 2024')
)
