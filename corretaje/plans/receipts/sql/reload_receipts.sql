WITH load AS (FROM movimiento_recibos WHERE createdate >= TIMESTAMP '2024-10-01')
SELECT id, origen, cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto,
    importe_mvto_riesgo, batchname
FROM (
    SELECT *, 'LOAD' AS origen FROM load
    UNION ALL
    SELECT *, 'HIST'
    FROM movimiento_recibos
    ANTI JOIN load USING (cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto)
    WHERE createdate < TIMESTAMP '2024-10-01'
)
