SELECT busqueda, id, fecha_datos, cod_operacion, cod_aval, num_recibo, num_mvto, tipo_mvto, nombre_empresa,
    importe_mvto_riesgo, estadoreg
FROM (
    SELECT 'POLICY' AS busqueda, * FROM movimiento_recibos
    WHERE cod_operacion LIKE '09_%700001%' AND tipo_mvto IN ('13', '17')
    UNION ALL
    SELECT 'HOLDER', * FROM movimiento_recibos WHERE nombre_empresa LIKE '%U.T.E.%' AND num_recibo = 1
    UNION ALL
    SELECT 'FILE', * FROM movimiento_recibos WHERE batchname LIKE '%MVREC_202410%' AND fecha_datos < DATE '2024-09-01'
)
