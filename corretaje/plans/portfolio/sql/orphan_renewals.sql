SELECT m.ramo, if(c.ramo IS NULL, 'NO_ROW', 'NULL_ACTIVO') AS reason, fecha_datos, m.num_poliza, num_aval_fianza,
    m.idpais, m.idmodalidad, m.fecha_efecto, m.fecha_vencimiento, idmediador, idsubclave, batchname, estadoreg
FROM movimiento_polizas m
LEFT JOIN cartera c ON c.num_poliza = m.num_poliza AND (m.ramo = 'CREDITO' OR c.num_fianza = m.num_aval_fianza)
WHERE m.ramo IN ('CREDITO', 'CAUCION') AND idtipo_mov = 2 AND fecha_datos >= DATE '2024-02-01' AND activo IS NULL
