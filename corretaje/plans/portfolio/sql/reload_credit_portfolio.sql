WITH fixed AS (SELECT num_poliza FROM cartera WHERE ramo = 'CREDITO' AND modif_user = 'MANUAL')
SELECT if(ramo = 'CREDITO', 'FIX', 'KEPT') AS origen, ramo, num_poliza, num_anualidad, num_fianza, cod_mediador,
    cod_subclave, idpais, p_intermediacion, fecha_efecto, fecha_vencimiento, activo, modif_source, modif_user
FROM cartera WHERE ramo <> 'CREDITO' OR num_poliza IN (FROM fixed)
UNION ALL
SELECT DISTINCT 'LOADED', ramo, num_poliza, num_anualidad, 0, lpad(idmediador, 4, '0'), lpad(idsubclave, 4, '0'),
    if(idpais BETWEEN 1 AND 52, 116, idpais), (porc_intermediacion * 100)::DECIMAL(9, 4), fecha_efecto,
    fecha_vencimiento, 1::SMALLINT, batchname, 'CARGA'
FROM movimiento_polizas ANTI JOIN fixed USING (num_poliza)
WHERE ramo = 'CREDITO'
QUALIFY rank() OVER (PARTITION BY num_poliza, num_anualidad, idmediador, idsubclave ORDER BY createdate DESC) = 1
