WITH fixed AS (SELECT num_poliza FROM cartera WHERE ramo = 'CAUCION' AND modif_user IN ('MANUAL', 'MANUAL_CIC'))
SELECT if(ramo = 'CAUCION', 'FIX', 'KEPT') AS origen, ramo, num_poliza, num_anualidad, num_fianza, cod_mediador,
    cod_subclave, idpais, p_intermediacion, fecha_efecto, fecha_vencimiento, activo, modif_source, modif_user
FROM cartera WHERE ramo <> 'CAUCION' OR num_poliza IN (FROM fixed)
UNION ALL
SELECT DISTINCT 'LOADED', ramo, num_poliza, 0, num_aval_fianza,
    lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 1), 4, '0'),
    lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 2), 4, '0'),
    idpais, 100::DECIMAL(9, 4), fecha_efecto, fecha_vencimiento, 1::SMALLINT, batchname, 'CARGA'
FROM movimiento_polizas ANTI JOIN fixed USING (num_poliza)
WHERE ramo = 'CAUCION'
QUALIFY rank() OVER (PARTITION BY num_poliza, num_aval_fianza, idmediador ORDER BY createdate DESC) = 1
