-- On an extract, to which no special rate has been applied yet.
WITH holdings AS (
    SELECT ramo, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave
    FROM cartera
    GROUP BY ALL
    HAVING bool_and((modif_source LIKE '%202311%') IS TRUE)
),
staying AS (FROM movimiento_polizas WHERE (batchname LIKE '%202311%') IS NOT TRUE),
latest AS (
    SELECT ramo, num_poliza, num_anualidad, 0 AS num_fianza, lpad(idmediador, 4, '0') AS cod_mediador,
        lpad(idsubclave, 4, '0') AS cod_subclave, if(idpais BETWEEN 1 AND 52, 116, idpais) AS idpais,
        (porc_intermediacion * 100)::DECIMAL(9, 4) AS share, fecha_efecto, fecha_vencimiento, batchname, fecha_fin
    FROM staying
    WHERE ramo = 'CREDITO'
    QUALIFY rank() OVER (PARTITION BY num_poliza, num_anualidad, idmediador, idsubclave ORDER BY createdate DESC) = 1
    UNION ALL
    SELECT ramo, num_poliza, 0, num_aval_fianza, lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 1), 4, '0'),
        lpad(regexp_extract(idmediador, '(?s)^([^-]*)-(.*)', 2), 4, '0'), idpais,
        100::DECIMAL(9, 4), fecha_efecto, fecha_vencimiento, batchname, fecha_vencimiento
    FROM staying
    WHERE ramo = 'CAUCION'
    QUALIFY rank() OVER (PARTITION BY num_poliza, num_aval_fianza, idmediador ORDER BY createdate DESC) = 1
)
SELECT 'DELETE' AS accion, ramo, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave, idpais,
    p_intermediacion, fecha_efecto, fecha_vencimiento, activo, modif_source, p_especial_emision, p_especial_renovacion,
    fecha_fin, modif_user
FROM cartera
WHERE modif_source LIKE '%202311%'
UNION ALL
SELECT 'INSERT', ramo, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave, idpais,
    share, fecha_efecto, fecha_vencimiento, 1::SMALLINT, batchname, NULL, NULL, max(fecha_fin), 'CARGA'
FROM latest SEMI JOIN holdings USING (ramo, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave)
GROUP BY ALL
