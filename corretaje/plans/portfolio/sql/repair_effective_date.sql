WITH requested AS (
    SELECT num_poliza, num_periodo AS num_anualidad
    FROM unmatched_receipts r
    WHERE NOT is_bond AND fecha_efecto_anualidad <> (
        SELECT max(fecha_efecto) FROM cartera c WHERE c.num_poliza = r.num_poliza AND c.num_anualidad = r.num_periodo
    )
),
source AS (
    FROM movimiento_polizas SEMI JOIN requested USING (num_poliza, num_anualidad)
    WHERE ramo = 'CREDITO' AND fecha_efecto IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY num_poliza, num_anualidad
        ORDER BY createdate DESC, fecha_efecto DESC, porc_intermediacion DESC NULLS LAST,
            idmediador DESC NULLS LAST, idsubclave DESC NULLS LAST
    )
)
SELECT *, 'MANUAL' AS modif_user, TIMESTAMP '2024-11-05' AS modif_date
FROM (
    SELECT 'INSERT' AS accion, num_poliza, num_anualidad, fecha_efecto, DATE '2200-01-01' AS fecha_fin,
        lpad(idmediador, 4, '0') AS cod_mediador, lpad(idsubclave, 4, '0') AS cod_subclave, 1::SMALLINT AS activo
    FROM source
    UNION ALL
    SELECT 'DEACTIVATE', num_poliza, num_anualidad, c.fecha_efecto, c.fecha_fin, cod_mediador, cod_subclave, 0::SMALLINT
    FROM cartera c JOIN source s USING (num_poliza, num_anualidad)
    WHERE c.fecha_efecto <> s.fecha_efecto
)
