WITH requested AS (
    SELECT num_poliza, num_periodo AS num_anualidad, string_agg(id, ',' ORDER BY id) AS receipt_ids
    FROM unmatched_receipts r
    WHERE NOT is_bond AND NOT EXISTS (FROM cartera c WHERE c.num_poliza = r.num_poliza AND num_anualidad = num_periodo)
    GROUP BY ALL
)
SELECT num_poliza, num_anualidad, fecha_efecto, fecha_efecto AS fecha_inicio, DATE '2200-01-01' AS fecha_fin,
    lpad(idmediador, 4, '0') AS cod_mediador, lpad(idsubclave, 4, '0') AS cod_subclave,
    (porc_intermediacion * 100)::DECIMAL(9, 4) AS p_intermediacion, 1::SMALLINT AS activo, 'MANUAL' AS modif_user,
    TIMESTAMP '2024-11-05' AS modif_date, receipt_ids
FROM requested JOIN movimiento_polizas USING (num_poliza, num_anualidad)
WHERE ramo = 'CREDITO' AND fecha_efecto IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY num_poliza, num_anualidad
    ORDER BY createdate DESC, fecha_efecto DESC, porc_intermediacion DESC NULLS LAST,
        idmediador DESC NULLS LAST, idsubclave DESC NULLS LAST
)
