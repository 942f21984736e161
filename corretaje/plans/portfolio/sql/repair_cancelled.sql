WITH years AS (
    SELECT num_poliza, num_anualidad, max(fecha_efecto) AS starts FROM cartera GROUP BY ALL HAVING min(activo) = 0
),
flagged AS (
    SELECT *, EXISTS (
        FROM years y JOIN unmatched_receipts r ON r.num_poliza = y.num_poliza AND r.num_periodo = y.num_anualidad
        WHERE y.num_poliza = c.num_poliza AND y.num_anualidad = c.num_anualidad
            AND NOT is_bond AND (fecha_efecto_anualidad = starts) IS NOT FALSE
    ) AS repaired
    FROM cartera c
)
SELECT ramo, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave,
    if(repaired, 1, activo)::SMALLINT AS activo, if(repaired, 'MANUAL', modif_user) AS modif_user,
    if(repaired, TIMESTAMP '2024-11-05', modif_date) AS modif_date, repaired
FROM flagged
