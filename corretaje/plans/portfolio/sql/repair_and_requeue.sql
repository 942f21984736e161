WITH held AS (SELECT num_poliza, num_anualidad AS num_periodo, fecha_efecto, activo FROM cartera),
years AS (
    SELECT num_poliza, num_periodo, count(*) AS n_rows, max(fecha_efecto) AS starts, min(activo) AS active
    FROM held GROUP BY ALL
),
source AS (
    SELECT num_poliza, num_anualidad AS num_periodo, last(fecha_efecto ORDER BY createdate, fecha_efecto) AS source_date
    FROM movimiento_polizas WHERE ramo = 'CREDITO' AND fecha_efecto IS NOT NULL GROUP BY ALL
),
actions AS (
    SELECT id, num_poliza, num_periodo, fecha_efecto_anualidad, source_date,
        CASE
            WHEN is_bond THEN 'MANUAL'
            WHEN n_rows IS NULL THEN if(source_date IS NULL, 'MANUAL', 'INSERT_YEAR')
            WHEN starts <> fecha_efecto_anualidad THEN if(source_date IS NULL, 'MANUAL', 'FIX_DATE')
            WHEN active = 0 THEN 'REACTIVATE'
            ELSE 'MANUAL'
        END AS accion
    FROM unmatched_receipts LEFT JOIN years USING (num_poliza, num_periodo)
    LEFT JOIN source USING (num_poliza, num_periodo)
),
repairs AS (SELECT num_poliza, num_periodo, source_date, list(DISTINCT accion) AS done FROM actions GROUP BY ALL),
active_after AS (
    SELECT num_poliza, num_periodo, fecha_efecto
    FROM held JOIN repairs USING (num_poliza, num_periodo)
    WHERE (activo = 1 OR 'REACTIVATE' IN done) AND NOT ('FIX_DATE' IN done AND fecha_efecto <> source_date)
    UNION ALL
    SELECT num_poliza, num_periodo, source_date FROM repairs WHERE 'INSERT_YEAR' IN done OR 'FIX_DATE' IN done
)
SELECT id, num_poliza, num_periodo, accion,
    accion <> 'MANUAL' AND EXISTS (
        FROM active_after c
        WHERE c.num_poliza = a.num_poliza AND c.num_periodo = a.num_periodo
            AND c.fecha_efecto = a.fecha_efecto_anualidad
    ) AS resolved
FROM actions a
