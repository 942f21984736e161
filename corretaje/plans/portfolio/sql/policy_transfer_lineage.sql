WITH RECURSIVE links AS (
    SELECT num_poliza, last(num_pol_o ORDER BY createdate, num_pol_o) AS previous_poliza
    FROM movimiento_polizas
    WHERE ramo = 'CREDITO' AND num_poliza IS NOT NULL AND num_pol_o IS NOT NULL
        AND desc_sit_pol_o IN ('FINALIZADO', 'CONFIRMADO')
    GROUP BY num_poliza
),
walk AS (
    SELECT num_poliza, previous_poliza AS reached, [num_poliza] AS passed FROM links
    UNION ALL
    SELECT w.num_poliza, l.previous_poliza, list_append(passed, reached)
    FROM walk w JOIN links l ON l.num_poliza = w.reached
    WHERE reached NOT IN passed
),
origins AS (
    SELECT num_poliza, reached AS original_poliza, len(passed)::INT AS hops,
        count(*) OVER (PARTITION BY reached) AS family_size
    FROM walk WHERE reached NOT IN (SELECT num_poliza FROM links)
)
SELECT num_poliza, previous_poliza, original_poliza, hops, original_poliza IS NULL AS circular, family_size
FROM links LEFT JOIN origins USING (num_poliza)
