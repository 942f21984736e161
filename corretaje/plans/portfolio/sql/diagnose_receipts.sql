WITH held AS (
    SELECT id, max(fecha_efecto) AS starts, min(activo) AS active, max(idpais) AS country
    FROM (
        SELECT id, c.* FROM unmatched_receipts r JOIN cartera c USING (num_poliza)
        WHERE is_bond AND num_fianza = cod_aval
        UNION ALL
        SELECT id, c.* FROM unmatched_receipts r JOIN cartera c USING (num_poliza)
        WHERE NOT is_bond AND num_anualidad = num_periodo
    )
    GROUP BY id
)
SELECT r.id,
    CASE
        WHEN held.id IS NULL THEN if(is_bond, 'No hay poliza/aval', 'No hay polizas para esa anualidad')
        WHEN starts <> fecha_efecto_anualidad THEN 'Fecha Efecto no coincide: ' || starts
        WHEN NOT is_bond AND active = 0 THEN 'Poliza anulada para anualidad ' || num_periodo
        WHEN NOT is_bond AND country <> idpais THEN 'Pais Poliza no coincide con pais de Recibo ' || idpais
        ELSE 'Pte. Revisión manual'
    END AS motivo,
    cod_operacion[1:3] AS modalidad, num_poliza, num_recibo, num_periodo, cod_aval, idcompania, idpais, iddivisa,
    replace(nombre_empresa, ',', ';') AS tomador, fecha_efecto_anualidad, importe_mvto_riesgo, fecha_datos, batchname
FROM unmatched_receipts r LEFT JOIN held ON held.id = r.id
