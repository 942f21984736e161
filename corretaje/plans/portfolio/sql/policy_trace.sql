WITH reviewed AS (SELECT num_poliza, count(*) AS n_unmatched FROM unmatched_receipts GROUP BY num_poliza)
SELECT num_poliza, n_unmatched, 'CARTERA' AS origen, ramo, num_anualidad, num_fianza, fecha_efecto, fecha_vencimiento,
    cod_mediador AS mediador, cod_subclave AS subclave, activo, NULL AS situacion, modif_source AS fichero, createdate
FROM reviewed JOIN cartera USING (num_poliza)
UNION ALL
SELECT num_poliza, n_unmatched, 'MOVIMIENTO', ramo, num_anualidad, num_aval_fianza, fecha_efecto, fecha_vencimiento,
    idmediador, idsubclave, NULL, id_sit_anualidad || ' ' || desc_sit_anualidad, batchname, createdate
FROM reviewed JOIN movimiento_polizas USING (num_poliza)
