WITH lines AS (
    SELECT *,
        (cod_operacion[4:11] SIMILAR TO '[0-9]{8}') IS TRUE AND cod_aval IS NOT NULL AND num_recibo IS NOT NULL
            AND num_mvto IS NOT NULL AND cod_gravamen IS NOT NULL AND cod_riesgo IS NOT NULL AND tipo_mvto IS NOT NULL
            AND fecha_datos IS NOT NULL AND importe_mvto_riesgo IS NOT NULL AS loaded
    FROM (SELECT * EXCLUDE (id, estadoreg, createdate), count(*) AS copies FROM movimiento_recibos GROUP BY ALL)
)
SELECT batchname, sum(copies)::BIGINT AS n_rows, (sum(copies) - count(*))::BIGINT AS n_repeated,
    count(*) FILTER (NOT loaded) AS n_rejected, count(*) FILTER (loaded) AS n_loaded,
    coalesce(sum(importe_mvto_riesgo) FILTER (loaded), 0)::DECIMAL(28, 2) AS amount_loaded
FROM lines
GROUP BY batchname
