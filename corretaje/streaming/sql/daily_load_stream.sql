SELECT fecha_datos, count(*) AS n_rows, count(*) FILTER (estadoreg = 'NO_CARTERA') AS n_no_cartera,
    count(*) FILTER (createdate::DATE - fecha_datos > 2) AS n_late,
    coalesce(sum(importe_mvto_riesgo), 0)::DECIMAL(28, 2) AS amount, max(createdate) AS last_loaded
FROM movimiento_recibos
WHERE fecha_datos IS NOT NULL
GROUP BY fecha_datos
