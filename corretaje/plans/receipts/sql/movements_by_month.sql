SELECT month(fecha_datos)::INT AS mes, tipo_mvto, desc_mvto, count(*) AS n_rows
FROM movimiento_recibos
GROUP BY ALL
