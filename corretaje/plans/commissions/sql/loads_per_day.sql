SELECT fecha_datos AS dia, count(*) AS n_loaded, count(*) FILTER (estadoreg = 'NO_CARTERA') AS n_no_cartera
FROM movimiento_recibos
GROUP BY dia
