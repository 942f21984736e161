SELECT cod_mediador, cod_subclave, count(*) AS n_rows
FROM cartera c
WHERE fecha_efecto <= DATE '2024-10-31' AND DATE '2024-10-31' < fecha_vencimiento AND cod_mediador <> '0000'
    AND NOT EXISTS (FROM modificar_mediador m WHERE m.cod_mediador = c.cod_mediador AND m.subclave = c.cod_subclave)
GROUP BY ALL
ORDER BY cod_mediador, cod_subclave NULLS FIRST
