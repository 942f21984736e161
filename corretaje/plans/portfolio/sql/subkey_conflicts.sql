SELECT idmodalidad, num_poliza, num_anualidad, fecha_efecto, cod_mediador, cod_subclave, fecha_inicio, fecha_fin, activo
FROM cartera c
WHERE (
    SELECT count(DISTINCT o.cod_mediador) BETWEEN 1 AND count(DISTINCT o.cod_subclave) - 1
    FROM cartera o
    WHERE o.idmodalidad = c.idmodalidad AND o.num_poliza = c.num_poliza AND o.num_anualidad = c.num_anualidad
        AND o.ramo = 'CREDITO' AND o.activo = 1
)
