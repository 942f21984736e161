SELECT idmodalidad, num_poliza, num_fianza, fecha_efecto, num_anualidad, cod_mediador, cod_subclave,
    p_intermediacion, activo
FROM cartera c
WHERE mediador_principal_cic = 0 AND 1 = (
    SELECT count(*) FROM cartera o
    WHERE o.idmodalidad = c.idmodalidad AND o.num_poliza = c.num_poliza AND o.num_fianza = c.num_fianza
        AND o.fecha_efecto = c.fecha_efecto AND o.num_anualidad = c.num_anualidad AND o.activo = 1
)
