WITH counted AS (
    SELECT idproduct, num_poliza, num_fianza, num_anualidad, cod_mediador, cod_subclave, fecha_efecto,
        p_intermediacion, activo, modif_source,
        count(*) OVER (PARTITION BY idproduct, num_poliza, num_fianza, num_anualidad, cod_mediador, cod_subclave)
            AS n_same
    FROM cartera
    WHERE idproduct IS NOT NULL AND num_poliza IS NOT NULL AND num_fianza IS NOT NULL AND num_anualidad IS NOT NULL
)
SELECT * FROM counted
QUALIFY max(n_same) OVER (PARTITION BY idproduct, num_poliza, num_fianza, num_anualidad) > 1
