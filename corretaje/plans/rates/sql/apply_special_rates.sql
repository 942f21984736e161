WITH accepted AS (
    FROM (SELECT DISTINCT * EXCLUDE (id, fec_ini) FROM comesp_lines)
    QUALIFY count(*) OVER (PARTITION BY modalidad, num_poliza, cod_mediador, cod_subclave) = 1
),
joined AS (
    SELECT c.*, p_emision, p_renovacion, fec_fin, keeps_end, a.modalidad IS NOT NULL AS updated
    FROM cartera c
    LEFT JOIN accepted a ON a.modalidad = c.idmodalidad AND a.num_poliza = c.num_poliza
        AND a.cod_mediador = c.cod_mediador AND a.cod_subclave = c.cod_subclave
)
SELECT idmodalidad, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave,
    if(updated, p_emision, p_especial_emision) AS p_especial_emision,
    if(updated, p_renovacion, p_especial_renovacion) AS p_especial_renovacion,
    if(updated AND NOT keeps_end, fec_fin, fecha_fin) AS fecha_fin, if(updated, 'OP_ESP', modif_user) AS modif_user,
    if(updated, TIMESTAMP '2024-11-05', modif_date) AS modif_date, updated
FROM joined
