SELECT num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave,
    if(updated, 100, p_intermediacion)::DECIMAL(9, 4) AS p_intermediacion,
    if(updated, 'MANUAL', modif_user) AS modif_user, modif_date, modif_source, updated
FROM (SELECT *, (p_intermediacion = 0 AND modif_source LIKE '%202311%INI%') IS TRUE AS updated FROM cartera)
