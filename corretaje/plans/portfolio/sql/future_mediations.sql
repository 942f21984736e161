SELECT num_poliza, fecha_efecto, fecha_vencimiento, fecha_inicio, fecha_fin, cod_mediador, cod_subclave,
    p_intermediacion
FROM cartera
WHERE ramo = 'CREDITO' AND fecha_inicio > fecha_vencimiento
