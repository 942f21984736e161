SELECT l.id AS line_id, idmodalidad, num_poliza, num_anualidad, num_fianza, cod_mediador, cod_subclave,
    fecha_vencimiento, fecha_inicio, fecha_fin, fec_ini, if(keeps_end, fecha_fin, fec_fin) AS new_fin,
    p_especial_emision, p_especial_renovacion, p_emision, p_renovacion, modif_source
FROM comesp_lines l JOIN cartera c USING (num_poliza, cod_mediador, cod_subclave)
WHERE idmodalidad = modalidad
