-- Policy state lines with their typed fields.
SELECT id, f[1] AS cod_ramo, f[2] AS num_poliza,
    if(f[3] SIMILAR TO '[0-9]{8}' AND f[3] >= '19', try_strptime(f[3], '%Y%m%d')::DATE, NULL) AS fec_inic_movim,
    if(f[4] SIMILAR TO '[0-9]{8}' AND f[4] >= '19', try_strptime(f[4], '%Y%m%d')::DATE, NULL) AS fec_prev_prox_anul,
    if(f[5] SIMILAR TO '[0-9]{8}' AND f[5] >= '19', try_strptime(f[5], '%Y%m%d')::DATE, NULL) AS fec_prev_prox_red
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'POLIZAS')
