-- Special-rate lines with their typed fields.
SELECT id,
    if(f[1] SIMILAR TO '[0-9]{1,18}', try_cast(f[1] AS BIGINT), NULL) AS modalidad,
    if(f[2] SIMILAR TO '[0-9]{1,18}', try_cast(f[2] AS BIGINT), NULL) AS num_poliza,
    f[3] AS cod_mediador, f[4] AS cod_subclave,
    if(f[5] SIMILAR TO '[0-9]([.][0-9]{1,4})?', try_cast(f[5] AS DECIMAL(9, 4)), NULL) AS p_emision,
    if(f[6] SIMILAR TO '[0-9]([.][0-9]{1,4})?', try_cast(f[6] AS DECIMAL(9, 4)), NULL) AS p_renovacion,
    if(f[7] SIMILAR TO '[0-9]{8}' AND f[7] >= '19', try_strptime(f[7], '%Y%m%d')::DATE, NULL) AS fec_ini,
    if(f[8] SIMILAR TO '[0-9]{8}' AND f[8] >= '19', try_strptime(f[8], '%Y%m%d')::DATE, NULL) AS fec_fin,
    f[8] IS NOT DISTINCT FROM '' AS keeps_end
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'COMESP')
