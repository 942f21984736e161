-- Versioned receipt lines with their typed fields.
SELECT id, f[1] AS id_poliza, f[2] AS id_recibo,
    if(f[3] SIMILAR TO '[0-9]{1,18}', try_cast(f[3] AS BIGINT), NULL) AS vers_recibo,
    f[4] AS estado,
    if(f[5] SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?', try_cast(f[5] AS DECIMAL(18, 2)), NULL) AS importe
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'RECIBOS')
