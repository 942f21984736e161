-- Transaction lines with their typed fields.
SELECT id, batchname, createdate, f[1] AS orderid,
    if(f[2] SIMILAR TO '[0-9]{1,18}', try_cast(f[2] AS BIGINT), NULL) AS linenumber,
    if(f[3] SIMILAR TO '[0-9]{1,18}', try_cast(f[3] AS BIGINT), NULL) AS sublinenumber,
    f[4] AS eventtypeid,
    if(f[5] SIMILAR TO '[0-9]{8}' AND f[5] >= '19', try_strptime(f[5], '%Y%m%d')::DATE, NULL) AS fecha,
    if(f[6] SIMILAR TO '[0-9]{8}' AND f[6] >= '19', try_strptime(f[6], '%Y%m%d')::DATE, NULL) AS fecha_jerarquia,
    if(f[7] SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?', try_cast(f[7] AS DECIMAL(18, 2)), NULL) AS importe,
    f[8] AS moneda, f[9] AS ramo, f[10] AS confon, f[11] AS conplan, f[12] AS cosubp, f[13] AS nif, f[14] AS codigo,
    f[15] AS cod_sociedad, f[16] AS cod_agencia, f[17] AS unidad, f[18] AS comentario
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'TXN')
