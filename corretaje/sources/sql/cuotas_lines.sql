-- Instalment lines with their typed fields.
SELECT id,
    if(f[1] SIMILAR TO '[0-9]{1,18}', try_cast(f[1] AS BIGINT), NULL) AS id_cuota,
    f[2] AS positionname,
    if(f[3] SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?', try_cast(f[3] AS DECIMAL(18, 2)), NULL) AS importe,
    f[4] AS estado,
    if(f[5] SIMILAR TO '[0-9]{8}' AND f[5] >= '19', try_strptime(f[5], '%Y%m%d')::DATE, NULL) AS fecha_pago,
    if(f[6] SIMILAR TO '[0-9]{8}' AND f[6] >= '19', try_strptime(f[6], '%Y%m%d')::DATE, NULL) AS fecha_pago_real
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'CUOTAS')
