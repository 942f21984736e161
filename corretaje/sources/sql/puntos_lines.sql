-- Points detail lines with their typed fields.
SELECT id, f[1] AS positionname, f[2] AS producto, f[3] AS num_poliza, f[4] AS concepto,
    if(f[5] SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?', try_cast(f[5] AS DECIMAL(18, 2)), NULL) AS puntos,
    if(f[6] SIMILAR TO '[0-9]{8}' AND f[6] >= '19', try_strptime(f[6], '%Y%m%d')::DATE, NULL) AS fecha_compensacion
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'PUNTOS')
