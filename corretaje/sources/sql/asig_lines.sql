-- Assignment lines with their typed fields.
SELECT id, batchname, f[1] AS orderid,
    if(f[2] SIMILAR TO '[0-9]{1,18}', try_cast(f[2] AS BIGINT), NULL) AS linenumber,
    if(f[3] SIMILAR TO '[0-9]{1,18}', try_cast(f[3] AS BIGINT), NULL) AS sublinenumber,
    f[4] AS eventtypeid, f[5] AS positionname,
    if(f[6] SIMILAR TO '[0-9]([.][0-9]{1,4})?', try_cast(f[6] AS DECIMAL(9, 4)), NULL) AS cuota
FROM (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero WHERE tipo = 'ASIG')
