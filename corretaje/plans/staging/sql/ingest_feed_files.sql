-- A layout has one letter per field: text, integer, money, rate or date.
WITH layouts(tipo, layout) AS (
    VALUES ('TXN', 'tiitddmttttttttttt'), ('ASIG', 'tiittr'), ('COMESP', 'iittrrdd'), ('PUNTOS', 'ttttmd'),
        ('POLIZAS', 'ttddd'), ('RECIBOS', 'ttitm'), ('CUOTAS', 'itmtdd'), ('CLASIF', 'tt')
),
split AS (SELECT *, string_split(linea, ';') AS f FROM lineas_fichero LEFT JOIN layouts USING (tipo)),
unreadable AS (
    SELECT id, min(i)::INT AS place
    FROM (SELECT *, unnest(generate_series(1, len(layout))) AS i FROM split)
    WHERE f[i] <> '' AND NOT CASE layout[i]
        WHEN 'i' THEN f[i] SIMILAR TO '[0-9]{1,18}'
        WHEN 'm' THEN f[i] SIMILAR TO '-?[0-9]{1,12}([.][0-9]{1,2})?'
        WHEN 'r' THEN f[i] SIMILAR TO '[0-9]([.][0-9]{1,4})?'
        WHEN 'd' THEN f[i] SIMILAR TO '[0-9]{8}' AND f[i] >= '19' AND try_strptime(f[i], '%Y%m%d') IS NOT NULL
    END
    GROUP BY id
)
SELECT id, tipo, batchname, coalesce(len(f), 0)::INT AS n_fields,
    CASE
        WHEN layout IS NULL THEN 'UNKNOWN'
        WHEN coalesce(linea, '') = '' THEN 'EMPTY'
        WHEN len(f) < len(layout) - if(tipo = 'COMESP', 1, 0) THEN 'SHORT'
        WHEN place IS NOT NULL THEN 'BAD_VALUE'
        ELSE 'OK'
    END AS status,
    if(status = 'BAD_VALUE', place, NULL) AS bad_field, if(layout IS NULL, NULL, f[1]) AS first_field,
    f[len(layout)] AS last_field
FROM split LEFT JOIN unreadable USING (id)
