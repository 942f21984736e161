SELECT id, fecha_hora, id_proceso, proceso, nivel, texto,
    row_number() OVER (PARTITION BY id_proceso ORDER BY fecha_hora, id) AS contador
FROM registro_procesos r
WHERE r.tipo = 'LOG' AND (
    SELECT count(*) = 1 AND min(genericboolean1) = 1
    FROM live_catalog f
    WHERE f.tipo = 'FLAG' AND name = nivel
        AND effectivestartdate <= fecha_hora::DATE AND fecha_hora::DATE < effectiveenddate
)
