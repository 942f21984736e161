WITH calendars AS (FROM live_catalog WHERE tipo = 'CALENDAR'),
found AS (
    SELECT id,
        (
            SELECT list(p.name) FROM live_catalog p JOIN calendars c ON c.seq = p.calendarseq
            WHERE p.tipo = 'PERIOD' AND p.seq = r.periodseq AND p.calendarseq = r.calendarseq
        ) AS p,
        (SELECT list(name) FROM calendars WHERE seq = r.calendarseq) AS c,
        (SELECT list(name) FROM live_catalog WHERE tipo = 'PROCESSINGUNIT' AND seq = r.processingunitseq) AS u
    FROM registro_procesos r WHERE tipo = 'RUN'
)
SELECT id, if(len(p) = 1, p[1], NULL) AS periodo, if(len(c) = 1, c[1], NULL) AS calendario,
    if(len(u) = 1, u[1], NULL) AS unidad,
    CASE
        WHEN greatest(len(p), len(c), len(u)) > 1 THEN 'AMBIGUOUS'
        WHEN p IS NULL OR c IS NULL OR u IS NULL THEN 'NOT_FOUND'
        ELSE 'OK'
    END AS lookup_status
FROM found
