SELECT id,
    CASE
        WHEN greatest(p.n, c.n, b.n, u.n) > 1 THEN 'AMBIGUOUS'
        WHEN least(p.n, c.n, b.n, u.n) = 0 THEN 'NOT_FOUND'
        ELSE 'OK'
    END AS status,
    if(p.n = 1, p.seq, NULL) AS periodseq, if(p.n = 1, p.name, NULL) AS periodo, if(c.n = 1, c.name, NULL)
        AS calendario,
    if(b.n = 1, b.mask, NULL) AS mask, if(u.n = 1, u.seq, NULL) AS unittypeseq
FROM txn_lines,
LATERAL (
    SELECT count(*) AS n, min(e.seq) AS seq, min(e.name) AS name, min(e.calendarseq) AS calendarseq
    FROM live_catalog e WHERE tipo = 'PERIOD' AND startdate = date_trunc('month', fecha)
) p,
LATERAL (
    SELECT count(*) AS n, min(e.name) AS name FROM live_catalog e
    WHERE tipo = 'CALENDAR' AND e.seq = p.calendarseq AND p.n = 1
) c,
LATERAL (
    SELECT count(*) AS n, min(e.mask) AS mask FROM live_catalog e WHERE tipo = 'BUSINESSUNIT' AND e.name = unidad
) b,
LATERAL (SELECT count(*) AS n, min(e.seq) AS seq FROM live_catalog e WHERE tipo = 'UNITTYPE' AND e.name = moneda) u
