WITH results AS (
    SELECT id, p.businessunitmap, u.name AS businessunit, p.name AS positionname, p.titlename
    FROM txn_lines l
    JOIN live_positions p ON p.genericattribute1 = l.codigo AND NOT starts_with(p.titlename, 'TTLS')
    LEFT JOIN live_catalog u ON u.tipo = 'BUSINESSUNIT' AND u.mask = p.businessunitmap
    WHERE p.effectivestartdate <= fecha AND fecha < p.effectiveenddate
),
counts AS (SELECT id, count(*) AS n FROM results GROUP BY id)
SELECT l.id, CASE WHEN n = 1 THEN 'OK' WHEN n > 1 THEN 'AMBIGUOUS' ELSE 'NOT_FOUND' END AS status,
    results.* EXCLUDE (id)
FROM txn_lines l LEFT JOIN counts ON counts.id = l.id LEFT JOIN results ON results.id = if(n = 1, l.id, NULL)
