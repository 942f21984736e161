WITH managers AS (
    SELECT days.fecha_jerarquia, positionseq, name, titlename, managerseq
    FROM (SELECT DISTINCT fecha_jerarquia FROM txn_lines) days
    JOIN live_positions ON effectivestartdate <= fecha_jerarquia AND fecha_jerarquia < effectiveenddate
        AND genericdate6 <= fecha_jerarquia AND fecha_jerarquia < genericdate5
),
chains AS (
    SELECT id, p.name AS positionname, p.titlename, p.businessunitmap, a.name AS manager1, a.titlename AS title1,
        b.name AS manager2, b.titlename AS title2, c.name AS manager3, c.titlename AS title3
    FROM txn_lines l
    JOIN live_positions p ON p.genericattribute1 = l.codigo AND p.titlename <> 'TTL_CO_CORREDOR'
    LEFT JOIN managers a ON a.positionseq = p.managerseq AND a.fecha_jerarquia = l.fecha_jerarquia
    LEFT JOIN managers b ON b.positionseq = a.managerseq AND b.fecha_jerarquia = l.fecha_jerarquia
    LEFT JOIN managers c ON c.positionseq = b.managerseq AND c.fecha_jerarquia = l.fecha_jerarquia
    WHERE effectivestartdate <= fecha AND fecha < effectiveenddate
        AND genericdate6 <= fecha AND (fecha < genericdate5) IS NOT FALSE
),
counts AS (SELECT id, count(*) AS n FROM chains GROUP BY id)
SELECT l.id, CASE WHEN n = 1 THEN 'OK' WHEN n > 1 THEN 'AMBIGUOUS' ELSE 'NOT_FOUND' END AS status, chains.* EXCLUDE (id)
FROM txn_lines l LEFT JOIN counts ON counts.id = l.id LEFT JOIN chains ON chains.id = if(n = 1, l.id, NULL)
