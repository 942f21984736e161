WITH collected AS (
    SELECT id, fecha, fecha_jerarquia, name, titlename, payeeseq
    FROM txn_lines JOIN live_positions ON genericattribute1 = codigo AND titlename <> 'TTL_CO_CORREDOR'
    WHERE effectivestartdate <= fecha AND fecha < effectiveenddate
        AND genericdate6 <= fecha AND (fecha < genericdate5) IS NOT FALSE
    QUALIFY count(*) OVER (PARTITION BY id) = 1 AND titlename = 'TTL_COBRADOR_SIN_PLAN'
),
managers AS (
    SELECT fecha_jerarquia, positionseq, name, managerseq
    FROM (SELECT DISTINCT fecha_jerarquia FROM collected)
    JOIN live_positions ON effectivestartdate <= fecha_jerarquia AND fecha_jerarquia < effectiveenddate
),
chains AS (
    SELECT id, p.name, p.titlename, a.name AS manager1, b.name AS manager2, c.name AS manager3
    FROM collected l
    JOIN live_positions p USING (payeeseq)
    LEFT JOIN managers a ON a.positionseq = p.managerseq AND a.fecha_jerarquia = l.fecha_jerarquia
    LEFT JOIN managers b ON b.positionseq = a.managerseq AND b.fecha_jerarquia = l.fecha_jerarquia
    LEFT JOIN managers c ON c.positionseq = b.managerseq AND c.fecha_jerarquia = l.fecha_jerarquia
    WHERE effectivestartdate <= fecha AND fecha < effectiveenddate AND genericdate5 IS NULL
        AND p.titlename NOT IN ('TTL_CO_CORREDOR', 'TTL_COBRADOR_SIN_PLAN')
),
counts AS (SELECT id, count(*) AS n FROM chains GROUP BY id)
SELECT l.id, l.name AS collector, CASE WHEN n = 1 THEN 'OK' WHEN n > 1 THEN 'AMBIGUOUS' ELSE 'NOT_FOUND' END AS status,
    coalesce(chains.name, l.name) AS positionname, coalesce(chains.titlename, l.titlename) AS titlename,
    manager1, manager2, manager3
FROM collected l LEFT JOIN counts ON counts.id = l.id LEFT JOIN chains ON chains.id = if(n = 1, l.id, NULL)
