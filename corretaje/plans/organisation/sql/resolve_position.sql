WITH agents AS (
    SELECT id, fecha, fecha_jerarquia, p.*
    FROM txn_lines l JOIN live_positions p ON p.genericattribute1 = l.codigo AND p.titlename <> 'TTL_CO_CORREDOR'
    WHERE effectivestartdate <= fecha AND fecha < effectiveenddate
        AND genericdate6 <= fecha AND (fecha < genericdate5) IS NOT FALSE
),
starts AS (
    SELECT false AS redirected, * FROM agents
    UNION ALL
    SELECT true, id, fecha, fecha_jerarquia, p.*
    FROM agents a JOIN live_positions p ON p.payeeseq = a.payeeseq AND a.titlename = 'TTL_COBRADOR_SIN_PLAN'
    WHERE p.effectivestartdate <= fecha AND fecha < p.effectiveenddate AND p.genericdate5 IS NULL
        AND p.titlename NOT IN ('TTL_CO_CORREDOR', 'TTL_COBRADOR_SIN_PLAN')
),
managers AS (
    SELECT {'redirected': redirected, 'on': fecha_jerarquia} AS context, positionseq, name, titlename, managerseq
    FROM (SELECT DISTINCT redirected, fecha_jerarquia FROM starts)
    JOIN live_positions ON effectivestartdate <= fecha_jerarquia AND fecha_jerarquia < effectiveenddate
    WHERE redirected OR (genericdate6 <= fecha_jerarquia AND fecha_jerarquia < genericdate5)
),
chains AS (
    SELECT id, redirected, p.name AS positionname, p.titlename, p.businessunitmap,
        a.name AS manager1, a.titlename AS title1, b.name AS manager2, b.titlename AS title2,
        c.name AS manager3, c.titlename AS title3
    FROM (SELECT *, {'redirected': redirected, 'on': fecha_jerarquia} AS context FROM starts) p
    LEFT JOIN managers a ON a.positionseq = p.managerseq AND a.context = p.context
    LEFT JOIN managers b ON b.positionseq = a.managerseq AND b.context = p.context
    LEFT JOIN managers c ON c.positionseq = b.managerseq AND c.context = p.context
),
counts AS (
    SELECT id, count(*) FILTER (NOT redirected) AS n_direct, count(*) FILTER (redirected) AS n_selling,
        n_direct = 1 AND bool_or(titlename = 'TTL_COBRADOR_SIN_PLAN') AS is_collector
    FROM chains GROUP BY id
)
SELECT l.id,
    CASE coalesce(if(is_collector, n_selling, n_direct), 0) WHEN 0 THEN 'NOT_FOUND' WHEN 1 THEN 'OK' ELSE 'AMBIGUOUS'
    END AS status,
    chains.* EXCLUDE (id, redirected), chains.redirected IS TRUE AS redirected
FROM txn_lines l
LEFT JOIN counts ON counts.id = l.id
LEFT JOIN chains ON chains.id = if(n_direct = 1, l.id, NULL) AND chains.redirected = (is_collector AND n_selling = 1)
