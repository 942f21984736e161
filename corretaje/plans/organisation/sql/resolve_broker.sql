WITH sales AS (
    SELECT DISTINCT salestransactionseq, positionname AS outlet, compensationdate::DATE AS d
    FROM cs_salestransaction JOIN flat_assignments USING (salestransactionseq)
    JOIN live_positions ON name = positionname
    WHERE titlename = 'TTL_PV_PUNTO_VENTA' AND effectivestartdate <= d AND d < effectiveenddate
),
routes AS (
    SELECT salestransactionseq, outlet, count(*) AS n, min(child.name) AS child_name
    FROM sales
    JOIN (SELECT *, unnest(relations) AS edge FROM live_positions) p ON p.name = outlet
    JOIN live_positions child ON child.name = edge.childpositionname
    WHERE edge.relationtype = 'Jerarquia Territorial' AND edge.removedate = DATE '2200-01-01'
        AND p.effectivestartdate <= d AND d < p.effectiveenddate
        AND edge.effectivestartdate <= d AND d < edge.effectiveenddate
        AND child.effectivestartdate <= d AND d < child.effectiveenddate
    GROUP BY ALL
)
SELECT salestransactionseq, outlet, CASE WHEN n = 1 THEN 'OK' WHEN n > 1 THEN 'AMBIGUOUS' ELSE 'NOT_FOUND' END
    AS status,
    if(n = 1, child_name, NULL) AS broker
FROM sales LEFT JOIN routes USING (salestransactionseq, outlet)
