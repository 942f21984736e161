SELECT creditseq, c.positionseq, fechadatos AS fecha, count(p.name) AS n_versions,
    CASE n_versions WHEN 0 THEN 'NOT_FOUND' WHEN 1 THEN 'OK' ELSE 'AMBIGUOUS' END AS status,
    if(n_versions = 1, min(p.name), NULL) AS positionname, if(n_versions = 1, min(p.titlename), NULL) AS titlename,
    if(n_versions = 1, min(p.managerseq), NULL) AS managerseq,
    if(n_versions = 1, min(p.businessunitmap), NULL) AS businessunitmap
FROM cs_credit c
LEFT JOIN named_sales USING (salestransactionseq)
LEFT JOIN live_positions p ON p.positionseq = c.positionseq
    AND effectivestartdate <= fechadatos AND fechadatos < effectiveenddate
GROUP BY creditseq, c.positionseq, fechadatos
