SELECT fechadatos AS dia, count(*) AS n_results
FROM commission_credits c
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
LEFT JOIN named_sales USING (salestransactionseq)
LEFT JOIN live_catalog u ON u.tipo = 'UNITTYPE' AND u.seq = c.unittypeforvalue
LEFT JOIN modificar_mediador USING (positionseq)
LEFT JOIN flat_assignments USING (salestransactionseq, positionname)
GROUP BY dia
