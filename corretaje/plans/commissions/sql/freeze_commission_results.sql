SELECT c.periodseq, creditseq, m.positionseq, t.salestransactionseq, tpo_comision, estado_txn_recibo, imp_total,
    round(c.genericnumber1, 4)::DECIMAL(20, 4) AS por_comision, amount AS imp_comision,
    round(a.genericnumber1 * 100, 2)::DECIMAL(20, 2) AS p_intermediacion
FROM commission_credits c
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
LEFT JOIN named_sales t ON t.salestransactionseq = c.salestransactionseq
LEFT JOIN live_catalog u ON u.tipo = 'UNITTYPE' AND u.seq = c.unittypeforvalue
LEFT JOIN modificar_mediador m ON m.positionseq = c.positionseq
LEFT JOIN flat_assignments a ON a.salestransactionseq = c.salestransactionseq AND a.positionname = m.positionname
