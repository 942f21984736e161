SELECT creditseq, p.name AS periodo, cia, sucursal, divisa, tipo_agente, mediador, nombre_mediador, submediador,
    modalidad, num_poliza, num_recibo, num_fianza, tomador, fec_emisrec, fec_cobro, imp_total,
    round(c.genericnumber1, 2)::DECIMAL(18, 2) AS por_comision,
    round(c.genericnumber3, 2)::DECIMAL(18, 2) AS imp_comision, 'Ingresos Servicios' AS tpo_comision,
    c.genericattribute9 AS estado_recibo, fechadatos, u.name AS moneda, c.genericboolean1 AS traspaso
FROM cs_credit c
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
LEFT JOIN named_sales USING (salestransactionseq)
LEFT JOIN named_agents USING (positionseq)
LEFT JOIN flat_assignments USING (salestransactionseq, positionname)
LEFT JOIN catalogo u ON u.tipo = 'UNITTYPE' AND u.seq = c.unittypeforvalue
WHERE c.name = 'CD_SP_Ingresos_Servicios'
