SELECT creditseq, p.name AS periodo, cia, sucursal, divisa, tipo_agente, mediador, nombre_mediador, submediador,
    nombre_submediador, modalidad, num_poliza, num_recibo, anualidad, num_fianza, tomador, fec_efecanua, fec_emisrec,
    fec_cobro, tpo_prima, cod_riesgo, ambito, imp_total, round(c.genericnumber1, 4)::DECIMAL(20, 4) AS por_comision,
    amount AS imp_comision, tpo_comision, c.genericattribute9 AS estado_recibo, fechadatos, u.name AS moneda,
    c.genericboolean1 AS traspaso, round(a.genericnumber1 * 100, 2)::DECIMAL(20, 2) AS p_intermediacion,
    orderid, linenumber, sublinenumber, tipo_mvto, id_situacion
FROM commission_credits c
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
LEFT JOIN named_sales USING (salestransactionseq)
LEFT JOIN live_catalog u ON u.tipo = 'UNITTYPE' AND u.seq = c.unittypeforvalue
LEFT JOIN named_agents USING (positionseq)
LEFT JOIN flat_assignments a USING (salestransactionseq, positionname)
