SELECT salestransactionseq, cia, sucursal, divisa, tipo_agente, a.genericattribute2 AS mediador, nombre_mediador,
    a.genericattribute3 AS submediador, nombre_submediador, modalidad, num_poliza, num_recibo, num_fianza, tomador,
    fec_emisrec, fec_cobro_situacion, imp_total, fechadatos, orderid, linenumber, sublinenumber, productid
FROM named_sales t
LEFT JOIN flat_assignments a USING (salestransactionseq)
LEFT JOIN named_agents USING (positionname)
WHERE NOT EXISTS (FROM cs_credit c WHERE c.salestransactionseq = t.salestransactionseq)
