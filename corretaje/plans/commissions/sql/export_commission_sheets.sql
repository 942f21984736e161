SELECT creditseq, p.name AS periodo, coalesce(nombre_mediador, '') AS nombre_mediador,
    coalesce(tomador, '') AS tomador, '' AS num_aval,
    coalesce(fec_cobro::VARCHAR, '') AS fec_cobro, coalesce(fechadatos::VARCHAR, '') AS fechadatos,
    coalesce(replace(imp_total::VARCHAR, '.', ','), '') AS imp_total,
    coalesce(replace(round(c.genericnumber1, 4)::VARCHAR, '.', ','), '') AS por_comision,
    coalesce(replace(amount::VARCHAR, '.', ','), '') AS imp_comision
FROM commission_credits c
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
LEFT JOIN named_sales USING (salestransactionseq)
LEFT JOIN named_agents USING (positionseq)
