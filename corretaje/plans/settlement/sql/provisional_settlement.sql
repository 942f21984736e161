SELECT p.iddoc, p.periodseq, p.createdate::DATE AS fecha_liquidacion, m.positionname AS mediador, m.nombre_mediador,
    if(p.concepto = 'SIN_PAGO', 'SIN_PAGO', e.name) AS concepto, p.importe AS imp_total, u.name AS moneda,
    m.num_identificacion, m.tipo_id_fiscal, s.name AS idsociedad,
    '000' || if(m.businessunit = 'Portugal', 'V', f.name) AS cond_pago,
    if(m.businessunit = 'Portugal', 'V', f.name) AS viapago
FROM liquidaciones p
JOIN liquidaciones d ON d.iddoc = p.iddoc AND d.tipo = 'DEPOSITO' AND d.concepto <> 'D_SP_Ajustes_Manuales'
LEFT JOIN named_agents m ON m.positionseq = p.positionseq
LEFT JOIN live_catalog e ON e.tipo = 'EARNINGCODE' AND e.codigo = p.concepto
LEFT JOIN live_catalog u ON u.tipo = 'UNITTYPE' AND u.seq = p.unittypeforvalue
LEFT JOIN catalogo f ON f.tipo = 'PAYMETHOD' AND f.codigo = m.forma_pago || if(m.fact_propia = 1, '1', '0')
LEFT JOIN catalogo s ON s.tipo = 'COMPANY' AND s.idpais = if(d.genericattribute1 = 'F', 28, m.cod_pais)
WHERE p.tipo = 'PAGO'
