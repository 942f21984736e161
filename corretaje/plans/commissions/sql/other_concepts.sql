SELECT creditseq, p.name AS periodo, tipo_agente, mediador, nombre_mediador, submediador, nombre_submediador,
    num_poliza AS concepto, num_recibo AS descripcion, fechadatos AS fec_pago,
    round(c.value, 2)::DECIMAL(18, 2) AS valor
FROM cs_credit c
JOIN live_catalog p ON p.tipo = 'PERIOD' AND p.seq = c.periodseq
LEFT JOIN named_sales USING (salestransactionseq)
LEFT JOIN named_agents USING (positionseq)
LEFT JOIN flat_assignments USING (salestransactionseq, positionname)
LEFT JOIN catalogo u ON u.tipo = 'UNITTYPE' AND u.seq = c.unittypeforvalue
WHERE c.name IN (
    'CD_SP_Subvenciones_Fijas', 'CD_SP_Subvenciones_Complementaria', 'CD_SP_GastosAgencia', 'CD_SP_Prestamo_Cuota'
)
