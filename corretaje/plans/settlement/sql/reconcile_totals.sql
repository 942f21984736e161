SELECT h.tipo, h.iddoc, h.concepto, h.importe, count(*) AS n_lines, sum(l.importe)::DECIMAL(28, 2) AS lines_total,
    (h.importe - sum(l.importe))::DECIMAL(28, 2) AS difference, (h.importe = sum(l.importe)) IS TRUE AS balanced
FROM liquidaciones h JOIN liquidaciones l ON l.iddoc = h.iddoc AND l.tipo = 'DETALLE_' || h.tipo
WHERE h.tipo IN ('RECIBO', 'FACTURA')
GROUP BY h.tipo, h.iddoc, h.concepto, h.importe
