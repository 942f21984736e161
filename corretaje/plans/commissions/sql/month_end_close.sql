WITH period AS (SELECT seq FROM live_catalog WHERE tipo = 'PERIOD' AND name = 'Septiembre 2024'),
sales AS (FROM named_sales WHERE fechadatos BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'),
tabs(tab, n_items, total) AS (
    SELECT 'diagnose_receipts', count(*), sum(importe_mvto_riesgo)
    FROM unmatched_receipts WHERE fecha_datos BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
    UNION ALL
    SELECT 'direct_channel', count(*), sum(imp_total)
    FROM sales ANTI JOIN (FROM cs_salestransaction WHERE estado = 'ENVIADA') USING (orderid, linenumber, sublinenumber)
    WHERE estado = 'SIN MEDIADOR'
    UNION ALL
    SELECT 'premium_commissions', count(*), sum(amount) FROM commission_credits WHERE periodseq IN (FROM period)
    UNION ALL
    SELECT 'uncredited_transactions', count(*), sum(imp_total)
    FROM sales ANTI JOIN cs_credit USING (salestransactionseq)
    UNION ALL
    SELECT 'other_concepts', count(*), sum(round(value, 2))
    FROM cs_credit
    WHERE periodseq IN (FROM period) AND name IN (
        'CD_SP_Subvenciones_Fijas', 'CD_SP_Subvenciones_Complementaria', 'CD_SP_GastosAgencia', 'CD_SP_Prestamo_Cuota'
    )
    UNION ALL
    SELECT 'provisional_settlement', count(*), sum(importe)
    FROM liquidaciones
    WHERE tipo = 'PAGO' AND periodseq IN (FROM period)
        AND iddoc IN (SELECT iddoc FROM liquidaciones WHERE tipo = 'DEPOSITO' AND concepto <> 'D_SP_Ajustes_Manuales')
)
SELECT tab, n_items, coalesce(total, 0)::DECIMAL(28, 2) AS total FROM tabs
